"""Text preprocessing for language model training.

Operators take and return DataFrames. A document is a row with `doc_id` and `text` columns.
Nothing else in the library depends on this package.
"""
