"""Scalar and aggregate expressions, built as Spark SQL strings.

SQL strings compose with f-strings and work in `selectExpr`, `where`, `F.expr` and `spark.sql`.
All expressions use Spark's built-in functions, so no rows leave the JVM.
"""
