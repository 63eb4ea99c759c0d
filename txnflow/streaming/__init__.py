"""Streaming jobs. Each run processes the available data and stops; the next resumes from there.

No job sets a watermark, because rows can arrive days late and must not be dropped.
"""
