"""Batch jobs. Each reads its source tables, updates a target table and reports the outcome."""
