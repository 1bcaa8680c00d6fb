"""Pharmacy sales, stock and insurer reimbursement jobs on Apache Spark.

The package loads and validates batches of the eight pharmacy tables, answers
stock, coverage and revenue questions, produces receipts and insurer
statements, and keeps refreshable snapshots. Every job is a Spark DataFrame
plan; `rxspark.jobs` holds the runnable `(spark, data_dir)` entry points.
"""

__version__ = "0.1.0"
