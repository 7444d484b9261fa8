"""A PySpark data warehouse for e-commerce orders.

Validates messages, loads them into a star schema, runs data quality checks, and builds daily
aggregates, reports, models and dashboard extracts.
"""

__version__ = "0.1.0"
