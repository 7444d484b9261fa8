"""Ready-to-run queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The directory is never modified. A query that exercises a write job runs it on a copy in scratch
space and returns the output read back from there.
"""
