"""Operators for preparing language-model training data with Spark.

Each module holds one operator over DataFrames and the query that applies it
to a folder of Parquet tables. Only the rest of the library's general helpers
are used here; nothing outside this package imports it.
"""
