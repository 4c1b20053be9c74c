"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Queries that publish output write to ``output_dir``, or to a scratch directory if none is given.
The ``sql`` directory contains plain SQL reference implementations of most queries.
"""
