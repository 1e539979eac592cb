"""Spark-native online-retail analytics: cleaning, marts, reports, loads and checks.

Every job is a plain function from DataFrames (or a table root) to a DataFrame, so
Catalyst sees one declarative plan per job and chooses joins, pushdown and pruning.
"""

__version__ = "0.1.0"
