"""Batch analytics jobs on Spark DataFrames.

``sources`` reads and writes tables and text lines by fixed schemas,
``functions`` and ``operators`` hold the shared column expressions and
DataFrame building blocks, ``plans`` the jobs of each data domain, and
``streaming`` the running aggregates over file streams.
"""
