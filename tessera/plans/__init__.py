"""The jobs, one module per data domain.

Each module has functions from input DataFrames to a result DataFrame, and
``run_*`` entry points that read the inputs from a folder of Parquet tables.
"""
