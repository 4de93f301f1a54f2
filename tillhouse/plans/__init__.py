"""Ready-to-run jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

A plan connects sources to the warehouse, reports, models or streams; its other parameters are
keyword options. Output is written to the given directory or warehouse, or to a new scratch
directory by default. The `sql` directory has a DuckDB equivalent of each plan with an exact result.
"""
