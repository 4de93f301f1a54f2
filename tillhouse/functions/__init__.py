"""Column expression builders.

Each function takes and returns Spark SQL strings for use in `selectExpr` or `where`. They use only
built-in functions, and none depends on the session's time zone, locale or ANSI mode.
"""
