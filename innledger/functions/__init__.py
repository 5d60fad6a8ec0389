"""Scalar transformations for the warehouse, built as Spark SQL expressions.

Each function takes SQL strings (column names or expressions) and returns a SQL string for use in
`selectExpr`, `where`, `expr` or `spark.sql`. A wide projection therefore needs a single JVM call,
whereas building it from `Column` objects would take thousands.
"""
