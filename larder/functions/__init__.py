"""Row-level expression builders.

These functions take and return Spark SQL strings, so the expressions are composable, run in the
JVM and work with `selectExpr`, `expr` and `spark.sql`.
"""
