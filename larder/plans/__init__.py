"""Jobs that transform source tables into results.

Every job takes `(spark, data)` and returns a DataFrame. `data` is either the source table directory
or a path per table. Jobs that write output also accept `results_dir`, which defaults to a new
directory under `spark.checkpoint.dir`.
"""
