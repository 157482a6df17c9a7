"""Job definitions. Each job takes a Spark session and a data directory and returns a DataFrame.

Jobs that write output also accept `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
