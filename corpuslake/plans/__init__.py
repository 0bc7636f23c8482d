"""End-to-end jobs, grouped by domain. Each takes a SparkSession and the input directory, and returns a DataFrame.

Jobs that also write tables or models take an ``out_dir``. If it is omitted, they write to a new directory
under ``spark.checkpoint.dir``.
"""
