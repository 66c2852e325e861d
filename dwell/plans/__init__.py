"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs read the input tables of ``data_dir`` with fixed schemas, run the
operators of :mod:`dwell.operators`, write whatever they store under a new
folder below ``spark.checkpoint.dir`` and return their result lazily or as
read back from what they wrote.
"""
