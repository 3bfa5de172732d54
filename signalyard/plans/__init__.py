"""Ready-made jobs over a data folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns a DataFrame. Jobs that write
(sinks, streams) do so under a fresh folder of the shared root named by
``spark.checkpoint.dir`` and return a lazy read of what they wrote.
"""
