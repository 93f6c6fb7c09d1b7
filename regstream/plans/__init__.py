"""Jobs: each reads the service's tables from a data folder and returns its result.

Every job is a function ``(spark, data_dir) -> DataFrame``.  Jobs that write
tables put them in a fresh folder under the session's shared root
(``spark.checkpoint.dir``) and return what they read back.
"""
