"""Jobs: each reads the tables it needs from a tables folder and returns its result.

A job has the signature ``job(spark, tables) -> DataFrame`` where ``tables`` is the folder
holding ``stop_log.parquet`` and its neighbours.  Jobs that write go to a fresh run folder
inside the shared folder named by ``spark.checkpoint.dir``.
"""
