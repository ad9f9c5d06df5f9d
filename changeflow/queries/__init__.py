"""Entry points that run each job and report on a recorded dataset as ``query(spark, data_dir)``.

Streaming jobs receive the recorded log in several deliveries and are restarted between them.
Each query writes its output to a new directory under ``spark.checkpoint.dir``. The ``sql``
directory contains independent DuckDB queries that define the expected results.
"""
