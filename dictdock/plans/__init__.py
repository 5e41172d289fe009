"""Jobs and reports, grouped by input data.

Functions that take ``(spark, data_dir)`` read the landing tables in that directory. Those that also write
take an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
