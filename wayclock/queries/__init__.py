"""Entry points that run each job and report on a dataset folder: ``query(spark, data_dir)`` returns a DataFrame.

Queries that write tables use a new temporary folder under ``spark.checkpoint.dir`` that exists for the lifetime
of the application. To keep the tables, run the job in ``wayclock.plans`` with your own output folder.
"""
