"""Ready-made jobs over a folder of stored tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. A job that also writes
tables takes an ``output_dir``; without one it uses a new folder under ``spark.checkpoint.dir``.

Where plain SQL can state what a job returns, the job's module has it as ``<JOB>_SQL``, in DuckDB's
dialect and with no regard for scale. The tests hold the job to it.
"""
