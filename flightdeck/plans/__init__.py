"""Ready-made jobs over a folder of Parquet tables.

Every function here takes ``(spark, folder)``, where ``folder`` holds one
``<name>.parquet`` per table (``flight_history``, ``raw_csv_lines``,
``flight_messages``), and returns a DataFrame.  Jobs that write (tables,
models, sinks, checkpoints) do so below a fresh folder inside the shared
``spark.checkpoint.dir`` and return what they wrote.
"""
