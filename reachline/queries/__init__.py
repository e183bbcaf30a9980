"""Built-in queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A data folder holds the inputs as ``<table>.parquet``; see ``reachline.queries.folder``. Queries that run a job
publish to the application's scratch folder, then read the output back and return it. To retain outputs, or to change
rules and dates, call the jobs in ``reachline.plans`` and ``reachline.streaming`` directly.
"""
