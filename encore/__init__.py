"""encore: daily listening analytics on Spark.

Listen events land as CSV files. encore checks each file against a column
contract, enriches the listens with song and user snapshots, computes daily
KPIs per genre (plays, unique listeners, total and per-listener listening time,
top songs) and publishes them as files and keyed serving tables, in batch or
incrementally with Structured Streaming.

Everything is written with the DataFrame and SQL APIs so that Catalyst plans
the joins, aggregations and windows; Python runs only small per-task helpers.

  encore.functions   column expressions (times, numbers, text forms, headers)
  encore.operators   DataFrame -> DataFrame operators
  encore.sources     readers: tables, the landing area, exact CSV, result parts
  encore.sinks       writers: partitioned CSV, day-partitioned serving tables
  encore.plans       whole jobs over tables or landed files; cumulative days
  encore.streaming   landed files and queue messages as streams
  encore.cli         command-line entry points
"""
