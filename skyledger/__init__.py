"""Batch and streaming operators over aircraft state vectors, built on Spark.

Modules and sub-packages:

* ``schemas`` – the state vector's fields and types, stored-table limits,
  area boxes.
* ``session`` – session defaults (UTC, adaptive execution), cluster sizing,
  and the shared folder for written tables and checkpoints.
* ``sources`` – readers for landed topic records, snapshots, the archive,
  the stored table, JSON files, JDBC and Kafka.
* ``functions`` – column expressions: strict JSON reading, cleaning,
  formatting.
* ``operators`` – DataFrame transforms: decoding, validation, deduplication,
  statistics, ranking, markers, change capture.
* ``sinks`` – writers for Parquet, CSV, JSON, JDBC and Kafka.
* ``plans`` – batch jobs that compose the above over a folder of tables.
* ``streaming`` – Structured Streaming jobs.
"""
