"""tourwise: a PySpark engine that turns a changing tour registry into dashboard tables.

Layers, each a plain function from DataFrames to a DataFrame:

* ``sources``   - readers for the change logs, geography snapshots and the watermark log,
                  plus the sinks (append, overwrite, guarded publish).
* ``functions`` - column expressions: date and text repair, labels.
* ``operators`` - table-level building blocks: current state per key, cleansing,
                  watermarks, skew-safe joins, slot and interval expansion, quality reports.
* ``plans``     - the flats, the dashboard marts, the loads and the refresh cycles.
* ``streaming`` - the same loads and state kept up to date with Structured Streaming.

``tourwise.jobs`` holds one entry point per job, each taking ``(spark, root)`` where ``root``
is the folder that holds the source tables as ``<name>.parquet``.
"""

__version__ = "0.1.0"
