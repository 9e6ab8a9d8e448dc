"""Fleet telemetry analytics on Spark DataFrames.

The package turns raw vehicle telemetry, the vehicle registry and raw gateway
CSV exports into health, risk, speed and data-quality reports, and carries the
table work those reports need at scale: join strategies, skew handling,
partition layout, storage round trips, repeatable synthetic data and
Structured Streaming jobs.

Sub-packages:

* ``sources``   - table schemas, readers, storage writers, gateway CSV ingest
* ``functions`` - column expressions: keyed uniform draws, threshold flags,
                  speed categories and bands, label cleaning
* ``operators`` - table-in/table-out building blocks: joins, layout,
                  replication, synthesis, data quality
* ``plans``     - the reports, each a DataFrame function plus a job that reads
                  a table folder and returns the result
* ``streaming`` - the same reports over an arriving telemetry stream
"""

__version__ = "0.1.0"
