"""roadwatch: Spark jobs for geolocated road-traffic alerts.

The package turns landed map-feed alerts into deduplicated incidents and
count reports, keeps an alert store with insert-if-absent loads, tags
alerts with crawl-grid cells, answers page-sized searches, analyses the
logs of a keyed result cache, and draws repeatable resamples for load
tests.  Every job is a DataFrame plan over Parquet tables; streaming
variants run on Structured Streaming.

Sub-packages:

* ``functions`` - column expressions (keys, validation, grid cells, TSV
  field parsing, JSON conformance).
* ``sources`` - readers and writers for tables, JSON, TSV and feed bodies.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans`` - end-to-end batch jobs that write their outputs.
* ``streaming`` - incremental versions of the ingest and log jobs.
"""

__version__ = "0.1.0"
