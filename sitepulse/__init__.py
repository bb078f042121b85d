"""sitepulse: Spark jobs that turn building sensor uplinks into clean 10-minute
tables, forecasting training sets and a serving snapshot.

Layout:

* ``sitepulse.sources``   - table readers with explicit schemas, hourly JSON
  landing folders and per-device CSV imports, and the stores (partitioned
  reading history, versioned marks, append-only datasets).
* ``sitepulse.functions`` - column expressions: time parsing and buckets,
  payload parsing, calendars, channel naming.
* ``sitepulse.operators`` - ``DataFrame -> DataFrame`` building blocks
  (frame decoding, as-of matching, fills, counters, quality checks, features).
* ``sitepulse.plans``     - end-to-end batch jobs over a directory of tables.
* ``sitepulse.streaming`` - Structured Streaming jobs over the uplink feed.
* ``sitepulse.llm``       - operators that prepare text corpora for language-model
  training; optional, nothing else imports it.
* ``sitepulse.jobs``      - every job by name; ``python -m sitepulse`` runs one.
"""

import sys

from pyspark import cloudpickle

# Functions and classes of this package that run inside tasks (the frame
# decoder, stream state handlers) travel with the task by value, so executors
# need only PySpark, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
