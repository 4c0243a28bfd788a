"""flightdeck: airline on-time analytics on Apache Spark.

The package turns delivered monthly on-time files into a curated flight
history, computes per-carrier delay, disruption, distance and streak reports,
trains delay and cancellation classifiers with Spark MLlib, and scores and
aggregates live flight messages with Structured Streaming.  Every transform is
a ``DataFrame -> DataFrame`` function, so batch jobs and streams share them.

Layout:

* ``functions``  column expressions (CSV fields, numbers, dates, hashing)
* ``sources``    tables, raw text files, the message log and serving sinks
* ``operators``  the transforms: cleaning, reports, streaks, features, models,
                 message encoding and decoding
* ``streaming``  micro-batch sinks and the live jobs
* ``plans``      ready-made jobs over a folder of Parquet tables
"""

__version__ = "0.1.0"
