"""aloft: arrival-delay analytics and modelling on Spark.

The package turns airline on-time records (raw comma-separated lines or typed
tables) into cleaned flight tables, operational reports, model examples and
linear arrival-delay models, and keeps flight tables current from a change feed,
in batch or as Structured Streaming jobs.

Layout:

- ``aloft.schema``      column names, types and groups of the on-time layout
- ``aloft.functions``   Column-level building blocks (clocks, codes, hashing, metrics)
- ``aloft.sources``     readers for tables and raw text, line validation and export
- ``aloft.operators``   DataFrame -> DataFrame operators (cleaning, reports, models)
- ``aloft.plans``       whole jobs that read tables from a folder and run operators
- ``aloft.streaming``   Structured Streaming jobs over the change feed, take-off
                        requests and landed text files
"""

__version__ = "0.1.0"
