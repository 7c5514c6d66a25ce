"""seismark: earthquake-catalog analytics on Apache Spark.

Read raw catalog files or a typed catalog, validate and quarantine bad
lines, stage Parquet by year and month, compute magnitude histograms and
daily, per-location and chosen-month mean magnitudes, list low-magnitude
events by week of the month, publish tab-separated reports and keep them
current with Structured Streaming.

Subpackages:

``functions``  column expressions (bands, calendar keys, parsing, missing values)
``sources``    readers and writers (catalog, raw feed lines, reports, requests)
``operators``  DataFrame-to-DataFrame analyses and building blocks
``plans``      whole jobs taking ``(spark, data_dir)``
``streaming``  the same analyses over arriving files
"""

__version__ = "0.1.0"
