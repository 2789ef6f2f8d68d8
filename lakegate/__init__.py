"""lakegate: a Spark-native landing-zone pipeline for city reference data.

CSV uploads land in an object store; lakegate reads them (from files, or from a
table of landed lines), discovers and tracks their schemas, fills missing
values, profiles NULLs, gates publication on data quality and keeps the
catalog and an object inventory in step with store events, in batch or as
Structured Streaming jobs.
"""

__version__ = "0.1.0"
