"""logtally: Spark jobs for mobile-traffic logs and plain-text notes.

* :mod:`logtally.functions` - column expressions (field cutting, strict integers, buckets, time, text)
* :mod:`logtally.sources` - table readers, text sources and text sinks
* :mod:`logtally.operators` - DataFrame-to-DataFrame operators
* :mod:`logtally.plans` - the named queries ``(spark, folder) -> DataFrame`` and the file-writing jobs
* :mod:`logtally.streaming` - Structured Streaming jobs and their result tables

Run ``python -m logtally list`` for the queries.
"""

__version__ = "0.1.0"
