"""tributary: contract-driven ingestion of daily data drops on Spark.

Raw JSON-lines drops are landed untyped with provenance (Bronze), typed and
validated against a declarative contract, with rejects quarantined under one
reason, deduplicated by a total order, dated by event time, and published as
partitioned Silver tables; dimensions keep type-2 history. Every step is a
DataFrame transform, so it runs the same on one snapshot or many.
"""

__version__ = "0.1.0"
