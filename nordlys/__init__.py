"""nordlys: Spark jobs that turn landed public-data feeds into tidy tables.

The feeds are electricity-market XML documents, road-traffic GraphQL JSON
responses, air-quality JSON blocks and official-statistics CSV cells. Every
job is a lazy DataFrame plan over the landed tables, so Catalyst prunes
columns, pushes filters into the Parquet scans and picks join strategies.

Layout:

* ``functions``  column expressions (time parsing, numeric cleaning, labels)
* ``sources``    readers, writers, idempotent appends and compaction
* ``operators``  reusable DataFrame -> DataFrame building blocks
* ``plans``      the dataset jobs, one function per output table
* ``streaming``  incremental ingestion with Structured Streaming
"""

__version__ = "0.1.0"
