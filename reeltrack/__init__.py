"""reeltrack: a PySpark engine that tracks how a movie catalogue and its metrics change
over repeated loads.

Landed listing pages and keyed API responses are flattened into per-load raw tables,
accumulated with keyed upserts, kept as type-2 history, and turned into trend
dimensions (first, previous and current values and the changes between them), with
data-quality checks and grouped summaries on top.

Layout:

- ``sources``: readers for landed data and fetchers for the remote service.
- ``functions``: column expressions (JSON bodies, lenient dates, request paths).
- ``operators``: generic DataFrame operators (keep-last, upsert, SCD2, trends, checks).
- ``plans``: the catalogue's tables and reports composed from the operators.
- ``sinks``: versioned, audited table publishing.
- ``streaming``: Structured Streaming ingestion and refresh.
- ``jobs``: one function per named query, taking ``(spark, landing_dir)``.
"""

__version__ = "0.1.0"
