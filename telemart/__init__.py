"""telemart: a Spark-native telemetry mart for data-platform cost, run and governance reporting.

Raw platform feeds (billing usage, list prices, compute and workflow change logs, run timelines,
node samples, SQL statements, audit events and the load ledger) are loaded incrementally into a
bronze layer, cleaned into silver tables with type-2 history for compute and workflow entities, and
shaped into a star schema for tag-based cost allocation, performance and data-quality reporting.

Layout:

- ``sources``: reading raw tables, bronze feed specs, sinks and the load ledger files.
- ``functions``: column-level helpers (surrogate keys, row fingerprints, tag extraction).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (staging, history, silver, gold,
  enrichment, metrics, tags, cursors, quality, reports).
- ``plans``: runnable jobs and reports that read the raw tables under a folder and compose operators.
- ``streaming``: Structured Streaming forms of the continuous jobs.
"""

__version__ = "0.1.0"
