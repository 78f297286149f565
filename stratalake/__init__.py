"""Layered batch loading and analytics for customer and order feeds on Spark.

Landing files (kept as delivered text) are validated, coerced into typed raw
tables, merged into current tables, curated, and published as a
customers LEFT JOIN orders view.  Reports, history, streaming ingestion and
models are built on those layers with the DataFrame API.
"""

__all__ = ["schemas", "session"]
