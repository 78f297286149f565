"""Reference SQL (DuckDB dialect) stating what each query returns.

``layers.sql`` derives the shared layers (header verdicts, typed and loaded
lines, current tables) from the landing tables ``feed_batches``,
``customer_feed`` and ``order_feed``; each ``<query>.sql`` continues it with
the query itself.  Tests run these next to the Spark jobs and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "layers")


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    return (_HERE / "layers.sql").read_text() + "\n" + body
