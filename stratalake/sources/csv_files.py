"""CSV folders with a header: written losslessly, read back by header name.

Each export goes to a new folder under the export root and is then entered in
the root's log.  Readers of the root get the export entered last: a new export
takes the place of the earlier one at once, and one that fails is never seen.

Writing doubles inner quotes, keeps surrounding white space and quotes any
field holding a comma, quote or line break.  A NULL is written as ``\\N``, and a
text that looks like that mark gets one more backslash, so every value survives
the round trip.  Empty fields, quoted or not, read as the empty string.  Reading binds
columns by header name (order free, case-insensitive, extra columns ignored)
and keeps every value as text for the caller to coerce.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    # A marker no field holds, so that text such as NULL stays text.
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Fields may hold line breaks, so a file is always read by one task.
ROWS_PER_FILE = 1_000_000

LOG = "exports-log"
NULL_MARK = "\\N"
LIKE_NULL_MARK = r"^\\+N\z"


def write_csv(df: DataFrame, root: str) -> str:
    """Write ``df`` as a folder of CSV part files with headers under ``root``, replacing earlier exports there; return it.

    Earlier exports stay on disk for readers that have begun with them.  No
    file has more than ``ROWS_PER_FILE`` rows, however large the table is.
    """
    path = f"{root.rstrip('/')}/export-{uuid.uuid4().hex}"
    texts = {c: F.col(c).cast("string") for c in df.columns}
    out = df.select([F.when(t.isNull(), NULL_MARK).when(t.rlike(LIKE_NULL_MARK), F.concat(F.lit("\\"), t)).otherwise(t)
                     .alias(c) for c, t in texts.items()])
    out.write.mode("errorifexists").options(**WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    entry = df.sparkSession.range(1).select(F.lit(path).alias("export"), F.current_timestamp().alias("written_at"))
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{LOG}")
    return path


def current_export(spark: SparkSession, root: str) -> str:
    """The folder of the export that was last written to ``root``."""
    log = spark.read.schema("export string, written_at timestamp").parquet(f"{root.rstrip('/')}/{LOG}")
    return log.agg(F.max_by("export", F.struct("written_at", "export"))).first()[0]


def read_csv(spark: SparkSession, path: str, columns: list[str], multiline: bool = True) -> DataFrame:
    """Read a CSV folder and return ``columns`` (matched by header name) as text.

    A missing required column is an error.  ``multiline`` may be turned off
    for one large file so that it can be split across tasks.
    """
    opts = dict(READ_OPTIONS, multiLine="true" if multiline else "false")
    raw = spark.read.options(**opts).csv(path)
    by_upper = {c.strip().upper(): c for c in raw.columns}
    missing = [c for c in columns if c.upper() not in by_upper]
    if missing:
        raise ValueError(f"CSV at {path} lacks required columns {missing}")
    texts = {c: F.coalesce(F.col(f"`{by_upper[c.upper()]}`"), F.lit("")) for c in columns}
    return raw.select([F.when(t.rlike(LIKE_NULL_MARK), F.when(t != NULL_MARK, F.substring(t, 2, 2 ** 31 - 1))).otherwise(t)
                       .alias(c) for c, t in texts.items()])
