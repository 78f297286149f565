"""Checks over the landing zone: repeats, profiles, counts and arrival lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratalake.functions.coerce import coerce_date, coerce_number, normalize_code, trim_space
from stratalake.schemas import CUSTOMER_COLUMNS, LINE_KEYS, ORDER_COLUMNS
from stratalake.sources.landing import Landing

FEED_TEXT_COLUMNS = {
    "customer_feed": [c.lower() for c in CUSTOMER_COLUMNS],
    "order_feed": [c.lower() for c in ORDER_COLUMNS],
}
NUMBER_TEXT = {"customer_id", "order_id", "amount"}
DATE_TEXT = {"signup_date", "order_date"}


def exact_repeat_lines(landing: Landing) -> DataFrame:
    """(entity, batch_id, line_no) that arrived more than once, with the copy count."""
    parts = []
    for entity, lines in (("customers", landing.customer_lines), ("orders", landing.order_lines)):
        parts.append(lines.groupBy(*LINE_KEYS).agg(F.count(F.lit(1)).alias("copies"))
                     .where(F.col("copies") > 1)
                     .select(F.lit(entity).alias("entity"), *LINE_KEYS, "copies"))
    return parts[0].unionByName(parts[1])


def _melt(lines: DataFrame, table: str) -> DataFrame:
    cols = FEED_TEXT_COLUMNS[table]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return lines.select(F.inline(pairs))


def feed_value_profile(landing: Landing) -> DataFrame:
    """Per landed text column: rows, NULLs, blanks, values failing coercion, distinct values.

    Values are first counted per (column, value); a frequent value is combined
    on the map side, and every per-column figure is a sum over those counts.
    """
    out = []
    for table, lines in (("customer_feed", landing.customer_lines), ("order_feed", landing.order_lines)):
        counts = _melt(lines, table).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        col = F.col("column_name")
        blank = F.col("value").isNotNull() & (trim_space("value") == "")
        number_bad = coerce_number("value").isNull()
        date_bad = coerce_date("value").isNull()
        invalid = (F.col("value").isNotNull() & ~blank
                   & F.when(col.isin(*NUMBER_TEXT), number_bad)
                   .when(col.isin(*DATE_TEXT), date_bad).otherwise(F.lit(False)))
        checked = col.isin(*(NUMBER_TEXT | DATE_TEXT))
        prof = counts.groupBy("column_name").agg(
            F.sum("n").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("blank_count"),
            F.coalesce(F.sum(F.when(invalid, F.col("n"))), F.lit(0)).alias("_invalid"),
            F.count("value").alias("distinct_count"))
        out.append(prof.select(
            F.lit(table).alias("table_name"), "column_name",
            F.col("row_count").cast("bigint"), F.col("null_count").cast("bigint"),
            F.col("blank_count").cast("bigint"),
            F.when(checked, F.col("_invalid")).cast("bigint").alias("invalid_count"),
            F.col("distinct_count").cast("bigint")))
    return out[0].unionByName(out[1])


def approx_feed_profile(landing: Landing, rsd: float = 0.01) -> DataFrame:
    """Rows, NULLs and an estimate of distinct values per landed text column, in one pass."""
    out = []
    for table, lines in (("customer_feed", landing.customer_lines), ("order_feed", landing.order_lines)):
        cols = FEED_TEXT_COLUMNS[table]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in cols:
            aggs.append(F.count(c).alias(f"_nn_{c}"))
            aggs.append(F.approx_count_distinct(c, rsd).alias(f"_d_{c}"))
        wide = lines.agg(*aggs)
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                  (F.col("_rows") - F.col(f"_nn_{c}")).alias("null_count"),
                                  F.col(f"_d_{c}").alias("distinct_est")) for c in cols])
        out.append(wide.select(F.lit(table).alias("table_name"), F.col("_rows").alias("row_count"),
                               F.inline(rows))
                   .select("table_name", "column_name", F.col("row_count").cast("bigint"),
                           F.col("null_count").cast("bigint"), F.col("distinct_est").cast("bigint")))
    return out[0].unionByName(out[1])


def reconcile_batch_counts(assessed: DataFrame, typed: dict[str, DataFrame]) -> DataFrame:
    """Announced, arrived, loaded and quarantined line counts per delivered file, in one pass over each feed."""
    loads = F.col("accepted") & F.col("coerced")
    counts = [lines.groupBy(F.lit(entity).alias("entity"), "batch_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(loads).alias("loaded_rows"),
        F.count_if(F.col("first_delivery") & ~loads).alias("quarantined_rows")) for entity, lines in typed.items()]
    joined = (assessed.select("batch_id", "entity", "declared_rows")
              .join(counts[0].unionByName(counts[1]), ["entity", "batch_id"], "left"))
    line_count = F.coalesce("line_count", F.lit(0)).cast("bigint")
    outcome = (F.when(F.col("declared_rows").isNull(), "undeclared")
               .when(F.col("declared_rows") == line_count, "match").otherwise("mismatch"))
    return joined.select("batch_id", "entity", "declared_rows", line_count.alias("line_count"),
                         F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
                         F.coalesce("quarantined_rows", F.lit(0)).cast("bigint").alias("quarantined_rows"),
                         outcome.alias("outcome"))


def resent_files(landing: Landing, assessed: DataFrame) -> DataFrame:
    """Re-deliveries with their first delivery and whether the content repeats it exactly.

    Lines are counted per (file pair, line content) on both sides; the
    re-delivery repeats its first delivery when no content count differs.
    """
    firsts = assessed.where(F.col("first_delivery")).select(
        "file_name", F.col("batch_id").alias("first_batch_id"),
        F.col("landed_at").alias("first_landed_at"))
    resent = (assessed.where(~F.col("first_delivery"))
              .select("batch_id", "entity", "file_name", "landed_at")
              .join(firsts, "file_name"))
    results = []
    for entity, lines in (("customers", landing.customer_lines), ("orders", landing.order_lines)):
        texts = FEED_TEXT_COLUMNS["customer_feed" if entity == "customers" else "order_feed"]
        content = ["line_no"] + texts
        pairs = resent.where(F.col("entity") == entity).select("batch_id", "first_batch_id")
        again = (lines.join(pairs.select("batch_id"), "batch_id", "left_semi")
                 .groupBy("batch_id", *content).agg(F.count(F.lit(1)).alias("n_again")))
        before = (lines.select(F.col("batch_id").alias("first_batch_id"),
                               *[F.col(c).alias(f"_f_{c}") for c in content])
                  .join(pairs, "first_batch_id")
                  .groupBy(F.col("batch_id").alias("_f_batch_id"), *[f"_f_{c}" for c in content])
                  .agg(F.count(F.lit(1)).alias("n_first")))
        cond = [F.col("batch_id") == F.col("_f_batch_id")] + [
            F.col(c).eqNullSafe(F.col(f"_f_{c}")) for c in content]
        both = again.join(before, cond, "full").select(
            F.coalesce(F.col("batch_id"), F.col("_f_batch_id")).alias("batch_id"),
            F.coalesce("n_again", F.lit(0)).alias("a"), F.coalesce("n_first", F.lit(0)).alias("f"))
        results.append(both.groupBy("batch_id").agg(
            F.sum("a").alias("line_count"),
            F.max(F.when(F.col("a") != F.col("f"), 1).otherwise(0)).alias("_diff")))
    verdict = results[0].unionByName(results[1])
    # Both deliveries empty: equal (empty) multisets, so no verdict row means the same content.
    return (resent.join(verdict, "batch_id", "left")
            .select("batch_id", "entity", "file_name", "landed_at", "first_batch_id", "first_landed_at",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    F.coalesce(F.col("_diff") == 0, F.lit(True)).alias("same_content")))


def late_orders(loaded_orders: DataFrame, days: int = 7) -> DataFrame:
    """Orders whose first line arrived more than ``days`` after the order date."""
    first = loaded_orders.groupBy("ORDER_ID").agg(
        F.min_by(F.struct("ORDER_DATE", "batch_id", "landed_at"),
                 F.struct("landed_at", "batch_id", "line_no")).alias("f"))
    late = F.datediff(F.to_date("f.landed_at"), F.col("f.ORDER_DATE"))
    return (first.select("ORDER_ID", F.col("f.ORDER_DATE").alias("ORDER_DATE"),
                         F.col("f.batch_id").alias("batch_id"), F.col("f.landed_at").alias("landed_at"),
                         late.alias("days_late"))
            .where(F.col("days_late") > days))


def late_file_alerts(loaded_orders: DataFrame, batches: DataFrame, days: int = 7) -> DataFrame:
    """Order files with orders that first arrived more than ``days`` late, ranked within their source.

    An order belongs to the file that brought its first line.  The source is
    the first part of the file's name.
    """
    first = loaded_orders.groupBy("ORDER_ID").agg(
        F.min_by(F.struct("ORDER_DATE", "batch_id", "landed_at"), F.struct("landed_at", "batch_id", "line_no")).alias("f"))
    lag = F.datediff(F.to_date("f.landed_at"), F.col("f.ORDER_DATE"))
    files = first.groupBy(F.col("f.batch_id").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("order_count"), F.count_if(lag > days).alias("late_count"), F.max(lag).alias("max_days_late"))
    name = F.substring_index("file_name", "/", -1)
    named = (files.join(batches.select("batch_id", "file_name", "landed_at"), "batch_id")
             .withColumn("source", F.substring_index(name, "_", 1)))
    # Windows over one row per delivered file.
    of_source = Window.partitionBy("source")
    rank = F.row_number().over(of_source.orderBy(F.col("late_count").desc(), "batch_id"))
    return (named.withColumn("alert_rank", rank)
            .withColumn("source_late_share", F.sum("late_count").over(of_source) / F.sum("order_count").over(of_source))
            .where("late_count > 0")
            .select("source", "alert_rank", "batch_id", "file_name", "landed_at", "order_count", "late_count",
                    (F.col("late_count") / F.col("order_count")).alias("late_share"), "max_days_late", "source_late_share"))


def landing_lag_by_batch(loaded_orders: DataFrame, late_after: int = 7) -> DataFrame:
    """Per accepted order file: loaded rows, order date range, greatest lag and late rows."""
    lag = F.datediff(F.to_date("landed_at"), F.col("ORDER_DATE"))
    return (loaded_orders.withColumn("_lag", lag)
            .groupBy("batch_id", "landed_at")
            .agg(F.count(F.lit(1)).alias("loaded_rows"), F.min("ORDER_DATE").alias("min_order_date"),
                 F.max("ORDER_DATE").alias("max_order_date"), F.max("_lag").alias("max_lag_days"),
                 F.count(F.when(F.col("_lag") > late_after, 1)).alias("late_rows")))


def order_status_transitions(loaded_orders: DataFrame) -> DataFrame:
    """How often orders move from one status to another across their versions.

    Each line is compared with the previous line of the same order in landing
    order; equal statuses in a row collapse, so each change is one transition.
    """
    lines = loaded_orders.withColumn("_status", normalize_code("STATUS"))
    order = Window.partitionBy("ORDER_ID").orderBy("landed_at", "batch_id", "line_no")
    prev = lines.select("_status", F.lag(F.struct("_status")).over(order).alias("_prev"))
    moves = prev.where(F.col("_prev").isNotNull()
                       & ~F.col("_prev._status").eqNullSafe(F.col("_status")))
    return (moves.groupBy(F.col("_prev._status").alias("from_status"), F.col("_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def customer_changes_by_batch(loaded_customers: DataFrame) -> DataFrame:
    """Per customer file: ids it introduces, changes, or repeats unchanged.

    Needs loaded customer lines with the delivered text columns (``*_TEXT``).
    Each id is reduced to its last line per file first, so the per-id
    comparison runs over at most one row per file.
    """
    texts = [f"{c}_TEXT" for c in CUSTOMER_COLUMNS[1:]]
    per_file = (loaded_customers.groupBy("CUSTOMER_ID", "batch_id", "landed_at")
                .agg(F.max_by(F.struct(*texts), F.col("line_no")).alias("_v")))
    w = Window.partitionBy("CUSTOMER_ID").orderBy("landed_at", "batch_id")
    cmp = per_file.withColumn("_before", F.lag("_v").over(w))
    same = F.lit(True)
    for t in texts:
        same = same & F.col(f"_before.{t}").eqNullSafe(F.col(f"_v.{t}"))
    kind = F.when(F.col("_before").isNull(), "new").when(same, "unchanged").otherwise("changed")
    return (cmp.withColumn("_kind", kind).groupBy("batch_id", "landed_at")
            .agg(F.count(F.when(F.col("_kind") == "new", 1)).alias("new_customers"),
                 F.count(F.when(F.col("_kind") == "changed", 1)).alias("changed_customers"),
                 F.count(F.when(F.col("_kind") == "unchanged", 1)).alias("unchanged_customers")))
