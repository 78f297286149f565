"""Runnable jobs: each takes a session and the folder of landing tables.

Every job reads the landing tables (``feed_batches``, ``customer_feed``,
``order_feed`` and, for models, ``churn_labels``) from ``folder`` and returns
its result as a DataFrame.  Jobs that store tables write them under the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import date
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.operators import current as cur
from stratalake.operators import load as ld
from stratalake.operators.validate import batch_verdicts, validate_feed_headers as _validate
from stratalake.plans import refresh
from stratalake.operators import history as hist
from stratalake.plans import approx, reports, revisions, trends, upkeep, withdrawal
from stratalake.plans import feed_checks as checks
from stratalake.plans.current_tables import merge_into_current
from stratalake.plans.history_tables import maintain_history
from stratalake.plans.retention import CustomerVersions
from stratalake.session import fresh_dir, shared_root
from stratalake.sources.catalog import (Warehouse, ensure_layers, point_table, replace_table,
                                        write_version)
from stratalake.sources.landing import Landing, read_landing, read_table


class Layers:
    """Lazily built layers over one landing zone, shared by the jobs below."""

    def __init__(self, spark: SparkSession, folder: str, landing: Landing | None = None):
        self.spark = spark
        self.landing: Landing = landing or read_landing(spark, folder)
        self.assessed = batch_verdicts(self.landing.batches)

    def lines(self, entity: str, keep_text: bool = False) -> DataFrame:
        return ld.loaded_lines(self.landing, entity, self.assessed, keep_text=keep_text)

    def typed(self, entity: str) -> DataFrame:
        return ld.typed_lines(self.landing.lines(entity), self.assessed, entity)

    def current_customers(self) -> DataFrame:
        valid = F.col("accepted") & F.col("coerced")
        return cur.upsert_customers(self.typed("customers"), valid=valid)

    def current_orders(self) -> DataFrame:
        valid = F.col("accepted") & F.col("coerced")
        return cur.upsert_orders(self.typed("orders"), valid=valid)

    def stored_customers(self) -> DataFrame:
        """Current customers, written once: for jobs that read them several times."""
        return _written_once(self.spark, self.current_customers(), "current-customers")

    def stored_orders(self) -> DataFrame:
        """Current orders, written once: for jobs that read them several times."""
        return _written_once(self.spark, self.current_orders(), "current-orders")


def _written_once(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """``rows`` as stored in a folder of their own, so that reading them again does not work them out again."""
    path = f"{fresh_dir(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _warehouse(spark: SparkSession) -> Warehouse:
    """A warehouse of its own for one job run: a fresh folder and layer databases named after it."""
    root = fresh_dir(spark, "warehouse")
    tag = root.rsplit("-", 1)[-1]
    return Warehouse(root=root, raw_db=f"raw_stage_{tag}", curated_db=f"curated_mart_{tag}",
                     publish_db=f"publish_reporting_{tag}")


# ---------------------------------------------------------------- validation and load

def validate_feed_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header verdict per delivered file: missing and extra columns, first delivery, accepted."""
    return _validate(read_landing(spark, folder).batches)


def load_customers_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the raw customer table with the coercible lines of accepted files."""
    layers = Layers(spark, folder)
    return refresh.load_raw_table(spark, layers.landing, _warehouse(spark), "customers",
                                  layers.assessed)


def load_orders_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the raw order table with the coercible lines of accepted files."""
    layers = Layers(spark, folder)
    return refresh.load_raw_table(spark, layers.landing, _warehouse(spark), "orders",
                                  layers.assessed)


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the rejected lines of first deliveries."""
    layers = Layers(spark, folder)
    wh = _warehouse(spark)
    ensure_layers(spark, wh)
    path = write_version(ld.quarantine_bad_rows(layers.landing, layers.assessed), wh, wh.quarantine)
    point_table(spark, wh.quarantine, path)
    return spark.table(wh.quarantine)


def curate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw customer table, then store its business columns as the curated table."""
    layers = Layers(spark, folder)
    wh = _warehouse(spark)
    refresh.load_raw_table(spark, layers.landing, wh, "customers", layers.assessed)
    return refresh.curate_table(spark, wh, "customers")


def curate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw order table, then store its business columns as the curated table."""
    layers = Layers(spark, folder)
    wh = _warehouse(spark)
    refresh.load_raw_table(spark, layers.landing, wh, "orders", layers.assessed)
    return refresh.curate_table(spark, wh, "orders")


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every layer from the landed files and return the published customer_orders view."""
    return refresh.full_refresh(spark, read_landing(spark, folder), _warehouse(spark))


def published_view_by_country(spark: SparkSession, folder: str, country: str = "IN") -> DataFrame:
    """Rows of the published view for one country, as a report reader filters it."""
    from stratalake.functions.coerce import normalize_code
    view = full_refresh(spark, folder)
    return view.where(normalize_code("COUNTRY") == F.upper(F.lit(country)))


# ---------------------------------------------------------------- current tables

def upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all customer lines into the stored current customer table."""
    layers = Layers(spark, folder)
    wh = _warehouse(spark)
    return merge_into_current(spark, wh, "customers", layers.lines("customers"))


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all order lines into the stored current order table."""
    layers = Layers(spark, folder)
    wh = _warehouse(spark)
    return merge_into_current(spark, wh, "orders", layers.lines("orders"))


def current_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish current customers with their current orders as a view and return it."""
    layers = Layers(spark, folder)
    report = reports.current_customer_orders(layers.current_customers(), layers.current_orders())
    wh = _warehouse(spark)
    ensure_layers(spark, wh)
    replace_table(spark, wh, f"{wh.publish_db}.current_customer_orders", report)
    return spark.table(f"{wh.publish_db}.current_customer_orders")


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer history file by file in landing order and return it."""
    layers = Layers(spark, folder)
    span = (layers.landing.batches.where(F.col("entity") == "customers")
            .agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first())
    cutoffs = [span.lo + (span.hi - span.lo) / 2] if span.lo is not None else []
    return maintain_history(spark, _warehouse(spark), layers.lines("customers", keep_text=True),
                            cutoffs)


# ---------------------------------------------------------------- reports on current tables

def _on_current(report):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        layers = Layers(spark, folder)
        return report(layers.current_customers(), layers.current_orders())
    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


def _on_orders(report):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return report(Layers(spark, folder).current_orders())
    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


orphan_orders = _on_current(reports.orphan_orders)
customers_without_orders = _on_current(reports.customers_without_orders)
referential_integrity_summary = _on_current(reports.referential_integrity_summary)
revenue_change_points = _on_current(trends.revenue_change_points)
customer_order_summary = _on_current(reports.customer_order_summary)
revenue_by_country = _on_current(reports.revenue_by_country)
repeat_purchase_rate = _on_current(reports.repeat_purchase_rate)
first_order_latency = _on_current(reports.first_order_latency)
signup_cohorts = _on_current(reports.signup_cohorts)
email_domain_summary = _on_current(reports.email_domain_summary)
monthly_revenue_rollup = _on_current(reports.monthly_revenue_rollup)
revenue_cube = _on_current(reports.revenue_cube)
top_customers_by_revenue = _on_current(reports.top_customers_by_revenue)
top_customers_per_country = _on_current(reports.top_customers_per_country)
amount_percentiles_by_country = _on_current(reports.amount_percentiles_by_country)
cohort_retention = _on_current(reports.cohort_retention)
rfm_segments = _on_current(reports.rfm_segments)
approx_amount_quantiles = _on_current(approx.approx_amount_quantiles)
sample_orders_by_country = _on_current(approx.sample_orders_by_country)

daily_revenue = _on_orders(reports.daily_revenue)
cancellation_rate_by_month = _on_orders(reports.cancellation_rate_by_month)
amount_range_violations = _on_orders(reports.amount_range_violations)
amount_band_histogram = _on_orders(reports.amount_band_histogram)
rolling_7day_revenue = _on_orders(reports.rolling_7day_revenue)
customer_running_total = _on_orders(reports.customer_running_total)
order_gap_days = _on_orders(reports.order_gap_days)
purchase_episodes = _on_orders(reports.purchase_episodes)
order_amount_outliers = _on_orders(reports.order_amount_outliers)
approx_distinct_customers_by_day = _on_orders(approx.approx_distinct_customers_by_day)
approx_top_customers = _on_orders(approx.approx_top_customers)


def country_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers per normalised country and status."""
    return reports.country_status_mix(Layers(spark, folder).current_customers())


# ---------------------------------------------------------------- landing checks

def exact_repeat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines that arrived more than once within the same file, with their copy count."""
    return checks.exact_repeat_lines(read_landing(spark, folder))


def feed_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed text column: rows, NULLs, blanks, values failing coercion, distinct values."""
    return checks.feed_value_profile(read_landing(spark, folder))


def approx_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed text column: rows, NULLs and a HyperLogLog estimate of distinct values."""
    return checks.approx_feed_profile(read_landing(spark, folder))


def reconcile_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: announced, arrived, loaded and quarantined line counts."""
    layers = Layers(spark, folder)
    return checks.reconcile_batch_counts(layers.assessed, {e: layers.typed(e) for e in ("customers", "orders")})


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Re-delivered files with their first delivery and whether the content repeats it."""
    layers = Layers(spark, folder)
    return checks.resent_files(layers.landing, layers.assessed)


def late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose first line landed more than seven days after the order date."""
    return checks.late_orders(Layers(spark, folder).lines("orders"))


def late_file_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Order files that brought orders more than seven days late, ranked per source."""
    layers = Layers(spark, folder)
    return checks.late_file_alerts(layers.lines("orders"), layers.landing.batches)


def landing_lag_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted order file: how far its loaded orders lag behind its landing."""
    return checks.landing_lag_by_batch(Layers(spark, folder).lines("orders"))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often orders move from one status to another across their versions."""
    return checks.order_status_transitions(Layers(spark, folder).lines("orders"))


def customer_changes_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer file: customers it introduces, changes and repeats unchanged."""
    return checks.customer_changes_by_batch(Layers(spark, folder).lines("customers", keep_text=True))


# ---------------------------------------------------------------- history

def point_in_time_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each current order with the customer version valid at the end of its order day."""
    layers = Layers(spark, folder)
    history = hist.customer_history_scd2(layers.lines("customers", keep_text=True))
    return hist.point_in_time_customer_orders(layers.current_orders(), history)


def active_customers_by_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers per country at each month end of 2023-2024, by the version valid then."""
    layers = Layers(spark, folder)
    return hist.active_customers_by_month_end(
        hist.customer_history_scd2(layers.lines("customers", keep_text=True)))


def shared_email_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids linked through a shared mailbox, in any version."""
    from stratalake.functions.coerce import normalize_email
    from stratalake.operators.components import linked_groups
    lines = Layers(spark, folder).lines("customers")
    links = (lines.select("CUSTOMER_ID", normalize_email("EMAIL").alias("mailbox"))
             .where(F.col("mailbox") != ""))
    return linked_groups(links, "CUSTOMER_ID", "mailbox")


# ---------------------------------------------------------------- revisions and upkeep

def published_changes(spark: SparkSession, folder: str, since: date = date(2024, 1, 1)) -> DataFrame:
    """Rows of the current customer orders added, removed or changed by files landed since a day."""
    landing = read_landing(spark, folder)

    def state(batches: DataFrame) -> DataFrame:
        layers = Layers(spark, folder, Landing(batches, landing.customer_lines, landing.order_lines))
        return reports.current_customer_orders(layers.current_customers(), layers.current_orders())

    earlier = landing.batches.where(F.col("landed_at") < F.lit(since).cast("timestamp_ntz"))
    return revisions.published_changes(state(earlier), state(landing.batches))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Each order month's completed revenue as known at every later month's close."""
    return revisions.revenue_restatement(Layers(spark, folder).lines("orders"))


def expected_final_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each order month's completed revenue as known now, and as expected once all late changes have arrived."""
    return trends.expected_final_revenue(revenue_restatement(spark, folder))


def customer_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How long the customers of each signup month keep buying, up to the day of the last order file."""
    layers = Layers(spark, folder)
    landed = layers.assessed.where("accepted AND entity = 'orders'").agg(F.to_date(F.max("landed_at"))).first()[0]
    return trends.customer_survival(layers.current_customers(), layers.current_orders(), landed or date(1970, 1, 1))


def distinct_customers_any_range(spark: SparkSession, folder: str) -> DataFrame:
    """Store a customer sketch of every order date, then answer all ranges of months from the sketches alone."""
    layers, wh = Layers(spark, folder), _warehouse(spark)
    ensure_layers(spark, wh)
    table = f"{wh.publish_db}.daily_customer_sketches"
    replace_table(spark, wh, table, approx.daily_customer_sketches(layers.current_orders()))
    return approx.distinct_customers_any_range(spark.table(table))


def customer_merge_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids and store accounts of one person, ranked as candidates for merging."""
    customers = Layers(spark, folder).current_customers()
    accounts = read_table(spark, folder, "store_accounts")
    return upkeep.customer_merge_candidates(upkeep.with_store_accounts(customers, accounts))


def misspelled_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of customer ids and store accounts whose names and mailbox nearly agree, as misspelt entries do."""
    customers, accounts = Layers(spark, folder).current_customers(), read_table(spark, folder, "store_accounts")
    return upkeep.misspelled_customers(upkeep.with_store_accounts(customers, accounts))


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store the current tables, merge customers with several ids in them, and return the customers."""
    layers, wh = Layers(spark, folder), _warehouse(spark)
    for entity in ("customers", "orders"):
        merge_into_current(spark, wh, entity, layers.lines(entity))
    return upkeep.merge_duplicate_customers(spark, wh, read_table(spark, folder, "store_accounts"))


def purge_inactive_customers(spark: SparkSession, folder: str, cutoff: date = date(2024, 1, 1)) -> DataFrame:
    """Build all customer tables, purge inactive customers' personal data in them, and return the raw table."""
    layers, wh = Layers(spark, folder), _warehouse(spark)
    refresh.full_refresh(spark, layers.landing, wh)
    for entity in ("customers", "orders"):
        merge_into_current(spark, wh, entity, layers.lines(entity))
    maintain_history(spark, wh, layers.lines("customers", keep_text=True))
    return upkeep.purge_inactive_customers(spark, wh, cutoff)


def expire_table_versions(spark: SparkSession, folder: str, keep_from: date = date(2024, 10, 1),
                          cutoff: date = date(2024, 1, 1)) -> DataFrame:
    """Store the customers of each month of 2023-2024, delete old versions and purged data, and return the version log."""
    layers = Layers(spark, folder)
    versions = CustomerVersions(spark, _warehouse(spark))
    versions.store(layers.lines("customers"), date(2023, 1, 1), date(2024, 12, 1))
    purged = upkeep.expired_customers(layers.current_customers(), layers.current_orders(), cutoff)
    return versions.expire(keep_from, purged).drop("revision")


def repair_quarantined_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders and quarantine, then move the rejected lines whose meaning is plain to the orders."""
    layers, wh = Layers(spark, folder), _warehouse(spark)
    refresh.load_raw_table(spark, layers.landing, wh, "orders", layers.assessed)
    replace_table(spark, wh, wh.quarantine, ld.quarantine_bad_rows(layers.landing, layers.assessed))
    return upkeep.repair_quarantined_orders(spark, wh, layers.landing, layers.assessed)


def withdraw_order_files(spark: SparkSession, folder: str, first: date = date(2024, 1, 1),
                         last: date = date(2024, 3, 31)) -> DataFrame:
    """Take back the order files that landed from ``first`` to ``last`` and list the current orders that this changes."""
    layers, wh = Layers(spark, folder), _warehouse(spark)
    refresh.full_refresh(spark, layers.landing, wh)
    merge_into_current(spark, wh, "orders", layers.lines("orders"))
    files = withdrawal.order_files_landed(layers.assessed, first, last)
    return withdrawal.withdraw_order_files(spark, wh, layers.landing, layers.assessed, files)


# ---------------------------------------------------------------- files, increments, generation

def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the curated orders as CSV, in the place of the last export, and read them back, coerced, by header name."""
    from stratalake.functions.coerce import coerce_date, coerce_number
    from stratalake.schemas import ORDER_COLUMNS
    from stratalake.sources.csv_files import current_export, read_csv, write_csv
    # Exports of one landing zone replace each other.
    exports = f"{shared_root(spark)}/exports/orders-{crc32(folder.encode()):08x}"
    write_csv(curate_orders(spark, folder), exports)
    text = read_csv(spark, current_export(spark, exports), ORDER_COLUMNS)
    return text.select(coerce_number("ORDER_ID").alias("ORDER_ID"),
                       coerce_number("CUSTOMER_ID").alias("CUSTOMER_ID"),
                       coerce_date("ORDER_DATE").alias("ORDER_DATE"),
                       coerce_number("AMOUNT").alias("AMOUNT"), F.col("STATUS"))


def incremental_load_orders(spark: SparkSession, folder: str, runs: int = 4) -> DataFrame:
    """Load order files in scheduled runs, each new file exactly once, and read the raw table.

    Runs see the files landed up to evenly spaced times across the landing
    span, the last run sees everything.
    """
    landing = read_landing(spark, folder)
    store = refresh.IncrementalOrderStore(fresh_dir(spark, "orders-incremental"))
    span = (landing.batches.where(F.col("entity") == "orders")
            .agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first())
    if span.lo is not None:
        for k in range(1, runs):
            store.run(spark, landing, landed_until=span.lo + (span.hi - span.lo) * k / runs)
    store.run(spark, landing)
    return store.table(spark).drop("LOAD_TS")


def generate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """A synthetic stand-in for every current customer, for test systems that may not hold personal data."""
    from stratalake.sources import generate
    return generate.stand_in_customers(Layers(spark, folder).current_customers(), seed=42, as_of=date(2024, 12, 31))


def generate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """A synthetic stand-in for every current order, spread over the stand-in customers like the real ones."""
    from stratalake.sources import generate
    layers = Layers(spark, folder)
    return generate.stand_in_orders(layers.stored_customers(), layers.stored_orders(), seed=42,
                                    as_of=date(2024, 12, 31))


# ---------------------------------------------------------------- models

def churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the churn classifier on labelled customers and score every current customer."""
    from stratalake.plans import models
    layers = Layers(spark, folder)
    labels = read_table(spark, folder, "churn_labels")
    return models.churn_model(spark, layers.current_customers(), layers.current_orders(), labels,
                              fresh_dir(spark, "churn-model"))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """K-means segments of buying customers by recency, frequency and monetary value."""
    from stratalake.plans import models
    layers = Layers(spark, folder)
    return models.customer_segments(layers.current_customers(), layers.current_orders())


def daily_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue forecast per country for the 28 days after the last order date."""
    from stratalake.plans import models
    layers = Layers(spark, folder)
    return models.daily_revenue_forecast(layers.current_customers(), layers.stored_orders())


def customer_value_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted completed revenue per current customer over the next 90 days."""
    from stratalake.plans import models
    layers = Layers(spark, folder)
    return models.customer_value_prediction(spark, layers.stored_customers(), layers.stored_orders(),
                                            fresh_dir(spark, "value-model"))


# ---------------------------------------------------------------- single steps of the load

def order_number_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Every number field of every order line: its delivered text and the coerced value."""
    from stratalake.functions.coerce import coerce_number
    lines = read_landing(spark, folder).order_lines
    melted = lines.select("batch_id", "line_no", F.inline(F.array(*[
        F.struct(F.lit(c.upper()).alias("column_name"), F.col(c).alias("text"))
        for c in ("order_id", "customer_id", "amount")])))
    return melted.withColumn("value", coerce_number("text"))


def date_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Every date field of every feed line: its delivered text and the coerced date."""
    from stratalake.functions.coerce import coerce_date
    landing = read_landing(spark, folder)
    orders = landing.order_lines.select(F.lit("orders").alias("entity"), "batch_id", "line_no",
                                        F.col("order_date").alias("text"))
    customers = landing.customer_lines.select(F.lit("customers").alias("entity"), "batch_id", "line_no",
                                              F.col("signup_date").alias("text"))
    return orders.unionByName(customers).withColumn("value", coerce_date("text"))


def load_time_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """After one raw order load: rows, rows with a load time and distinct load times."""
    raw = load_orders_raw(spark, folder)
    return raw.agg(F.count(F.lit(1)).alias("rows"), F.count("LOAD_TS").alias("stamped_rows"),
                   F.countDistinct("LOAD_TS").alias("distinct_stamps"))


def _landing_midpoint(landing: Landing, entity: str):
    span = (landing.batches.where(F.col("entity") == entity)
            .agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first())
    return span.lo + (span.hi - span.lo) / 2 if span.lo is not None else None


def reset_and_reload_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load all order files, reset the raw table, load only the files of the first half of the span.

    The reset empties the table, so the result holds the second load alone.
    """
    from stratalake.sources.catalog import append_rows, reset_raw_table
    layers = Layers(spark, folder)
    wh = _warehouse(spark)
    ensure_layers(spark, wh)
    table = reset_raw_table(spark, wh, "orders")
    append_rows(ld.load_raw(layers.landing, "orders", layers.assessed), table)
    reset_raw_table(spark, wh, "orders")
    mid = _landing_midpoint(layers.landing, "orders")
    early = layers.assessed.where(F.col("landed_at") <= F.lit(mid))
    append_rows(ld.load_raw(layers.landing, "orders", early), table)
    return spark.table(table).drop("LOAD_TS")


def replace_curated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Store curated orders, replace them with the completed ones, then empty the raw source.

    The stored copy keeps the second result: replacing a table swaps its rows,
    and later changes to the source do not reach it.
    """
    from stratalake.functions.coerce import normalize_code
    from stratalake.sources.catalog import reset_raw_table
    layers = Layers(spark, folder)
    wh = _warehouse(spark)
    raw = refresh.load_raw_table(spark, layers.landing, wh, "orders", layers.assessed)
    refresh.curate_table(spark, wh, "orders")
    replace_table(spark, wh, wh.orders,
                  refresh.curate(raw, "orders").where(normalize_code("STATUS") == "COMPLETED"))
    reset_raw_table(spark, wh, "orders")
    return spark.table(wh.orders)


def view_after_order_replacement(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the view, then replace the curated orders with the current orders and read it.

    The view is not redefined; it shows the replaced orders.
    """
    from stratalake.sources.catalog import read_view
    layers = Layers(spark, folder)
    wh = _warehouse(spark)
    refresh.full_refresh(spark, layers.landing, wh)
    replace_table(spark, wh, wh.orders, layers.current_orders())
    return read_view(spark, wh)
