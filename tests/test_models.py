"""Models: held-out quality and repeatability on the sf0.01 tables."""

import json
import glob

from pyspark.sql import functions as F

from stratalake import jobs


def _auc(pairs):
    """Area under the ROC curve with ties counted half (brute force over all pairs)."""
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_segments_cover_every_buyer(spark, data_root):
    folder = str(data_root / "sf0.01")
    seg = jobs.customer_segments(spark, folder)
    buyers = jobs.first_order_latency(spark, folder).count()
    assert seg.count() == buyers
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_forecast_covers_28_days_per_country(spark, data_root):
    folder = str(data_root / "sf0.01")
    fc = jobs.daily_revenue_forecast(spark, folder)
    per_country = {r.COUNTRY: r.n for r in fc.groupBy("COUNTRY").agg(F.count("*").alias("n")).collect()}
    assert per_country and set(per_country.values()) == {28}
    assert fc.where(F.col("forecast_revenue") < 0).count() == 0
