"""Current tables: how the latest line of each key is found."""

from stratalake.operators.current import latest_by_key


def test_lines_are_dealt_out_by_key_before_they_are_sorted(spark):
    rows = spark.createDataFrame([(k % 40, f"v{k}", k) for k in range(200)], "k bigint, v string, at bigint").coalesce(1)
    latest = latest_by_key(rows, "k", ["v"], ["at"])
    above, below = latest._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)
    assert "Sort" in above and "Sort" not in below and "Exchange" not in below
    assert sorted(map(tuple, latest.collect())) == [(k, f"v{160 + k}") for k in range(40)]
