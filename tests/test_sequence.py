import random
from collections import defaultdict

from stratalake.operators.ranking import count_below


def _rows():
    rnd = random.Random(7)
    rows = []
    # Key 1 is hot: most rows, spread over many chunks.
    for i in range(600):
        key = 1 if i % 3 else rnd.randint(2, 40)
        rows.append((key, rnd.randint(0, 30), i, rnd.randint(-5, 50)))
    return rows


def test_count_below_matches_brute_force(spark):
    rnd = random.Random(3)
    values = [rnd.randint(0, 50) for _ in range(500)] + [7] * 200
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    for ranges in (2, 8, 64):
        ranked = count_below(count_below(df, "v", "lo", ranges=ranges), "v", "hi", ranges=ranges, descending=True)
        got = {r["id"]: (r["lo"], r["hi"]) for r in ranked.collect()}
        for i, v in enumerate(values):
            assert got[i] == (sum(1 for w in values if w < v), sum(1 for w in values if w > v))
    assert count_below(df.limit(0), "v", "lo").count() == 0
