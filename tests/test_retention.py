"""Old versions of the customer table and purged personal data leave no files behind."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stratalake.plans.retention import CustomerVersions
from stratalake.session import fresh_dir
from stratalake.sources.catalog import Warehouse

# Customers made up for the test: Bo changes the mailbox in February and is purged later.
LINES = [(1, "Ann", "Lee", "ann@x.org", datetime(2023, 1, 5)), (2, "Bo", "Ek", "bo@x.org", datetime(2023, 1, 31, 23)),
         (2, "Bo", "Ek", "new@x.org", datetime(2023, 2, 1)), (3, "Cy", "Ito", "cy@x.org", datetime(2023, 3, 9))]


@pytest.fixture
def versions(spark):
    root = fresh_dir(spark, "warehouse")
    tag = root.rsplit("-", 1)[-1]
    lines = spark.createDataFrame([(i, k, t, c, f, n, e) for k, (c, f, n, e, t) in enumerate(LINES) for i in [7]],
                                  "batch_id long, line_no long, landed_at timestamp_ntz, id long, FIRST_NAME string, LAST_NAME string, EMAIL string")
    lines = lines.select("*", F.col("id").cast("decimal(38,0)").alias("CUSTOMER_ID"), F.lit(" us").alias("COUNTRY"),
                         F.lit(date(2023, 1, 1)).alias("SIGNUP_DATE"), F.lit("active").alias("STATUS"))
    made = CustomerVersions(spark, Warehouse(root, f"raw_{tag}", f"curated_{tag}", f"publish_{tag}"))
    made.store(lines, date(2023, 1, 1), date(2023, 4, 1))
    return made


def _mailboxes(df):
    return sorted((int(r.CUSTOMER_ID), r.EMAIL) for r in df.collect())


def test_versions_hold_what_was_known_at_each_month_end(versions):
    assert _mailboxes(versions.read(date(2023, 1, 1))) == [(1, "ann@x.org"), (2, "bo@x.org")]
    assert _mailboxes(versions.read(date(2023, 2, 1))) == [(1, "ann@x.org"), (2, "new@x.org")]
    assert _mailboxes(versions.read(date(2023, 4, 1))) == [(1, "ann@x.org"), (2, "new@x.org"), (3, "cy@x.org")]


def test_expired_versions_and_purged_names_are_gone_from_storage(spark, versions):
    where = spark.sql(f"DESCRIBE TABLE EXTENDED {versions.table}").where("col_name = 'Location'").first().data_type
    purged = spark.createDataFrame([(2,), (99,)], "CUSTOMER_ID long")
    want = [(date(2023, 1, 1), False, 2, None), (date(2023, 2, 1), False, 2, None),
            (date(2023, 3, 1), True, 3, 1), (date(2023, 4, 1), True, 3, 1)]
    for _ in range(2):
        log = versions.expire(date(2023, 3, 1), purged)
        assert sorted((r.version_month, r.kept, r.customers, r.purged_customers) for r in log.collect()) == want
        files = spark.read.parquet(where)
        assert files.count() == 6 and files.where("FIRST_NAME = 'Bo' OR EMAIL LIKE '%o@x.org' OR EMAIL LIKE 'new%'").count() == 0
        assert _mailboxes(versions.read(date(2023, 3, 1))) == [(1, "ann@x.org"), (2, None), (3, "cy@x.org")]
        assert {r.revision for r in log.where("kept").collect()} == {1}
    with pytest.raises(LookupError):
        versions.read(date(2023, 1, 1))
