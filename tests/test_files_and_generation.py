"""CSV folders and synthetic generation."""

from datetime import date

from pyspark.sql import functions as F

from stratalake.session import fresh_dir
from stratalake.sources import generate
from stratalake.sources.csv_files import current_export, read_csv, write_csv


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up text with quotes, commas, line breaks, spaces, empty and missing values.
    rows = [("1", 'a "q", b', "x"), ("2", "line\nbreak", " padded "), ("3", "", None),
            ("4", "NULL", "back\\slash"), ("5", 'x"y', "end\r"), ("6", "\\N", "\\\\N")]
    df = spark.createDataFrame(rows, "ID string, TEXT string, NOTE string").repartition(3)
    root = fresh_dir(spark, "csv-test")
    first = write_csv(df, root)
    path = write_csv(df, root)
    assert first != path
    back = read_csv(spark, path, ["NOTE", "ID", "TEXT"])
    assert back.columns == ["NOTE", "ID", "TEXT"]
    assert sorted(tuple(r) for r in back.select("ID", "TEXT", "NOTE").collect()) == sorted(rows)


def test_csv_files_stay_small_enough_for_one_task(spark, monkeypatch):
    monkeypatch.setattr("stratalake.sources.csv_files.ROWS_PER_FILE", 100, raising=False)
    path = write_csv(spark.range(950).selectExpr("cast(id AS string) AS ID").coalesce(1), fresh_dir(spark, "csv-test"))
    rows = read_csv(spark, path, ["ID"]).withColumn("file", F.input_file_name())
    assert max(r["count"] for r in rows.groupBy("file").count().collect()) == 100
    assert sorted(int(r.ID) for r in rows.collect()) == list(range(950))


def test_readers_get_the_last_csv_export(spark):
    root = fresh_dir(spark, "csv-test")
    for name in ("first", "second"):
        write_csv(spark.createDataFrame([(name,)], "NAME string"), root)
        assert [r.NAME for r in read_csv(spark, current_export(spark, root), ["NAME"]).collect()] == [name]


def test_csv_reads_by_header_name_and_rejects_missing(spark):
    path = f"{fresh_dir(spark, 'csv-test')}/hdr"
    spark.createDataFrame([("7", "x", "extra")], "amount string, status string, SOURCE_REF string") \
        .write.option("header", "true").csv(path)
    got = read_csv(spark, path, ["STATUS", "AMOUNT"]).collect()
    assert [tuple(r) for r in got] == [("x", "7")]
    try:
        read_csv(spark, path, ["ORDER_ID"])
        raise AssertionError("a missing column must be an error")
    except ValueError:
        pass


def test_draws_are_fixed_by_seed_tag_and_id(spark):
    ids = spark.range(1, 6)
    got = [r[0] for r in ids.select(generate.random_int(42, "amount", F.col("id"), 100, 5000)).collect()]
    assert got == [4452, 4701, 2323, 4695, 1484]


def test_generated_rows_do_not_depend_on_partitioning(spark):
    a = generate.generate_orders(spark, 500, 20, seed=7, as_of=date(2024, 1, 1))
    b = generate.generate_orders(spark, 500, 20, seed=7, as_of=date(2024, 1, 1)).repartition(7)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    stats = a.agg(F.min("CUSTOMER_ID"), F.max("CUSTOMER_ID"), F.min("AMOUNT"), F.max("AMOUNT"),
                  F.countDistinct("ORDER_ID")).first()
    assert stats[0] >= 1 and stats[1] <= 20 and stats[2] >= 100 and stats[3] <= 5000 and stats[4] == 500
    c = generate.generate_customers(spark, 300, seed=7).collect()
    assert {r.COUNTRY for r in c} == {"US", "IN", "UK"}
    assert c[0].EMAIL == "user1@mail.com" and c[0].FIRST_NAME == "First1"


def test_csv_empty_fields_read_as_empty_strings(spark):
    path = f"{fresh_dir(spark, 'csv-test')}/empty"
    spark.createDataFrame([("A,B,C",), ('1,,""',)], "value string").coalesce(1).write.text(path)
    assert [tuple(r) for r in read_csv(spark, path, ["A", "B", "C"]).collect()] == [("1", "", "")]
