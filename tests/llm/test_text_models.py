"""Trained scores on held-out tables, and their results for odd texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratalake.llm import jobs
from stratalake.llm.language_id import fit_language_model, keep_identified, language_of
from stratalake.llm.quality import _count_grams, _gram_counts, fit_log_ratios, judged, quality_measures, token_grams
from stratalake.llm.sampling import training_rows
from stratalake.llm.secrets import SecretModel, mask_secrets, random_strings, secret_spans
from stratalake.llm.toxicity import fit_toxicity_model, toxicity

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "12 %% 34"), (5, "the " * 60_000), (5, "é"), (None, "a b c")]


@pytest.fixture
def odd(spark):
    return spark.createDataFrame([(i, t, "s", 0.5) for i, t in ODD], "doc_id long, text string, lang string, score double")


def test_held_out_languages(spark, data_root):
    folder = str(data_root / "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = jobs.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert held.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_texts(spark, odd):
    model = fit_language_model(odd)
    assert model.languages == ["s"]
    got = odd.select("doc_id", language_of(model)("text").alias("f")).select("doc_id", "f.*").collect()
    assert [r.lang for r in got] == ["und"] * 4 + ["s"] * 3
    assert all(0 <= r.score <= 1 for r in got)
    assert keep_identified(odd, model).columns == odd.columns
    nothing = fit_language_model(odd.limit(0))
    assert {r[0] for r in odd.select(language_of(nothing)("text")["lang"]).collect()} == {"und"}


def test_held_out_toxicity(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    scores = {k: np.array([r.score for r in rows if r.toxic == k]) for k in (0, 1)}
    assert (scores[1][:, None] > scores[0][None, :]).mean() > 0.95
    assert (scores[0] >= 0.7).mean() < 0.01


def test_toxicity_of_odd_texts(spark, odd):
    labels = spark.createDataFrame([(4, 1), (5, 0), (9, 1), (3, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        got = [r[0] for r in odd.select(toxicity(fit_toxicity_model(odd, known))("text")).collect()]
        assert len(got) == len(ODD) and all(0 <= s <= 1 for s in got)


def test_quality_counts(spark):
    run = "a b c d e f g h"
    docs = spark.createDataFrame([
        (1, f"{run} x {run}\nline two\n\nline two\n \n#* $ é"), (2, None), (3, ""), (4, "a\x0bb\xa0c")],
        "doc_id long, text string")
    ratios = fit_log_ratios(docs, docs.limit(0))
    got = [tuple(r)[:5] for r in docs.select(quality_measures(ratios)("text").alias("q")).select("q.*").collect()]
    assert got == [(24, 35, 3, 1, 16), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (2, 4, 0, 0, 0)]


def test_each_task_counts_grams_in_one_row(spark):
    texts = [f"word{i} other{i % 7} - word{i}" for i in range(200)]
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").repartition(11)
    assert docs.mapInArrow(_count_grams, "counts binary").count() == 11
    counts = _gram_counts(docs)
    assert (counts == np.bincount(token_grams(texts)[0], minlength=len(counts))).all()


def test_quality_verdicts_follow_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = jobs.document_quality(spark, folder).join(labels, "doc_id").where("not base_failed")
    share = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.99 and share[0] < 0.1


def test_judged_keeps_rows_of_odd_tables(spark, odd):
    assert judged(odd, fit_log_ratios(odd, odd)).count() == len(ODD)


def test_secret_spans(spark):
    # All keys and passwords here are made up for the test.
    ordinary = ["international", "getElementById", "user-preferences", "documentation", "the", "configuration.yaml"] * 50
    model = SecretModel([(s, False) for s in ordinary] + [(s, True) for s in random_strings(500)])
    key = random_strings(3, seed=7)[0]
    texts = ["é Token: 'abcdefghijkl' end", "password: token: abcdefghijklmnop", "AKIA" + "Z" * 13 + " AKIA" + "Z" * 14,
             "id 0123456789abcdef0", f"see {key} there", "configuration-documentation-international", None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [[tuple(s) for s in r[0]] for r in docs.select(secret_spans(model)("text")).collect()]
    assert got == [[("assign", 2, 22)], [], [("access", 18, 36)], [("hex", 3, 20)], [("random", 4, 4 + len(key))], [], [], []]
    masked = [r[0] for r in docs.select(mask_secrets(model)("text")).collect()]
    assert masked[0] == "é [secret]' end" and masked[4] == "see [secret] there" and masked[6:] == [None, ""]


def test_secrets_beside_patterns():
    # All keys here are made up for the test.
    ordinary = ["international", "getElementById", "documentation", "2024-05-17", "1234567890", "configuration.yaml"] * 50
    model = SecretModel([(s, False) for s in ordinary] + [(s, True) for s in random_strings(500)])
    key = random_strings(4, seed=7)[0]
    for digits in ("1234567890123456789-", "1234567890" * 12 + "-"):
        text = f"id {digits}{key} end"
        spans = model.spans(text)
        assert (3, "hex", 2 + len(digits)) in spans
        assert any(kind == "random" and start <= 3 + len(digits) and end == len(text) - 4 for start, kind, end in spans)
    assert [s[1] for s in model.spans(f"token={key}")] == ["assign"]
    assert [s[1] for s in model.spans("documentation/1234567890123456789/international")] == ["hex"]


def test_keys_behind_ordinary_text():
    # All keys and paths here are made up for the test.
    parts = ["usr", "share", "documentation", "international", "configuration", "packages", "include", "readme"]
    paths = ["/".join(parts[i % 8:] + parts[:i % 8]) for i in range(200)]
    model = SecretModel([(s, False) for s in paths] + [(s, True) for s in random_strings(500)])
    for key in random_strings(40, seed=7):
        for text in (f"{paths[3]}/{paths[5]}/{key}", f"{key}/{paths[3]}", f"{paths[1]}/{key}/{paths[2]}"):
            (start, kind, end), = [s for s in model.spans(text) if s[1] == "random"]
            at = text.index(key)
            assert start <= at + 4 and end >= at + len(key) - 4 and end - start <= len(key) + 2 * 19
    assert model.spans("/".join(paths)) == []


def test_long_texts_take_linear_time():
    model = SecretModel([("documentation", False)] * 50 + [(s, True) for s in random_strings(50)])
    # Made-up hexadecimal numbers and a very long run.
    spans = model.spans("0123456789abcdef0 x" * 100_000 + " " + "documentation" * 100_000)
    assert len(spans) == 100_000


def test_training_rows_take_one_row_of_a_repeated_id(spark):
    rows = [(1, f"text {i}", "a") for i in range(60)] + [(i, "text", "b") for i in range(2, 40)] + [(99, None, None)]
    docs = spark.createDataFrame(rows, "id bigint, text string, label string")
    got = training_rows(docs.select("id", "text"), docs, "id", "label", 5).collect()
    assert sorted(r.label for r in got) == ["a"] + ["b"] * 5
    assert [r.text for r in got if r.id == 1] == ["text 0"]
