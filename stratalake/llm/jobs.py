"""The corpus operators applied to the text tables of a data folder.

Every job takes a session and the folder that holds ``documents``, ``labels``,
``benchmark`` and ``pages`` as Parquet tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.backoff_scores import backoff_scores
from stratalake.llm.collocations import phrase_collocations
from stratalake.llm.decontamination import benchmark_passages
from stratalake.llm.language_id import fit_language_model, language_of
from stratalake.llm.licences import licence_statements
from stratalake.llm.mixing import mix_sources
from stratalake.llm.near_duplicates import near_duplicate_groups
from stratalake.llm.page_text import extract_main_text
from stratalake.llm.quality import fit_log_ratios, judged
from stratalake.llm.secrets import KINDS, fit_secret_model, secret_spans
from stratalake.llm.sharding import write_shuffled_shards
from stratalake.llm.spelling import spelling_variants, word_counts
from stratalake.llm.storage import new_path
from stratalake.llm.toxicity import fit_toxicity_model, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A document's fold, from its id, for holding out test rows."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus, with sources weighted 5, 2, 1 in turn, takes of each document."""
    return mix_sources(_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stupid-backoff score per word of each document, by the word pairs of all documents."""
    return backoff_scores(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and similarity of the passage."""
    return benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document: 80% common two-word shingles link two documents."""
    return near_duplicate_groups(_table(spark, folder, "documents"), words=2, similarity=0.8)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    model = fit_language_model(docs.where(_fold(4) != 2))
    return (docs.select("doc_id", (_fold(4) == 2).alias("held_out"), language_of(model)("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of each document; labelled good documents are the trusted ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ratios = fit_log_ratios(docs, _table(spark, folder, "labels").where("quality = 1"))
    return judged(docs, ratios).select("doc_id", "quality.*")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts by pattern, all spans, and a digest of the pattern spans."""
    docs = _table(spark, folder, "documents")
    model = fit_secret_model(docs)
    found = docs.select("doc_id", secret_spans(model)("text").alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in KINDS],
                        F.sha2(joined(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    pages = extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("bigint").alias("n_chars"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in documents, with the licence they name."""
    return licence_statements(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a third of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity_model(docs, _table(spark, folder, "labels").where(_fold(3) != 1))
    return (docs.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of all documents in random order, written with their texts: each document's shard and place in it."""
    shards = write_shuffled_shards(_table(spark, folder, "documents"), new_path(spark, "shards"), 8)
    text = F.coalesce("text", F.lit(""))
    return shards.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of two to four words of each language that occur 30 times or more."""
    return phrase_collocations(_table(spark, folder, "documents"))


def word_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every word; one occurrence in 97 loses a letter first, so that some words are surely misspelt."""
    return spelling_variants(word_counts(_table(spark, folder, "documents"), slips=97))
