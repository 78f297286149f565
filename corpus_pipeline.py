"""A training corpus from raw documents, in stages that each work on what the one before kept.

``run(spark, folder)`` applies the stages to the ``documents`` table of a data
folder.  Every stage's result is written to the cluster's shared folder before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.decontamination import drop_contaminated
from stratalake.llm.language_id import fit_language_model, keep_identified
from stratalake.llm.mixing import WORD, mix_sources
from stratalake.llm.near_duplicates import drop_near_duplicates
from stratalake.llm.secrets import fit_secret_model, mask_secrets
from stratalake.llm.storage import stored


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a recognisable language."""
    return keep_identified(docs, fit_language_model(docs))


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def masked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets masked and ``n_chars`` to match."""
    hidden = docs.withColumn("text", mask_secrets(fit_secret_model(docs))("text"))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the weighted mix uses, with their ``size`` in words and the words ``taken``, repeats counted.

    Rows that agree in id, source and size have the same ``taken``.  Columns of
    ``docs`` with the name of one of the mix's are replaced.
    """
    key = ["doc_id", "source", "size"]
    used = (mix_sources(docs).where("taken > 0").groupBy(*key)
            .agg(*[F.max(c).alias(c) for c in ("source_size", "target", "taken")]).alias("mix"))
    sized = (docs.drop("source_size", "target", "taken")
             .withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")).alias("docs"))
    same = [F.col(f"docs.{c}").eqNullSafe(F.col(f"mix.{c}")) for c in key]
    return sized.join(used, same).select("docs.*", "mix.source_size", "mix.target", "mix.taken")


STAGES = [
    ("language ID", identified),
    ("near duplicates", distinct),
    ("benchmark decontamination", decontaminated),
    ("secret scan", masked),
    ("source mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the documents of the mix."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
