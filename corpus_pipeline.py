"""From raw documents to a training mix: filter, de-duplicate, decontaminate, redact, mix.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps.
``run`` writes every stage's result to the shared output folder and reads it back,
so a lost executor never costs more than the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.decontamination import remove_contaminated
from coursepulse.llm.personal_data import redact
from coursepulse.llm.quality_rules import quality
from coursepulse.llm.simhash_dedup import drop_near_duplicates
from coursepulse.llm.source_mixing import mix_sources
from coursepulse.llm.tables import read_table, stored


def keep_good_prose(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return docs.where(F.size(quality("text")["failed"]) == 0)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents not contaminated by the texts of the ``benchmark`` table."""
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, its personal data replaced by placeholders and its length brought up to date."""
    redacted = docs.withColumn("text", redact(F.col("text")))
    length = F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", length).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's weight asks for, numbered by ``copy``."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", keep_good_prose),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_copies),
    ("personal data", redact_personal_data),
    ("source mixing", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
