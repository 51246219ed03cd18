"""The corpus operators applied to the tables of a folder, one ``job(spark, tables_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm import (
    decontamination,
    embedding_dedup,
    license_scan,
    ngram_scores,
    personal_data,
    phrase_mining,
    quality_rules,
    secret_scan,
    simhash_dedup,
    source_divergence,
    source_mixing,
    url_filter,
    warc_bundles,
)
from coursepulse.llm.tables import read_table, stored


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its counts, whether it breaks a base rule, whether it is kept, and the rules it fails."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", quality_rules.quality("text").alias("q"))
    base_failed = (F.col("q.n_words") < 50) | (100 * F.col("q.n_repeat_words") > 50 * F.col("q.n_words"))
    return docs.select(
        "doc_id",
        *[F.col(f"q.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed.alias("base_failed"),
        (~base_failed & (F.size("q.failed") == 0)).alias("kept"),
        F.col("q.failed").alias("failed_rules"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: openly written identifiers counted by kind and digested, and all spans with disguised ones."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("p"))
    plain, disguised = F.col("p.plain"), F.col("p.disguised")
    return found.select(
        "doc_id",
        *[_count(plain, kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS)],
        F.sha2(personal_data.spans_text(plain), 256).alias("base_sha256"),
        personal_data.spans_text(F.concat(plain, disguised)).alias("spans"),
        F.size(disguised).cast("long").alias("n_disguised"),
    )


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size"))
    mixed = source_mixing.with_copies(stored(docs, "document-sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words inside benchmark windows, the items they come from, and whether it is contaminated."""
    windows = stored(decontamination.benchmark_windows(read_table(spark, tables_dir, "benchmark")), "benchmark-items")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = decontamination.items_hit(decontamination.with_benchmark_hits(docs, windows), windows)
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.struct("n_words", "n_hit")).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint and the smallest doc_id among its near duplicates."""
    groups = simhash_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


# The web sources this corpus accepts and refuses.
URL_RULES = (
    url_filter.Rule(url_filter.ALLOW, "org"),
    url_filter.Rule(url_filter.BLOCK, "example.org", "/es/"),
    url_filter.Rule(url_filter.BLOCK, "example.org", "/en/1"),
    url_filter.Rule(url_filter.ALLOW, "com", "/fr/"),
    url_filter.Rule(url_filter.BLOCK, "com", "/de/"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host, path, the rule that fits its URL, and whether it is allowed or blocked, perhaps by an alias."""
    return url_filter.filter_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC bundles, read the bundles back and return what they hold per page."""
    index = warc_bundles.write_bundles(warc_bundles.with_references(read_table(spark, tables_dir, "pages")))
    return warc_bundles.read_bundles(index).select(
        F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").try_cast("long").alias("refers_to")
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets of the base kinds counted and digested, and the spans of all kinds.

    If the session names a ledger folder (``coursepulse.secrets.ledger``), texts scanned by
    an earlier run are not scanned again.
    """
    texts = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    folder = spark.conf.get(secret_scan.LEDGER_KEY, None)
    ledger = secret_scan.update_ledger(texts, folder) if folder else secret_scan.scan_versions(texts)
    found = secret_scan.findings_by_path(ledger, ledger.latest)
    base = F.filter("spans", lambda s: s["rank"] < len(secret_scan.BASE_RULES))
    kinds = F.array(*[F.lit(r.kind) for r in secret_scan.RULES])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        F.col("path").alias("doc_id"),
        *[count(i).alias(f"n_{r.kind}") for i, r in enumerate(secret_scan.BASE_RULES)],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, and how well the rest of the corpus predicts them, in total and per word."""
    scores = ngram_scores.document_scores(read_table(spark, tables_dir, "documents"))
    return scores.withColumn("score_per_word", F.try_divide("log_score", "n_words"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per paragraph that announces a licence: document, family, probability and confirmation."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return license_scan.find_licenses(docs, license_scan.train(docs))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: the vectors with its label that nearly equal it, their group, and whether it stays for the group."""
    found = embedding_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: the phrases whose words belong together most, with their counts."""
    return phrase_mining.collocations(read_table(spark, tables_dir, "documents"))


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language and source: its distance from each other source, and the terms typical of it."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))
