"""Benchmark passages in training documents, found by exact word windows.

The benchmark's windows are cut once and sent to all tasks as a hash set keyed by
three words of each.  A document's positions are tested where they lie, and hits
are verified against the whole window.  One scan shuffles no document text.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.expressions import let, pieces
from coursepulse.llm.tables import stored

WINDOW = 13
SEPARATOR = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"  # ASCII other than letters and digits
MAX_WINDOWS = 50_000  # benchmark windows held in one scan; more are scanned in several passes
NO_HITS = "array<struct<start:int,length:int,passage:string>>"


def normal_words(text: Column) -> Column:
    """Words with A-Z, and no other letters, in lower case; none for NULL."""

    def lowered(word: Column) -> Column:
        ascii_only = F.octet_length(word) == F.length(word)
        return F.when(ascii_only | (F.lower(word) == word), F.lower(word)).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))

    return F.transform(pieces(text, f"[{SEPARATOR}]+"), lowered)


def benchmark_windows(items: DataFrame, width: int = WINDOW) -> DataFrame:
    """``item_id, length, passage``: each run of ``width`` words of an item, or all its words if fewer.

    ``passage`` joins the words by spaces.  Items without words (NULL texts too) have no window.
    """

    def cut(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - width + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.slice(tokens, i, F.lit(width)))

    runs = items.select("item_id", normal_words(F.col("text")).alias("tokens")).where("size(tokens) > 0")
    runs = runs.select("item_id", F.explode(let(F.col("tokens"), cut)).alias("run"))
    return runs.select("item_id", F.size("run").alias("length"), F.array_join("run", " ").alias("passage")).distinct()


def _hash_set(passages: DataFrame) -> Column:
    """A constant array of buckets: entry ``key mod size`` lists the (key, passage) that belong there.

    The set travels as text, which Spark parses once when it plans the scan.
    """
    first, middle, last = (F.get(F.split("passage", " "), at) for at in (F.lit(0), F.expr("length div 2").cast("int"), F.col("length") - 1))
    keyed = passages.select(F.xxhash64(first, middle, last).alias("key"), "passage")
    buckets = 4 * passages.count() + 1
    filled = keyed.groupBy(F.pmod("key", F.lit(buckets)).alias("id")).agg(F.collect_list(F.struct("key", "passage")).alias("entries"))
    every = passages.sparkSession.range(buckets).join(filled, "id", "left")
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("id", "entries"))), lambda b: b["entries"])
    return F.from_json(F.lit(every.agg(F.to_json(in_order)).first()[0]), "array<array<struct<key:bigint,passage:string>>>")


def _occurrences(tokens: Column, buckets: Column, length: int) -> Column:
    """(start, length, passage) of each window of ``length`` words that is in the hash set."""
    word = lambda i: F.get(tokens, i)
    key = lambda i: F.xxhash64(word(i), word(i + length // 2), word(i + length - 1))
    entries = lambda h: F.get(buckets, F.pmod(h, F.size(buckets)).cast("int"))
    starts = F.when(F.size(tokens) >= length, F.sequence(F.lit(0), F.size(tokens) - length)).otherwise(F.array().cast("array<int>"))
    likely = F.filter(starts, lambda i: let(key(i), lambda h: F.exists(entries(h), lambda e: e["key"] == h)))
    passage = lambda i: F.array_join(F.slice(tokens, i + 1, F.lit(length)), " ")
    windows = F.transform(likely, lambda i: F.struct(i.alias("start"), F.lit(length).alias("length"), passage(i).alias("passage")))
    return F.filter(windows, lambda w: F.exists(entries(key(w["start"])), lambda e: e["passage"] == w["passage"]))


def with_benchmark_hits(docs: DataFrame, windows: DataFrame, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """``docs`` plus ``overlap``: n_words, n_hit (words inside any occurrence of a window) and hits.

    ``hits`` lists (start, length, passage) with ``start`` counted in words from 0.
    NULL texts have no words; an empty benchmark hits nothing.  Each scan holds about
    ``max_windows`` distinct windows, which bounds its memory.  If there are more, the
    texts are read again for the others, and only hits are written in between.
    """
    docs = docs.drop("overlap")
    distinct = stored(windows.select("length", "passage").distinct(), "benchmark-windows")
    lengths = [r["length"] for r in distinct.select("length").distinct().orderBy("length").collect()]  # at most the window's width
    passes = max(1, -(-distinct.count() // max_windows))
    known = lambda part: _hash_set(distinct.where(F.pmod(F.xxhash64("passage"), F.lit(passes)) == part))
    source = lambda part, found: F.struct(normal_words(F.col("text")).alias("tokens"), known(part).alias("buckets"), found.alias("found"))
    nothing = F.array().cast(NO_HITS)
    overlap = lambda found: let(source(0, found), lambda row: _overlap(row["tokens"], row["buckets"], row["found"], lengths)).alias("overlap")
    if passes == 1:
        return docs.select("*", overlap(nothing))

    name = F.sha2(F.coalesce("text", F.lit("")), 256)
    scans = []
    for part in range(1, passes):
        hits = let(source(part, nothing), lambda row: _hits(row["tokens"], row["buckets"], row["found"], lengths))
        scan = docs.select(name.alias("_name"), hits.alias("_hits")).where("size(_hits) > 0").dropDuplicates(["_name"])
        scans.append(stored(scan, "benchmark-hits"))
    earlier = reduce(DataFrame.unionByName, scans).groupBy("_name").agg(F.flatten(F.collect_list("_hits")).alias("_hits"))
    joined = docs.withColumn("_name", name).join(earlier, "_name", "left")
    return joined.select(*docs.columns, overlap(F.coalesce("_hits", nothing)))


def _hits(tokens: Column, buckets: Column, found: Column, lengths: list[int]) -> Column:
    return F.concat(found, *[_occurrences(tokens, buckets, n) for n in lengths])


def _overlap(tokens: Column, buckets: Column, found: Column, lengths: list[int]) -> Column:
    return let(_hits(tokens, buckets, found, lengths), lambda hits: _measured(tokens, hits))


def _measured(tokens: Column, hits: Column) -> Column:
    covered = F.array_distinct(F.flatten(F.transform(hits, lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))))
    return F.struct(F.size(tokens).cast("long").alias("n_words"), F.size(covered).cast("long").alias("n_hit"), hits.alias("hits"))


def is_contaminated(overlap: Column, share: float = 0.05) -> Column:
    """Whether a document repeats benchmark windows in at least ``share`` of its words."""
    return (overlap["n_hit"] > 0) & (overlap["n_hit"] >= F.lit(share) * overlap["n_words"])


def items_hit(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, overlap``): doc_id, n_words, n_hit and ``items``.

    ``items`` holds the distinct item_ids, as sorted strings, whose windows occur in
    the document.  Only documents' ids, counts and hit passages are shuffled.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.col("overlap.n_words").alias("n_words"),
        F.col("overlap.n_hit").alias("n_hit"),
        F.array_distinct("overlap.hits.passage").alias("passages"),
    )
    hits = rows.select("row", "doc_id", "n_words", "n_hit", F.explode_outer("passages").alias("passage"))
    no_passage = F.concat(F.lit("-"), F.col("row"))  # equals no passage; NULL keys would all meet in one task
    hits = hits.withColumn("passage", F.coalesce("passage", no_passage))
    named = hits.join(windows.select("passage", F.col("item_id").cast("string").alias("item")).distinct(), "passage", "left")
    grouped = named.groupBy("row", "doc_id", "n_words", "n_hit").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return grouped.drop("row")


def without_passages(text: Column, overlap: Column) -> Column:
    """The text without the words of its hits and the separators before each of them."""
    chunks = F.regexp_extract_all(text, F.lit(f"[{SEPARATOR}]*[^{SEPARATOR}]+"), F.lit(0))
    inside = lambda i: F.exists(overlap["hits"], lambda h: (i >= h["start"]) & (i < h["start"] + h["length"]))
    rest = F.regexp_extract(text, f"[{SEPARATOR}]*$", 0)
    return F.when(overlap["n_hit"] > 0, F.concat(F.array_join(F.filter(chunks, lambda c, i: ~inside(i)), ""), rest)).otherwise(text)


def remove_contaminated(docs: DataFrame, items: DataFrame, spans: bool = False, width: int = WINDOW) -> DataFrame:
    """``docs`` without its contaminated documents, or with only their benchmark passages cut out (``spans``).

    Documents below the contamination share stay as they are.
    """
    rows = docs.select("text", F.struct("*").alias("row"))
    marked = with_benchmark_hits(rows, benchmark_windows(items, width))
    overlap = F.col("overlap")
    if not spans:
        return marked.where(~is_contaminated(overlap)).select("row.*")
    text = F.when(is_contaminated(overlap), without_passages(F.col("text"), overlap)).otherwise(F.col("text"))
    return marked.select(F.col("row").withField("text", text).alias("row")).select("row.*")
