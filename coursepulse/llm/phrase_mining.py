"""Phrases whose words belong together, from the counts of all phrases of a corpus.

Every occurrence of a word starts a suffix, of which the first four words matter.
Suffixes are sent to the part of the corpus's index that their first two words belong
to, equal ones of a block as one row with a count.  There a multikey three-way quicksort
splits pointers to them into smaller, equal and larger ones at one word after another:
the size of an equal partition is the count of a phrase, and partitions too small to
hold a frequent phrase are given up unsorted.  A count by hash gives up most of them at once.

Two words that start very many suffixes would crowd their part.  Their suffixes are
spread by all four words, and the counts of the parts are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.tables import stored

LONGEST = 4  # words of a phrase
LEAST = 30  # occurrences of a frequent phrase
TOP = 2000  # phrases listed for each language
COVERED = 80  # per cent of a phrase's occurrences inside one longer phrase that make it a mere piece of that
BLOCK_BYTES = 16_000_000  # of text whose suffixes a task packs at a time
PART_WORDS = 4_000_000  # suffixes of a part, about
LEAST_COMMON = 16  # occurrences of two words in a block that may be common in the corpus
MOST_COMMON = 100_000  # pairs of words that may be spread; bounds what is sent to all tasks
BUCKET_BITS = 22  # of the hash that phrases are counted by before they are sorted
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd constant that spreads bits
UNDETERMINED = "und"
BREAK = b"."
# A-Z in lower case; every mark that ends a piece as a full stop.
MARKS = bytes(BREAK[0] if chr(c) in ".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256)).lower()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """For texts of one language at a time: their distinct words, and the words in order as places among those.

    Place 0 is the end of a piece.
    """
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(*[batch[c].to_pylist() for c in ("lang", "text")]):
            held.setdefault(lang, [BREAK]).append(text.encode("utf-8", "replace").translate(MARKS))
            size += len(text)
            if size > BLOCK_BYTES:
                yield from map(_coded, held, held.values())
                held, size = {}, 0
    yield from map(_coded, held, held.values())


def _coded(lang: str, texts: list[bytes]) -> tuple[str, pa.Array, np.ndarray]:
    line = BREAK.join(texts).replace(BREAK, b" . ").strip()
    # Only blanks are left as white space, so splitting at white space splits at them.
    words = pc.ascii_split_whitespace(pa.array([line], pa.large_binary()).cast(pa.large_string())).values.dictionary_encode()
    return lang, words.dictionary, words.indices.to_numpy()


def suffixes(words: np.ndarray, names: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct suffixes of two words or more, one a column and in order, and how often each occurs.

    A suffix ends with its piece: its places after that are 0.  ``names`` is the number of distinct words.
    """
    padded = np.concatenate([words, np.zeros(LONGEST - 1, words.dtype)])
    columns = [words]
    for i in range(1, LONGEST):
        columns.append(np.where(columns[-1] > 0, padded[i : i + len(words)], 0))
    found = np.stack(columns)[:, columns[1] > 0]
    # Two words fit into one number, which halves the sorting.
    keys = [found[i].astype(np.int64) * names + found[i + 1] for i in range(0, LONGEST, 2)]
    order = np.lexsort(keys[::-1])
    changes = np.any([np.diff(k[order]) != 0 for k in keys], axis=0)
    first = np.flatnonzero(np.append(True, changes)[: len(order)])
    return found[:, order[first]], np.diff(np.append(first, len(order)))


def _counted(lang: str, phrases: pa.Array, size: int, counts: np.ndarray) -> pa.RecordBatch:
    n = len(phrases)
    columns = [pa.repeat(lang, n), phrases.cast(pa.string()), pa.repeat(pa.scalar(size, pa.int32()), n), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "a"])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, phrase, size, a`` of each block's words, and of those pairs of words that are common in it."""
    for lang, names, words in _blocks(batches):
        counts = np.bincount(words, minlength=len(names))[1:]
        yield _counted(lang, names[1:], 1, counts)
        pairs = (words[:-1].astype(np.int64) * len(names) + words[1:])[(words[:-1] > 0) & (words[1:] > 0)]
        pairs, n = np.unique(pairs, return_counts=True)
        common = n >= max(LEAST_COMMON, len(words) // MOST_COMMON)
        both = [names.take(pa.array(places)) for places in divmod(pairs[common], len(names))]
        yield _counted(lang, pc.binary_join_element_wise(*both, pa.scalar(" ", names.type)), 2, n[common])


def pack_suffixes(batches: Iterator[pa.RecordBatch], parts: int, spread: dict[str, list[str]]) -> Iterator[pa.RecordBatch]:
    """Each block's suffixes by the part they belong to: ``lang, part, names, suffixes, counts``.

    ``names`` are the words that the part's suffixes have, ``suffixes`` places among
    them in the smallest type that holds their number.  Every row has a suffix, so there
    are never more rows than suffixes.  Those that start with a pair of ``spread`` go to
    parts numbered from ``parts`` on.
    """
    import xxhash
    import zstandard

    for lang, names, words in _blocks(batches):
        found, n = suffixes(words, len(names))
        hashed = np.array([xxhash.xxh64_intdigest(w) for w in names.to_pylist()], np.uint64)
        mixed = hashed[found[0]] * np.uint64(31) + hashed[found[1]]
        pairs = [pc.index_in(pa.array([p.split(" ")[i] for p in spread.get(lang, [])], names.type), names).fill_null(0).to_numpy() for i in (0, 1)]
        common = np.isin(found[0].astype(np.int64) * len(names) + found[1], pairs[0].astype(np.int64) * len(names) + pairs[1])
        for i in range(2, LONGEST):
            mixed[common] = mixed[common] * np.uint64(31) + hashed[found[i, common]]
        part = (mixed ^ (mixed >> np.uint64(32))) % np.uint64(parts)
        part = part.astype(np.int64) + parts * common
        order = np.argsort(part, kind="stable")
        own, starts = np.unique(part[order], return_index=True)
        rows, squeeze = [], zstandard.ZstdCompressor(level=1).compress
        for p, run in zip(own, np.split(order, starts[1:])):
            used, places = np.unique(found[:, run], return_inverse=True)
            ended = int(used[0] > 0)  # place 0 stays free for the end of a piece
            used = used[1 - ended :]
            own_names = "\n".join(names.take(pa.array(used)).to_pylist()).encode("utf-8")
            smallest = (places + ended).astype(np.min_scalar_type(len(used)))
            rows.append((lang, p, squeeze(own_names), squeeze(smallest.tobytes()), squeeze(n[run].astype(np.int32).tobytes())))
        if rows:
            types = (pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), ["lang", "part", "names", "suffixes", "counts"])


def without_rare(found: np.ndarray, counts: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes cut off where they start no phrase that occurs often enough; none of one word.

    Phrases are counted by hash, which never counts too few.
    """
    mixed, found = found[0].astype(np.uint64), found.copy()
    for depth in range(1, LONGEST):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + found[depth].astype(np.uint64)
        bucket = ((mixed * MIX) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        found[depth:, np.bincount(bucket, counts, 1 << BUCKET_BITS)[bucket] < least[depth]] = 0
    left = found[1] > 0
    return found[:, left], counts[left]


def frequent_prefixes(found: np.ndarray, counts: np.ndarray, least: list[int]) -> Iterator[tuple[np.ndarray, int]]:
    """Multikey quicksort: the phrases of two words or more that start suffixes, and their counts.

    ``least`` has the smallest count of interest for phrases of each length.
    """
    open_parts = [(np.arange(found.shape[1]), 0)] if found.size else []
    while open_parts:
        pointers, depth = open_parts.pop()
        word = found[depth, pointers]
        pivot = word[len(word) // 2]
        for side in (word < pivot, word > pivot):
            rest = pointers[side]
            if len(rest) and counts[rest].sum() >= least[depth]:
                open_parts.append((rest, depth))
        if pivot:
            same = pointers[word == pivot]
            count = int(counts[same].sum())
            if count >= least[depth]:
                if depth:
                    yield found[: depth + 1, same[0]], count
                if depth + 1 < len(found):
                    open_parts.append((same, depth + 1))


def count_part(rows: pa.Table, parts: int, least: int) -> pa.Table:
    """``lang, phrase, size, a`` of a part's phrases from the rows that all blocks sent it."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    names = [pc.split_pattern(pa.array([unpack(w.as_py()).decode("utf-8")], pa.large_string()), "\n").values for w in rows["names"]]
    distinct = pa.concat_arrays(names).dictionary_encode()
    blocks = []
    for own, packed in zip(np.split(distinct.indices.to_numpy() + 1, np.cumsum([len(w) for w in names])[:-1]), rows["suffixes"]):
        places = np.frombuffer(unpack(packed.as_py()), np.min_scalar_type(len(own)))
        blocks.append(np.append(0, own).astype(np.int32)[places].reshape(LONGEST, -1))
    counts = np.concatenate([np.frombuffer(unpack(c.as_py()), np.int32) for c in rows["counts"]]).astype(np.int64)
    # In parts that share a pair of words only whole suffixes are counted to the end.
    wanted = [least] * LONGEST if rows["part"][0].as_py() < parts else [1] * (LONGEST - 1) + [least]
    found, counts = without_rare(np.concatenate(blocks, axis=1), counts, wanted)
    names, lang = distinct.dictionary.to_pylist(), rows["lang"][0].as_py()
    phrases = [(" ".join(names[i - 1] for i in p), len(p), n) for p, n in frequent_prefixes(found, counts, wanted)]
    columns = zip(*phrases) if phrases else ([], [], [])
    return pa.table([pa.repeat(lang, len(phrases)), *map(pa.array, columns, (pa.string(), pa.int32(), pa.int64()))], ["lang", "phrase", "size", "a"])


COUNTED = "lang string, phrase string, size int, a long"


def phrase_counts(docs: DataFrame, least: int = LEAST, part_words: int = PART_WORDS) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases (``lang, phrase, size, a``), and all word occurrences of each language (``lang, n``)."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang")
    texts = docs.where("text IS NOT NULL").select(lang, F.col("text").cast("string").alias("text"))
    total = lambda rows: rows.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a"))
    words = stored(total(texts.mapInArrow(count_words, COUNTED)), "phrase-words")
    sizes = words.where("size = 1").groupBy("lang").agg(F.sum("a").alias("n"))
    everything = sizes.agg(F.sum("n")).first()[0] or 0
    parts = 1 + everything // part_words
    # At most four for each part and for each word of MOST_COMMON, whichever is less.
    crowd = max(part_words // 4, everything // MOST_COMMON)
    spread: dict[str, list[str]] = {}
    for r in words.where((F.col("size") == 2) & (F.col("a") >= crowd)).collect():
        spread.setdefault(r["lang"], []).append(r["phrase"])

    packed = texts.mapInArrow(lambda batches: pack_suffixes(batches, parts, spread), "lang string, part long, names binary, suffixes binary, counts binary")
    found = packed.groupBy("lang", "part").applyInArrow(lambda rows: count_part(rows, parts, least), COUNTED)
    frequent = total(found).unionByName(words.where("size = 1")).where(F.col("a") >= least)
    return stored(frequent, "phrase-counts"), sizes


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, part_words: int = PART_WORDS) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language of ``docs``.

    A phrase has two to four words of one piece of text, between marks or line ends, and
    ``a`` occurrences, at least ``least``.  It is judged by its weakest cut into two
    parts, which occur ``l`` and ``r`` times: ``score = floor(2000000 * a / (l + r))``.
    Phrases that mostly occur inside one longer frequent phrase are left out.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  Texts that are NULL
    or empty have no words; a NULL language is "und"; repeated rows count each time.
    Equal scores are ordered by count, then phrase.  An empty table gives no rows.
    """
    counts, sizes = phrase_counts(docs, least, part_words)
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    cut = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    of = lambda side, n: counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(n))
    scored = cut.join(of("head", "l"), ["lang", "head"]).join(of("tail", "r"), ["lang", "tail"])
    score = F.expr("(CAST(a AS DECIMAL(20)) * 2000000) DIV (CAST(l AS DECIMAL(20)) + r)")
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    pieces = lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: part(i, F.lit(n)))
    inner = F.concat(*[F.when(F.col("size") > n, pieces(n)).otherwise(F.array().cast("array<string>")) for n in range(2, LONGEST)])
    longer = phrases.select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("whole")).groupBy("lang", "phrase").agg(F.max("whole").alias("whole"))
    mere_piece = F.expr(f"CAST(whole AS DECIMAL(20)) * 100 >= CAST(a AS DECIMAL(20)) * {COVERED}")
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(mere_piece, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
