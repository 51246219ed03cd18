"""Near-duplicate documents by SimHash fingerprints compared exactly in tiles.

Distinct fingerprints are cut into tiles by population count.  Two fingerprints
that differ in at most ``radius`` bits have population counts at most ``radius``
apart, so only such tiles are compared; inside a pair of tiles the counts of each
quarter of the bits rule out further fingerprints in the same way.  The rest are
compared with exclusive-or and bit counts.  A pair of tiles reports a spanning forest of its
links, never all pairs, so a large group of near copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from coursepulse.llm.components import connected_components
from coursepulse.llm.tables import stored

SEED = 42
TILE_ROWS = 16_384  # fingerprints in a tile, about; bounds the memory of a comparison
BLOCK_ROWS, BLOCK_COLUMNS = 64, 1024  # fingerprints compared at a time; fits the processor's cache
HASH_ROWS = 65_536  # shingles of one text hashed at a time


def simhash(text: str | None, width: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 for NULL and for texts without words.

    A-Z are lower-cased; words are separated by white space; each run of ``width``
    words (or all words, if fewer) is hashed with XXH64.  A bit is set if it is set
    in more than half of the hashes.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    ends = ends[width - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), HASH_ROWS):
        spans = zip(starts[at : at + HASH_ROWS], ends[at : at + HASH_ROWS])
        hashes = np.array([digest(line[s:e], SEED) for s, e in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def fingerprint(text: Column, width: int = 3) -> Column:
    """``simhash`` of a column, as the signed long with the same bits."""

    @pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(np.array([simhash(t, width) for t in part], np.uint64).view(np.int64))

    return of(text)


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between two arrays of unsigned fingerprints.

    Fingerprints link if they differ in at most ``radius`` bits.
    """
    quarters = np.array([0xFFFF << s for s in (0, 16, 32, 48)], np.uint64)
    left_ones, right_ones = (np.bitwise_count(x & quarters[:, None]).astype(np.int8) for x in (left, right))
    order = np.lexsort(left_ones)  # rows of a block have similar counts
    nodes, offset = (left, 0) if left is right else (np.concatenate((left, right)), len(left))
    group = np.arange(len(nodes))  # of each node, named by one of its nodes
    forest = []
    differ, bits = np.empty((BLOCK_ROWS, BLOCK_COLUMNS), np.uint64), np.empty((BLOCK_ROWS, BLOCK_COLUMNS), np.uint8)
    for a in range(0, len(left), BLOCK_ROWS):
        rows = order[a : a + BLOCK_ROWS]
        mine = left_ones[:, rows]
        bounds = zip(mine.min(axis=1), mine.max(axis=1), right_ones)
        apart = sum(np.maximum(low - ones, 0) + np.maximum(ones - high, 0) for low, high, ones in bounds)
        close = np.flatnonzero(apart <= radius)
        for b in range(0, len(close), BLOCK_COLUMNS):
            columns = close[b : b + BLOCK_COLUMNS]
            count = bits[: len(rows), : len(columns)]
            np.bitwise_count(np.bitwise_xor(left[rows, None], right[columns], out=differ[: len(rows), : len(columns)]), out=count)
            if count.min() > radius:
                continue
            near = count <= radius
            for i in np.flatnonzero(near.any(axis=1)).tolist():
                met = np.unique(group[np.append(columns[near[i]] + offset, rows[i])])
                if len(met) > 1:
                    forest += [(int(nodes[met[0]]), int(nodes[m])) for m in met[1:]]
                    for m in met[1:]:
                        group[group == m] = met[0]
    return forest


def fingerprint_links(fingerprints: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (distinct longs ``fp``) within ``radius`` bits."""
    spark = fingerprints.sparkSession
    placed = fingerprints.select("fp", F.bit_count("fp").alias("ones"))
    sizes = {r["ones"]: r["count"] for r in placed.groupBy("ones").count().collect()}  # 65 rows at most
    first = [0]  # number of the first tile of each population count
    for ones in range(65):
        first.append(first[-1] + -(-sizes.get(ones, 0) // tile_rows))
    partners = [(first[max(0, n - radius)], first[min(64, n + radius) + 1] - 1) for n in range(65)]
    at = lambda values: F.get(F.array(*[F.lit(v).cast("long") for v in values]), F.col("ones"))
    tiles = placed.select(
        "fp",
        (at(first) + F.pmod(F.xxhash64("fp"), F.greatest(at(first[1:]) - at(first), F.lit(1)))).alias("tile"),
        F.explode(F.sequence(at([p[0] for p in partners]), at([p[1] for p in partners]))).alias("other"),
    ).select("fp", (F.col("tile") > F.col("other")).alias("second"), F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values, second = rows["fp"].to_numpy(np.int64).view(np.uint64), rows["second"].to_numpy(bool)
        left = values[~second]
        links = tile_links(left, left if key[0] == key[1] else values[second], radius)
        return pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(tasks, "x", "y").groupBy("x", "y").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fp, component_id`` per document of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``component_id`` is the smallest doc_id reached over links of at most ``radius``
    differing bits, the document's own included.  NULL, empty and blank texts have
    fingerprint 0 and link like any other.  Repeated rows give repeated rows; rows
    without doc_id take part but never name a component.  An empty table gives none.
    """
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), width).alias("fp")), "simhash-documents")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-fingerprints")
    links = stored(fingerprint_links(distinct.select("fp"), radius), "simhash-links")
    groups = connected_components(links).withColumnRenamed("node", "fp")
    named = stored(
        distinct.join(groups, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("component")), "simhash-groups"
    )
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(named.join(least, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates: that with the smallest doc_id.

    Rows that share a doc_id are one document and stay or go together; rows without
    doc_id always stay.
    """
    copies = near_duplicates(docs, width, radius).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
