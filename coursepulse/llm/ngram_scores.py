"""How well the rest of a corpus predicts each document: stupid-backoff n-gram scores.

Documents lie in blocks of bounded size.  A block names each of its n-grams once, with
its count, to the part of the count table that the n-gram's hash belongs to.  The
parts add up the counts of all blocks and send the totals back to the blocks that
asked, where they are joined to the documents' n-grams and summed per document.  An
n-gram found everywhere still costs one entry a block, so no part of the table is hot.
Parts are ranges of the hash, so a block's ordered n-grams split into them in one pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.tables import stored

ORDER = 3  # words a score looks at: with fewer, common pairs in a senseless order pass for prose
BACKOFF = 0.4
BLOCK_CHARS = 16_000_000  # characters of text in a block, about
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd constant that spreads bits


def _grams(text: str | None, order: int) -> list[np.ndarray]:
    """For each length from 1 to ``order``: 64-bit hashes of the text's n-grams, by the position of their last word."""
    import xxhash

    digest = xxhash.xxh64_intdigest
    words = np.array([digest(w) for w in (text or "").encode("utf-8", "surrogatepass").lower().split()], np.uint64)
    levels = [words]
    for n in range(1, order):
        mixed = (levels[-1][:-1] * MIX) ^ words[n:]
        levels.append(mixed ^ (mixed >> np.uint64(29)))
    return levels


def _table(texts, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length: the distinct n-grams of a block in order, and how often each occurs."""
    per_text = [_grams(t, order) for t in texts]
    return [np.unique(np.concatenate([g[n] for g in per_text]), return_counts=True) for n in range(order)]


def _runs(grams: np.ndarray, parts: int) -> list[tuple[int, slice]]:
    """The parts of the count table that ordered n-grams belong to, each with its run of them."""
    part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    own, starts = np.unique(part, return_index=True)
    return [(int(p), slice(a, b)) for p, a, b in zip(own, starts, [*starts[1:], len(grams)])]


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in few bytes: all lowest bytes first, all highest last, as those are mostly zero."""
    places = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(places).to_bytes(8, "little") + pa.compress(places, codec="zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    places = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(places, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def document_scores(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, n_words, log_score`` per row of ``docs`` (``doc_id, text``; other columns are ignored).

    ``log_score`` sums, over the document's words (A-Z in lower case), the natural
    logarithm of the stupid-backoff score: how often the word follows the words before
    it, relative to those words; where it never does, ``backoff`` times the score with
    one word less before it.  Counts are those of all other documents, so a document
    never predicts itself; copies predict each other.  A word found nowhere else counts
    as half an occurrence.  NULL and blank texts have 0 words and score 0; repeated rows
    are separate documents.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = blocks = 1 + chars // block_chars
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).alias("block"))
    laid = laid.repartition(tasks, "block")

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        block, asked = int(rows["block"].iloc[0]), []
        for n, (grams, counts) in enumerate(_table(rows["text"], order)):
            # Ordered n-grams are sent as the steps between them, which are smaller.
            asked += [(block, part, n, _packed(np.diff(grams[run], prepend=np.uint64(0))), _packed(counts[run])) for part, run in _runs(grams, parts)]
        return pd.DataFrame(asked, columns=["block", "part", "n", "grams", "counts"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        answers = []
        for n, own in rows.groupby("n"):
            asked = [np.cumsum(_unpacked(g), dtype=np.uint64) for g in own["grams"]]
            distinct, place = np.unique(np.concatenate(asked), return_inverse=True)
            totals = np.zeros(len(distinct), np.int64)
            np.add.at(totals, place, np.concatenate([_unpacked(c) for c in own["counts"]]).astype(np.int64))
            ends = np.cumsum([len(a) for a in asked])[:-1]
            answers += [(block, part, n, _packed(t)) for block, part, t in zip(own["block"], own["part"], np.split(totals[place], ends))]
        return pd.DataFrame(answers, columns=["block", "part", "n", "totals"])

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts = [_grams(t, order) for t in rows["text"]]
        answers, per_level = answers.sort_values("part"), []
        for n in range(order):
            place = np.unique(np.concatenate([t[n] for t in texts]), return_inverse=True)[1]
            own = [_unpacked(t) for t in answers["totals"][answers["n"] == n]]  # in the n-grams' order
            total = np.concatenate([np.zeros(0, np.uint64), *own]).astype(np.int64)
            per_level.append((total, np.split(place.astype(np.int32), np.cumsum([len(t[n]) for t in texts])[:-1])))
        scored = []
        for i, (doc_id, text) in enumerate(zip(rows["doc_id"], texts)):
            others = []  # for each length, how often the document's n-grams occur in other documents
            for total, places in per_level:
                distinct, place, counts = np.unique(places[i], return_inverse=True, return_counts=True)
                others.append((total[distinct] - counts)[place])
            value, alone = backoff ** (order - 1) * np.maximum(others[0], 0.5), np.ones(len(text[0]), bool)
            for n in range(1, order):
                seen = others[n] > 0
                value[n:][seen] = backoff ** (order - 1 - n) * others[n][seen] / others[n - 1][:-1][seen]
                alone[n:][seen] = False
            scored.append((doc_id, len(text[0]), float(np.log(value).sum()), int(alone.sum())))
        return pd.DataFrame(scored, columns=["doc_id", "n_words", "log_count", "alone"])

    asked = laid.groupBy("block").applyInPandas(ask, "block long, part long, n int, grams binary, counts binary")
    totals = asked.groupBy("part").applyInPandas(add_up, "block long, part long, n int, totals binary")
    result = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, log_count double, alone long"
    scored = stored(laid.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(score, result), "language-scores")
    # Words scored alone are relative to all words of the other documents.
    everything = scored.agg(F.sum("n_words")).first()[0] or 0
    elsewhere = F.greatest(F.lit(everything) - F.col("n_words"), F.lit(1))
    return scored.select("doc_id", "n_words", (F.col("log_count") - F.col("alone") * F.log(elsewhere)).alias("log_score"))
