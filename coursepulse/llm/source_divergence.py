"""How the vocabulary of each source differs from that of the other sources of its language.

Every task folds its documents into stripes: for a term, the number of documents that
have it and its occurrences by source.  Stripes are handed on whenever a task holds
many, and merged by term.  A merged stripe has all that one term adds to the distance
between any two sources, so the tasks that read it emit those distances directly.

Shares are whole billionths.  With ``count`` occurrences of a term, ``total`` occurrences
of all kept terms and ``kept`` such terms, the share is
``1 + floor(10**9 * (count + 1) / (total + kept))``; a term found in a share ``p`` where
``q`` is expected adds ``floor((p - q)**2 / q)``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.tables import stored

LEAST_DOCUMENTS = 3  # of a language that must have a term for it to be kept
TOP_TERMS = 200  # terms listed for each source
HELD_STRIPES = 200_000  # terms in a task's memory
# Letters, A-Z in lower case, stay; other ASCII characters separate terms.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()
DOCUMENTS = None  # key of a stripe's number of documents, beside its sources


def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stripes of the documents ``lang, source, text`` as rows ``lang, term, source, n``.

    Rows without source give the documents that have the term; rows without term
    give the documents of a source.
    """
    stripes: dict = defaultdict(Counter)

    def handed_on() -> pd.DataFrame:
        text = lambda term: None if term is None else term.decode("utf-8", "replace")
        rows = [(lang, text(term), source, n) for (lang, term), stripe in stripes.items() for source, n in stripe.items()]
        stripes.clear()
        return pd.DataFrame(rows, columns=["lang", "term", "source", "n"])

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            stripes[lang, None][source] += 1
            for term, n in Counter(text.encode("utf-8", "replace").translate(LETTERS).split()).items():
                stripe = stripes[lang, term]
                stripe[DOCUMENTS] += 1
                stripe[source] += n
            if len(stripes) > HELD_STRIPES:
                yield handed_on()
    yield handed_on()


def shares(counts: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / scale)``, three digits at a time so that no product overflows."""
    whole, rest = (counts + 1) // scale, (counts + 1) % scale
    for _ in range(3):
        whole, rest = whole * 1000 + rest * 1000 // scale, rest * 1000 % scale
    return whole + 1


def distances(batch: pd.DataFrame, lang: str, sources: list[str], scale: np.ndarray, top: int) -> Iterator[tuple]:
    """What a batch of one language's merged stripes adds: ``lang, source, part, item, value``.

    ``scale`` has ``total + kept`` of each source, then that of the whole language.
    """
    place = {s: i for i, s in enumerate(sources)}
    counts = np.zeros((len(batch), len(sources) + 1), np.int64)
    for row, stripe in enumerate(batch["stripe"]):
        for entry in stripe:
            counts[row, place[entry["source"]]] = entry["n"]
    counts[:, -1] = counts.sum(axis=1)
    share, terms = shares(counts, scale), batch["term"].to_numpy()
    overall = share[:, -1]
    for i, source in enumerate(sources):
        own = share[:, i]
        apart = (own[:, None] - share[:, :-1]) ** 2 // share[:, :-1]
        yield from ((lang, source, "pair", sources[j], int(v)) for j, v in enumerate(apart.sum(axis=0)) if j != i)
        value = (own - overall) ** 2 // overall
        typical = (counts[:, i] > 0) & (own > overall)
        if typical.sum() > top:  # the language's first `top` terms are among these
            typical &= value >= np.partition(value[typical], -top)[-top]
        yield from ((lang, source, "term", t, int(v)) for t, v in zip(terms[typical], value[typical]))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each language and source of ``docs``.

    Part "pair" compares a source with each other source of its language; part "term"
    lists the ``top`` terms that are more common in it than in the language.  ``docs``
    has ``text, lang, source``, where NULL counts as empty; other columns are ignored.
    Terms are runs of letters, A-Z in lower case.  Repeated rows are separate documents.
    Sources without terms take part with no occurrences; a language of one source has
    no pairs, and an empty table gives no rows.  The sources' totals go to every task:
    a few numbers a source, where the result has a row for each two sources.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    folded = texts.mapInPandas(fold, "lang string, term string, source string, n long")
    # Both groupings find the rows of a term together after one shuffle.
    summed = folded.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    entry = F.when(F.col("source").isNotNull(), F.struct("source", "n"))
    stripes = summed.groupBy("lang", "term").agg(F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("documents"), F.collect_list(entry).alias("stripe"))
    stripes = stored(stripes.where((F.col("documents") >= least_documents) | F.col("term").isNull()), "source-stripes")

    groups = stripes.where("term IS NULL").select("lang", F.explode("stripe").alias("s")).select("lang", "s.source")
    kept = stripes.where("term IS NOT NULL").select("lang", "term", "stripe")
    totals = kept.select("lang", F.explode("stripe").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("total"))
    terms = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    scales: dict = defaultdict(dict)
    for r in groups.join(totals, ["lang", "source"], "left").orderBy("lang", "source").collect():
        scales[r["lang"]][r["source"]] = r["total"] or 0

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                totals = [*scales[lang].values(), sum(scales[lang].values())]
                rows = distances(own, lang, list(scales[lang]), np.array(totals, np.int64) + terms[lang], top)
                yield pd.DataFrame(rows, columns=["lang", "source", "part", "item", "value"])

    emitted = kept.mapInPandas(emit, "lang string, source string, part string, item string, value long")
    pairs = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source != item")
    unlike = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    values = emitted.unionByName(unlike).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
