"""Near-duplicate vectors, phrases and source vocabularies against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from corpus import documents, prose
from pyspark.sql import functions as F

from coursepulse.llm import embedding_dedup, phrase_mining, source_divergence

VECTORS = "vec_id long, embedding array<float>, label int, component_id string, n_links string"


def linked_vectors(rows, threshold):
    """``id -> (links, smallest id reached)`` by comparing all pairs."""
    units = {}
    for i, vector, label in rows:
        v = np.array([np.nan if x is None else x for x in vector or []], float)
        if label is not None and len(v) and np.isfinite(v).all() and v.any():
            units[i] = (v / np.linalg.norm(v), (label, len(v)))
    near = {i: [j for j in units if j != i and units[i][1] == units[j][1] and units[i][0] @ units[j][0] >= threshold] for i in units}
    result = {}
    for i, _, _ in rows:
        seen, ahead = {i}, [i]
        while ahead:
            new = set(near.get(ahead.pop(), [])) - seen
            seen |= new
            ahead += new
        result[i] = (len(near.get(i, [])), min(seen))
    return result


@pytest.mark.parametrize("recall", [0.9999, 1.0])
def test_vectors_link_to_all_similar_ones_of_their_label(spark, recall):
    rng = np.random.default_rng(3)
    vectors = [rng.normal(size=12) for _ in range(60)]
    vectors += [v + rng.normal(size=12) * s for v in vectors[:20] for s in (0.05, 0.1, 0.2, 0.3)]
    crowd = vectors[0] * 3
    vectors += [crowd + rng.normal(size=12) * 0.1 for _ in range(700)]  # fills more than one block
    rows = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(vectors)]
    n = len(rows)
    odd = [None, [], [0.0] * 12, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [5.0], [1e-38] * 12, [3e38] * 12]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 50, rows[0][1], None), *[(n + 60 + i, rows[0][1], 0) for i in range(5)]]
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows], VECTORS)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(table, recall=recall, cell_vectors=20).collect()}
    assert got == linked_vectors(rows, embedding_dedup.THRESHOLD)


def test_tables_with_no_one_or_nameless_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert embedding_dedup.near_duplicate_vectors(empty).count() == 0
    one = spark.createDataFrame([(4, [1.0, 2.0], 1, "", "")], VECTORS)
    assert [tuple(r) for r in embedding_dedup.near_duplicate_vectors(one).collect()] == [(4, 0, 4)]
    same = spark.createDataFrame([(None, [1.0, 2.0], 1, "", ""), (6, [2.0, 4.0], 1, "", ""), (6, [2.0, 4.0], 1, "", "")], VECTORS)
    assert sorted(map(tuple, embedding_dedup.near_duplicate_vectors(same).collect()), key=str) == [(6, 2, 6), (6, 2, 6), (None, 2, 6)]


def test_cells_are_visited_nearest_first():
    rng = np.random.default_rng(5)
    index = embedding_dedup.MultiIndex((rng.normal(size=(7, 3)), rng.normal(size=(5, 3))), stop=1.5)
    first, second = index.half_distances(rng.normal(size=(40, 6)))
    for a, b in zip(first, second):
        distance = (a[:, None] + b).ravel()
        visited = list(index.visited(a, b))
        assert sorted(visited) == np.flatnonzero(distance <= 1.5).tolist()
        assert (np.diff(distance[visited]) >= 0).all()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def best_phrases(rows, least, top):
    """The expected phrases from counters of all word runs."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(own)
            for k in range(1, 5):
                counts[lang].update(zip(*[own[i:] for i in range(k)]))
    found = set()
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))
        ranked = []
        for phrase, a in frequent.items():
            if any(len(q) > len(phrase) and 100 * b >= 80 * a and inside(phrase, q) for q, b in frequent.items()):
                continue
            score, k = min((2000000 * a // (of[phrase[:k]] + of[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), of[phrase[:k]], of[phrase[k:]]))
        found |= {(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)}
    return found


@pytest.mark.parametrize("part_words", [100, 1_000_000])  # 100: common pairs of words are spread over several parts
def test_phrases_have_exact_counts_and_order(spark, part_words, monkeypatch):
    monkeypatch.setattr(phrase_mining, "MOST_COMMON", 1000)
    texts = [prose(i, 80) for i in range(30)] + ["Of the river, of the river; of the RIVER stone.\nof the\triver"] * 12
    texts += [None, "", " . ,, ", "one", "a\x0bb a\xa0b É é É é", "the the the the the the " * 40, prose(99, 20_000)]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 5 > 0, "en")).withColumn("phrase", F.lit("clash"))
    rows = [(r.text, r.lang) for r in docs.select("text", "lang").collect()]
    got = [tuple(r) for r in phrase_mining.collocations(docs.repartition(3), least=5, top=150, part_words=part_words).collect()]
    assert len(got) == len(set(got))
    assert set(got) == best_phrases(rows, 5, 150)
    assert phrase_mining.collocations(docs.limit(0)).count() == 0


def vocabularies(rows, least, top):
    """The expected distances and terms in whole numbers of any size."""
    documents_with, counts = defaultdict(Counter), {}
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower(text))
        documents_with[lang].update(set(terms))
        counts.setdefault((lang, source), Counter()).update(terms)
    found = set()
    for lang, having in documents_with.items():
        kept = [t for t, n in having.items() if n >= least]
        own = {s: c for (l, s), c in counts.items() if l == lang}

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        shares, overall = {s: share(c) for s, c in own.items()}, share(sum(own.values(), Counter()))
        apart = lambda p, q: (p - q) ** 2 // q
        for s, p in shares.items():
            pairs = sorted((-sum(apart(p[t], q[t]) for t in kept), o.encode()) for o, q in shares.items() if o != s)
            terms = sorted((-apart(p[t], overall[t]), t.encode()) for t in kept if own[s][t] and p[t] > overall[t])[:top]
            for part, items in (("pair", pairs), ("term", terms)):
                found |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(items, 1)}
    return found


def test_vocabularies_of_sources_are_exact(spark):
    texts = [prose(i, 60) for i in range(40)] + [None, "", "12 34", "Ärger ärger É-é don't", "Ärger É é", "Ärger É é", prose(7, 20_000)] + [prose(1, 60)] * 3
    sources = [["a", "b", None, ""][i % 4] for i in range(40)] + ["void", "void", "void", "a", "b", "ü", "ü", "b", "b", "b"]
    docs = documents(spark, texts, sources).withColumn("lang", F.when(F.col("doc_id") % 7 > 1, "en")).withColumn("term", F.lit("clash"))
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    got = [tuple(r) for r in source_divergence.source_divergence(docs, top=9).collect()]
    assert len(got) == len(set(got))
    assert set(got) == vocabularies(rows, 3, 9)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_of_very_large_counts_do_not_overflow():
    counts, scale = [0, 5, 10**12, 3 * 10**14], 10**15 + 7
    assert source_divergence.shares(np.array(counts), np.array(scale)).tolist() == [1 + 10**9 * (c + 1) // scale for c in counts]


def test_stripes_are_handed_on_when_many_are_held(monkeypatch):
    batch = pd.DataFrame({"lang": "en", "source": ["a", "b"] * 20, "text": [prose(i, 60) for i in range(40)]})
    whole = pd.concat(source_divergence.fold([batch]))
    monkeypatch.setattr(source_divergence, "HELD_STRIPES", 50)
    parts = list(source_divergence.fold([batch]))
    added = lambda rows: rows.groupby(["lang", "term", "source"], dropna=False)["n"].sum().to_dict()
    assert len(parts) > 3 and str(added(pd.concat(parts))) == str(added(whole))
