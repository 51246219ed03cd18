"""Small made-up documents for the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = "the of and river stone light under walks seven green over paper cloud to in is bright small door".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing"]) for _ in range(words))


def documents(spark, texts, sources=None, ids=None):
    rows = [(i if ids is None else ids[i], t, "en", "a" if sources is None else sources[i], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
