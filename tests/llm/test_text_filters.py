"""Quality rules, personal data and benchmark passages, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from corpus import documents, prose
from pyspark.sql import functions as F

from coursepulse.llm import decontamination, personal_data
from coursepulse.llm.quality_rules import quality

ODD = [None, "", " \t\n", "one", "a a a a a a", "x\nx\n\n \nx", "a b c\x0bd\x1ce", "#|<> & $"]


def test_quality_counts_match_plain_python(spark):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("ab #|\n\t") for _ in range(rng.randint(0, 90))) for _ in range(60)]
    rows = documents(spark, texts).select("doc_id", quality("text").alias("q")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {j for i, w in enumerate(windows) if w in often for j in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.q.n_words, row.q.word_chars, row.q.n_symbols, row.q.n_dup_lines, row.q.n_repeat_words) == expected, text


def test_quality_keeps_prose_and_rejects_junk(spark):
    junk = ["cloud*** " * 80, "word | list | of | terms " * 30, "too short", None]
    failed = [r.f for r in documents(spark, [prose(1, 200), *junk]).orderBy("doc_id").select(quality("text")["failed"].alias("f")).collect()]
    assert failed[0] == [] and all(failed[1:])


PLAIN = {
    0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    2: r"[0-9]([ -]?[0-9])+",
    3: r"\+[0-9][ ().0-9-]+[0-9]",
}


def by_patterns(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == 1 and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == 2 and not (14 <= len(digits) <= 19 and personal_data._luhn(digits)):
                continue
            if kind == 3 and not 10 <= len(digits) <= 15:
                continue
            yield m.start(), kind, m.end()


def test_plain_identifiers_match_their_patterns():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choice("12@@a..+- 4(x") for _ in range(rng.randint(0, 40)))
        assert sorted(personal_data.plain_identifiers(text)) == sorted(by_patterns(text)), text


# Addresses and numbers made up for the test.
@pytest.mark.parametrize(
    ("text", "kind", "span"),
    [
        ("write to john.doe at mail dot example dot com today", "email", "john.doe at mail dot example dot com"),
        ("ask john dot m dot doe at example dot com", "email", "john dot m dot doe at example dot com"),
        ("ask john dot doe [at] example [dot] com", "email", "john dot doe [at] example [dot] com"),
        ("ask john dot doe@example.com", "email", "john dot doe@example.com"),
        ("ask ann [at] example [dot] org", "email", "ann [at] example [dot] org"),
        ("call plus four nine one seven two five five five zero one two now", "phone", "plus four nine one seven two five five five zero one two"),
        ("call +49 one 72 five 55 three 12 nine now", "phone", "+49 one 72 five 55 three 12 nine"),
        ("to jоhn@exаmple.com please", "email", "jоhn@exаmple.com"),
        ("Ａ＠ｅ．ｃｏｍ", "email", "Ａ＠ｅ．ｃｏｍ"),
    ],
)
def test_disguises_map_back_to_the_source(text, kind, span):
    found = personal_data.disguised_identifiers(text, personal_data.plain_identifiers(text))
    assert [(personal_data.KINDS[k], text[s:e]) for s, k, e in found] == [(kind, span)]


# Addresses made up for the test; some letters are Cyrillic.
@pytest.mark.parametrize("whole", ["jоhn@example.com", "john@example.cоm", "john@example.co [dot] uk"])
def test_partly_disguised_addresses_are_found_and_redacted_whole(whole):
    text = f"mail a@b.org or {whole} today"
    plain = personal_data.plain_identifiers(text)
    assert len(plain) == 2
    assert [text[s:e] for s, _, e in personal_data.disguised_identifiers(text, plain)] == [whole]
    assert personal_data._redacted(text) == "mail [EMAIL] or [EMAIL] today"


@pytest.mark.parametrize("text", ["we met at noon, dot.", "polka dot dresses at example.com", "look at example.com", "one two three four five", "naïve café", ""])
def test_ordinary_text_has_no_disguises(text):
    assert personal_data.disguised_identifiers(text, []) == []


def test_redaction_keeps_nulls_and_the_rest_of_the_text(spark):
    texts = [None, "", "mail a@b.org or 10.0.0.1!", prose(2, 20)]
    got = [r.t for r in documents(spark, texts).orderBy("doc_id").select(personal_data.redact(F.col("text")).alias("t")).collect()]
    assert got == [None, "", "mail [EMAIL] or [IP]!", texts[3]]


def test_benchmark_hits_match_a_search_of_every_window(spark):
    rng = random.Random(7)
    items = ["A b c d e f g h i j k l m n o", "Q. r, S!", "Été x", None, "?!", "x1 x2 x3 x4 x5 x6 x7 x8 x9 x10 x11 x12 x13"]
    texts = [*ODD, *items, "zz " * 40 + "q r s", "été x", "q R s q r s"]
    texts += [" ".join(rng.choice("a b c d q r s x".split()) for _ in range(30)) for _ in range(30)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    windows = decontamination.benchmark_windows(table)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))
    known = {}
    for item, text in enumerate(items):
        words = split(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            known.setdefault(tuple(words[i : i + 13]), set()).add(str(item))
    for limit in (1000, 2):  # in one pass and in several
        marked = decontamination.with_benchmark_hits(documents(spark, texts), windows, max_windows=limit)
        rows = decontamination.items_hit(marked, windows).collect()
        assert len(rows) == len(texts)
        for row in rows:
            words, hit, found = split(texts[row.doc_id]), set(), set()
            for n in {len(k) for k in known}:
                for i in range(len(words) - n + 1):
                    if tuple(words[i : i + n]) in known:
                        hit |= set(range(i, i + n))
                        found |= known[tuple(words[i : i + n])]
            assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))


def test_contaminated_documents_go_or_lose_the_passage(spark):
    passage = prose(11, 20)
    texts = [prose(12, 100), "Before, " + passage + " after.", prose(13, 900) + " " + " ".join(passage.split()[:13]), None]
    docs = documents(spark, texts).withColumns({"overlap": F.lit(1), "row": F.lit("r")})
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = decontamination.remove_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 2, 3}
    cut = {r.doc_id: r.text for r in decontamination.remove_contaminated(docs, items, spans=True).collect()}
    assert cut[1] == "Before after." and cut[0] == texts[0] and cut[2] == texts[2]
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == 4
    assert decontamination.remove_contaminated(docs.limit(0), items).count() == 0
