"""The corpus queries on the odd tables (nulls, repeated rows and keys) against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from coursepulse.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def docs(spark, odd):
    return [(r.doc_id, r.text or "", r.source) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]


def rows_of(frame, columns):
    return Counter(map(tuple, frame.select(*columns).collect()))


def digest(spans, kinds):
    listed = sorted((start, kinds.index(kind), end) for kind, start, end in spans)
    return hashlib.sha256(",".join(f"{kinds[k]}:{s}:{e}" for s, k, e in listed).encode()).hexdigest()


def test_quality_counts(spark, odd, docs):
    def expected(text):
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed

    got = jobs.quality_verdicts(spark, odd)
    assert rows_of(got, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]) == Counter((d, *expected(t)) for d, t, _ in docs)
    assert got.where("kept AND (base_failed OR size(failed_rules) > 0)").count() == 0


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_openly_written_personal_data(spark, odd, docs):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }

    def expected(text):
        spans = [(k, *m.span()) for k, (pattern, holds) in kinds.items() for m in re.finditer(pattern, text) if holds(m[0])]
        return *[sum(s[0] == k for s in spans) for k in kinds], digest(spans, list(kinds))

    got = jobs.personal_data_spans(spark, odd)
    assert rows_of(got, ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"]) == Counter((d, *expected(t)) for d, t, _ in docs)


def test_openly_written_secrets(spark, odd, docs):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    kinds = {"assign": (assign, 2, 12), "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18), "hex": (re.compile("[0-9a-f]+"), 0, 16)}

    def expected(text):
        spans = [(k, *m.span()) for k, (pattern, group, least) in kinds.items() for m in pattern.finditer(text) if len(m[group]) >= least]
        return *[sum(s[0] == k for s in spans) for k in kinds], digest(spans, list(kinds))

    got = rows_of(jobs.secret_spans(spark, odd), ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"])
    assert set(got) == {(d, *expected(t)) for d, t, _ in docs}


def test_words_taken_by_the_mix(spark, odd, docs):
    sizes = defaultdict(int)
    for _, text, source in docs:
        sizes[source] += len(WORD.findall(text))
    got = jobs.mixed_sources(spark, odd).collect()
    assert Counter((r.doc_id, r["size"], r.source_size) for r in got) == Counter((d, len(WORD.findall(t)), sizes[s]) for d, t, s in docs)
    assert all(r.taken == r["size"] * r.copies <= 2 * r["size"] and r.target <= 2 * r.source_size + 1e-6 for r in got)
    assert abs(sum(r.taken for r in got) - 1.5 * sum(sizes.values())) < 0.05 * sum(sizes.values())


def test_benchmark_words_in_documents(spark, odd, docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
    items = defaultdict(set)
    for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        tokens = words(r.text)
        for i in range(max(1, len(tokens) - 12) if tokens else 0):
            items[tuple(tokens[i : i + 13])].add(str(r.item_id))
    lengths = {len(w) for w in items}

    def expected(text):
        tokens, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(tokens) - n + 1):
                if tuple(tokens[i : i + n]) in items:
                    hit.update(range(i, i + n))
                    found |= items[tuple(tokens[i : i + n])]
        sha = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        return len(tokens), len(hit), len(found), sha, len(hit) > 0 and 20 * len(hit) >= len(tokens)

    got = jobs.benchmark_overlap(spark, odd)
    assert rows_of(got, ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]) == Counter((d, *expected(t)) for d, t, _ in docs)


def test_fingerprints_and_their_groups(spark, odd, docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def fingerprint(text):
        words = WORD.findall(text.translate(lower))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64)
        return sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))

    prints = [fingerprint(t) for _, t, _ in docs]
    values = np.array(sorted(set(prints)), np.uint64)
    group = np.arange(len(values))
    for i, value in enumerate(values):
        near = group[np.bitwise_count(values ^ value) <= 3]
        group[np.isin(group, near)] = near.min()
    group_of = dict(zip(map(int, values), group))
    least = {}
    for (doc_id, _, _), value in zip(docs, prints):
        if doc_id is not None:
            least[group_of[value]] = min(doc_id, least.get(group_of[value], doc_id))
    expected = Counter((d, f"{v:016x}", least.get(group_of[v])) for (d, _, _), v in zip(docs, prints))
    assert rows_of(jobs.simhash_groups(spark, odd), ["doc_id", "fingerprint", "component_id"]) == expected


def test_hosts_paths_and_rules_of_pages(spark, odd):
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block", ("com", "/fr/"): "allow", ("com", "/de/"): "block"}

    def expected(url):
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]+", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
        fits = [h + p for h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, max(fits, key=len, default=None)

    got = jobs.url_verdicts(spark, odd)
    pages = spark.read.parquet(f"{odd}/pages.parquet").collect()
    assert rows_of(got, ["page_id", "host", "path", "rule"]) == Counter((r.page_id, *expected(r.url)) for r in pages)
    verdicts = {h + p: v for (h, p), v in rules.items()}
    assert all(r.verdict == verdicts[r.rule] for r in got.where("rule IS NOT NULL").collect())


def test_archived_payloads(spark, odd):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    holder = {}
    for page_id, payload in pages:
        if len(payload) >= 1000 and page_id is not None:
            holder[payload] = max(page_id, holder.get(payload, page_id))

    def expected(page_id, payload):
        refers_to = None if holder.get(payload) == page_id else holder.get(payload)
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response" if refers_to is None else "revisit", refers_to

    got = jobs.archived_pages(spark, odd)
    assert rows_of(got, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]) == Counter(expected(*p) for p in pages)
