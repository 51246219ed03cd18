"""Personal data in texts, plain or disguised, with exact positions.

Transducers rewrite disguises (look-alike letters, spelled digits, "at" and
"dot") into plain characters and remember where each piece came from.  The
detectors run on the original and on the rewritten text; what only the latter
shows is mapped back to source characters.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

# Letters of other scripts that look like Latin ones, each above its double.
LOOKALIKES = str.maketrans(
    "АВЕЅІЈКМНОРСТХУаеѕіјорсхуԁԛԝһΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
    "ABESIJKMHOPCTXYaesijopcxydqwhABEZHIKMNOPTYXo",
) | {code: code - 0xFEE0 for code in range(0xFF01, 0xFF5F)}  # full-width forms of ASCII
LOOKALIKE = re.compile("[" + "".join(map(chr, LOOKALIKES)).replace("\\", "") + "]")

DIGIT_WORDS = {w: str(n) for n, w in enumerate("zero one two three four five six seven eight nine".split())}
DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
# Four spelled digits or more in a row, perhaps with "plus" before and figures between.
SPELLED = re.compile(rf"(?:\bplus[ -]+)?\b{DIGIT}(?:[ ,-]+(?:{DIGIT}\b|[0-9]+\b)){{3,}}", re.I)
SPELLED_AT_ALL = re.compile(f"{DIGIT}[ ,-]+(?:{DIGIT}|[0-9])")  # quick: most texts have none
SPELLED_PART = re.compile(rf"plus|{DIGIT}|[0-9]+", re.I)

BRACKETED = re.compile(r"[\[({<] ?(at|dot) ?[\])}>]", re.I)
# "name at host dot com": bare words count only together.  After a name with spoken dots, "@host.com" will do.
SPOKEN = re.compile(r"(?<=[A-Za-z0-9_%+-])(?:( at |@| @ )[A-Za-z0-9-]+((?: dot [A-Za-z0-9-]+)+)|(@)(?=[A-Za-z0-9-]+\.[A-Za-z0-9-]))", re.I)


class Rewritten:
    """A text with some spans replaced, and the way back to the source's positions."""

    def __init__(self, source: str, edits: list[tuple[int, int, str]]):
        """``edits``: (start, end, replacement), in order and without overlaps."""
        parts, self.new, self.old, self.length = [], [], [], []
        at = size = 0
        for start, end, text in [*edits, (len(source), len(source), "")]:
            for piece, begin, stop in ((source[at:start], at, None), (text, start, end)):
                if piece:
                    self.new.append(size)
                    self.old.append((begin, stop))
                    parts.append(piece)
                    size += len(piece)
            at = end
        self.text = "".join(parts)

    def span(self, start: int, end: int) -> tuple[int, int]:
        """The source span behind ``[start, end)`` of the rewritten text; a replaced piece counts whole."""
        first, last = bisect_right(self.new, start) - 1, bisect_right(self.new, end - 1) - 1
        (begin, stop), (begin2, stop2) = self.old[first], self.old[last]
        return (begin if stop is not None else begin + start - self.new[first], stop2 if stop2 is not None else begin2 + end - self.new[last])


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    edits = []
    if not SPELLED_AT_ALL.search(text.lower()):
        return edits
    for run in SPELLED.finditer(text):
        parts = [m[0].lower() for m in SPELLED_PART.finditer(run[0])]
        edits.append((run.start(), run.end(), "".join("+" if p == "plus" else DIGIT_WORDS.get(p, p) for p in parts)))
    return edits


def _bracketed(text: str) -> list[tuple[int, int, str]]:
    """Bracketed words, with a space on either side of the brackets."""
    return [
        (m.start() - (text[m.start() - 1 : m.start()] == " "), m.end() + (text[m.end() : m.end() + 1] == " "), "@" if m[1].lower() == "at" else ".")
        for m in BRACKETED.finditer(text)
    ]


def _spoken(text: str) -> list[tuple[int, int, str]]:
    edits = []
    if " dot " not in text.lower():
        return edits
    floor = 0
    for m in SPOKEN.finditer(text):
        edits += _dots_before(text, m.start(), floor)
        if m[1]:
            edits.append((m.start(1), m.end(1), "@"))
            edits += [(m.start(2) + d.start(), m.start(2) + d.end(), ".") for d in re.finditer(" dot ", m[2], re.I)]
        floor = m.end()
    return edits


def _dots_before(text: str, end: int, floor: int) -> list[tuple[int, int, str]]:
    """The spoken dots of the name that ends at ``end`` and starts at ``floor`` or later."""
    edits, at = [], end
    while True:
        while at > floor and text[at - 1] in LOCAL:
            at -= 1
        if at - 5 <= floor or text[at - 5 : at].lower() != " dot " or text[at - 6] not in LOCAL:
            return edits[::-1]
        edits.append((at - 5, at, "."))
        at -= 5


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of identifiers written openly, leftmost first within a kind."""
    found, floor = [], 0
    if "@" in text:
        for m in HOST.finditer(text):
            start = m.start()
            while start > floor and text[start - 1] in LOCAL:
                start -= 1
            if start < m.start():
                found.append((start, 0, m.end()))
                floor = m.end()
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def disguised_identifiers(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that show, or show whole, only after rewriting, at their source positions.

    Where only a part is written openly, the whole stands beside that part's plain span.
    """
    steps, now = [], text
    if not text.isascii() and LOOKALIKE.search(text):
        now = text.translate(LOOKALIKES)  # one character for one: positions stay
    for transducer in (_spelled_digits, _bracketed, _spoken):
        if edits := transducer(now):
            steps.append(Rewritten(now, edits))
            now = steps[-1].text
    if now == text:
        return []
    known, found = sorted((k, s, e) for s, k, e in plain), []  # those of one kind never overlap
    for start, kind, end in sorted(plain_identifiers(now)):
        for step in reversed(steps):
            start, end = step.span(start, end)
        at = bisect_right(known, (kind, start, len(text))) - 1
        if at < 0 or known[at][0] != kind or known[at][2] < end:
            found.append((start, kind, end))
    return found


def personal_data(text: Column) -> Column:
    """``plain`` and ``disguised``: arrays of (start, kind, end) in code points, by start, end exclusive.

    ``kind`` numbers ``KINDS``.  NULL counts as an empty text and has none.
    """
    span = "array<struct<start:int,kind:int,end:int>>"

    @pandas_udf(f"plain {span}, disguised {span}")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        as_rows = lambda spans: [{"start": s, "kind": k, "end": e} for s, k, e in sorted(spans)]
        for part in texts:
            found = [(p := plain_identifiers(t or ""), disguised_identifiers(t or "", p)) for t in part]
            yield pd.DataFrame({"plain": [as_rows(p) for p, _ in found], "disguised": [as_rows(d) for _, d in found]})

    return find(text)


def redact(text: Column) -> Column:
    """The text with each identifier replaced by its kind in brackets, such as ``[EMAIL]``; NULL stays NULL."""

    @pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([None if t is None else _redacted(t) for t in part], dtype=object)

    return clean(text)


def _redacted(text: str) -> str:
    plain = plain_identifiers(text)
    parts, at = [], 0
    for start, kind, end in sorted(plain + disguised_identifiers(text, plain)):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
