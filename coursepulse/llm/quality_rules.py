"""Document quality from a threshold table, compiled into one projection.

Everything is a built-in expression: a row's words are split once, measured,
and compared with the thresholds, without a shuffle and without user functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursepulse.llm.expressions import NOT_SPACE, let, words

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from has he in is it its of on or that the this to was were will with "
    "als auf das dem den der des die ein eine er es für ich im ist mit nicht sich sie und von zu "
    "au aux avec ce dans de du elle en est et il la le les ne pas pour que qui sur un une "
    "con del el ella las lo los no o para por se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes while ``low <= measure <= high``; a missing bound always holds."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Prose in the four languages has a fifth of stop words or more and next to no
# symbols; word lists, tables and markup leave these ranges by a wide margin.
RULES = (
    Rule("too few words", "n_words", low=50),
    Rule("word length", "mean_word_length", low=2.5, high=12.0),
    Rule("too many symbols", "symbols_per_word", high=0.1),
    Rule("too few stop words", "stop_word_share", low=0.03),
    Rule("repeated lines", "duplicate_line_share", high=0.5),
    Rule("repeated words", "repeated_word_share", high=0.5),
)


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that occurs more than once.

    Windows are compared by 64-bit hash.  Only texts with equal windows sort them
    with their positions, which makes equal ones neighbours.
    """

    def covered(ordered: Column) -> Column:
        equal = F.filter(ordered, lambda x, i: (x["h"] == F.get(ordered, i - 1)["h"]) | (x["h"] == F.get(ordered, i + 1)["h"]))
        return F.size(F.array_distinct(F.flatten(F.transform(equal, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, covered))

    starts = F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - 2, F.lit(0)))
    return let(F.transform(starts, lambda w, i: F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2))), count)


def _counts(text: Column, tokens: Column) -> Column:
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(NOT_SPACE))
    symbols = F.size(F.regexp_extract_all(text, F.lit(r"[#*$%&|<>]"), F.lit(0)))
    stops = F.size(F.filter(tokens, lambda w: w.isin([*STOP_WORDS, *map(str.capitalize, STOP_WORDS)])))
    return let(
        lines,
        lambda rows: F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            F.size(rows).cast("long").alias("n_lines"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
            _repeated_words(tokens).cast("long").alias("n_repeat_words"),
            stops.cast("long").alias("n_stop_words"),
        ),
    )


def _shares(counts: Column) -> dict[str, Column]:
    per_word = F.greatest(counts["n_words"], F.lit(1))
    return {
        "n_words": counts["n_words"],
        "mean_word_length": counts["word_chars"] / per_word,
        "symbols_per_word": counts["n_symbols"] / per_word,
        "stop_word_share": counts["n_stop_words"] / per_word,
        "duplicate_line_share": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
        "repeated_word_share": counts["n_repeat_words"] / per_word,
    }


def quality(text: str | Column, rules: Sequence[Rule] = RULES) -> Column:
    """A struct of the text's counts and ``failed``, the names of the rules it breaks.

    A NULL text counts as an empty one: no words, and whatever rule sets a least
    number of words fails.  The struct is one expression, so filtering on it
    computes it once.
    """
    whole = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def judge(counts: Column) -> Column:
        shares = _shares(counts)
        broken = []
        for rule in rules:
            value = shares[rule.measure]
            outside = F.lit(False)
            if rule.low is not None:
                outside = outside | (value < rule.low)
            if rule.high is not None:
                outside = outside | (value > rule.high)
            broken.append(F.when(outside, F.lit(rule.name)))
        names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")
        return F.struct(*[counts[n].alias(n) for n in names], F.array_compact(F.array(*broken)).alias("failed"))

    return let(whole, lambda t: let(words(t), lambda tokens: let(_counts(t, tokens), judge)))
