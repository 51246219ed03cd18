"""Column expressions shared by the text operators; all run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def pieces(text: Column, separators: str) -> Column:
    """The non-empty parts of a text between separators; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def words(text: Column) -> Column:
    return pieces(text, SPACE)
