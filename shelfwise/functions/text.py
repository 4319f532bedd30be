"""Text expressions: record labels, subfield marks, ISBN digits, keywords."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_label(type_code: Column, record_num: Column) -> Column:
    """Staff record label: type letter, record number and 'a', e.g. b2812314a.

    NULL in either part gives NULL.
    """
    return F.concat(type_code, record_num.cast("string"), F.lit("a"))


def strip_subfields(text: Column) -> Column:
    """Trim outer spaces first, then delete every '|' followed by an ASCII letter.

    A '|' before a digit stays; case, inner spaces and newlines are kept.
    """
    return F.regexp_replace(F.trim(text), r"\|[A-Za-z]", "")


def first_digit_run(text: Column) -> Column:
    """First maximal run of ASCII digits, NULL when there is none."""
    return F.nullif(F.regexp_extract(text, r"([0-9]+)", 1), F.lit(""))


def has_keyword(text: Column, word: str) -> Column:
    """Case-insensitive substring test; NULL text stays NULL."""
    return F.lower(text).contains(word.lower())


def prefix_overlap(csv: Column, prefixes: Sequence[str]) -> Column:
    """True when the comma-separated list shares an element with ``prefixes``."""
    return F.arrays_overlap(F.split(csv, ","), F.array(*[F.lit(p) for p in prefixes]))


def descending_text_key(text: Column) -> Column:
    """A key whose ascending order is the descending text order of digit strings.

    Each digit d becomes 9-d and a terminator above every digit is appended,
    so a prefix sorts after its extensions. Used to pick the greatest digit
    string with a plain ``min`` aggregate.
    """
    return F.concat(F.translate(text, "0123456789", "9876543210"), F.lit("~"))


def word_set(text: Column) -> Column:
    """Distinct white-space separated words of the lower-cased text."""
    words = F.split(F.lower(text), r"\s+")
    return F.array_distinct(F.filter(words, lambda w: w != F.lit("")))
