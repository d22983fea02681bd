"""Text helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def collapse_spaces(c: Column) -> Column:
    """Trim surrounding white space and squeeze inner runs to one space; white space of any script counts."""
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def capitalise_words(c: Column) -> Column:
    """Upper-case the first character of every word and lower-case the rest.

    A word is a maximal run of letters and digits in any script; every other
    character separates words, so ``sports/recreation`` becomes
    ``Sports/Recreation``. Spark's ``initcap`` splits on spaces only. A letter
    whose upper-case form is longer, like ``ß``, stays as it is, so the result
    does not change when it is capitalised again.
    """
    # Words are split before their case changes: the lower-case form of a letter may end in a mark that is no letter.
    pieces = F.regexp_extract_all(c, F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"), 1)
    first = lambda p: F.substring(p, 1, 1)
    titled = F.transform(pieces, lambda p: F.concat(
        F.when(F.length(F.upper(first(p))) == 1, F.upper(first(p))).otherwise(first(p)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(c.isNotNull(), F.array_join(titled, ""))


def split_items(c: Column, sep: str) -> Column:
    """Split at a literal separator (not a pattern) into an array."""
    return F.split(c, re.escape(sep))
