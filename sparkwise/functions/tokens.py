"""Tokenizers as Spark column expressions.

Two tokenizers are offered:

* ``space_tokens``  splits at every single U+0020 and keeps empty strings, so
  ``" a  b "`` gives ``["", "a", "", "b", ""]`` and an empty line gives ``[""]``.
  Tabs, carriage returns and other white space stay inside tokens.
* ``whitespace_tokens`` splits at maximal runs of Unicode white space (the
  White_Space property plus the information separators U+001C..U+001F) and
  drops empty strings, optionally after Unicode lower-casing.

``java_space_tokens`` mirrors the split that drops trailing empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: runs of Unicode White_Space (``(?U)\s``) and U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def space_tokens(text: Column) -> Column:
    """Split at every U+0020, keeping empty tokens (limit -1)."""
    return F.split(text, " ", -1)


def java_space_tokens(text: Column) -> Column:
    """Split at every U+0020 and drop trailing empty tokens; ``""`` gives ``[""]``."""
    trimmed = F.regexp_replace(text, " +$", "")
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def whitespace_tokens(text: Column, lower: bool = True) -> Column:
    """Split at runs of Unicode white space with no empty tokens."""
    source = F.lower(text) if lower else text
    return F.array_remove(F.split(source, WHITESPACE_RUN, -1), "")


def tokenize(text: Column, mode: str = "whitespace", lower: bool = True) -> Column:
    """Pick a tokenizer by name: ``whitespace``, ``space`` or ``space_trim``."""
    if mode == "whitespace":
        return whitespace_tokens(text, lower)
    source = F.lower(text) if lower else text
    if mode == "space":
        return space_tokens(source)
    if mode == "space_trim":
        return java_space_tokens(source)
    raise ValueError(f"unknown tokenizer mode {mode!r}")


def is_blank(text: Column) -> Column:
    """True when the text is empty or only Unicode White_Space characters.

    The information separators U+001C..U+001F split tokens but are not white
    space, so a line made of them is not blank.
    """
    return text.rlike(r"(?U)^\s*$")
