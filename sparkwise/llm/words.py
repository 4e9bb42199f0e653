"""What the text operators call a word: a run of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[ \t\n\x0B\f\r]+"
HAS_WORD = r"[^ \t\n\x0B\f\r]"
# Where to split a text into its words, each with the white space that follows it.
WORD_WITH_SPACE = r"(?<=[ \t\n\x0B\f\r])(?=[^ \t\n\x0B\f\r])"


def word_array(text: Column) -> Column:
    """The words of a text in order, as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def word_count(text: Column) -> Column:
    """Number of words of a text; null and blank texts have 0."""
    return F.size(word_array(text)).cast("long")


def evaluated_here(condition: Column) -> Column:
    """The condition itself, for a column that a later filter uses.

    A filter usually moves below such a column and takes a copy of its expression
    along, and of all expressions below.  Where those build arrays and look them up
    element by element, the copies would rebuild the arrays for every element.  The
    row number in the condition makes Spark leave the filter where it stands.
    """
    return condition & (F.monotonically_increasing_id() >= 0)
