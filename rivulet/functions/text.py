"""Tokenizers as Column expressions, so tokenizing stays inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything but an ASCII letter, digit or underscore separates words; accented,
# Cyrillic and CJK letters therefore split words too.
NON_WORD = "[^A-Za-z0-9_]+"

# The single white-space characters a white-space split breaks at:
# space, tab, line feed, carriage return, form feed and vertical tab.
WHITESPACE_CHAR = "[ \\t\\n\\r\\f\\x0B]"


def word_tokens(text: Column, lower: bool = True) -> Column:
    """Array of the non-empty word tokens of ``text``, lower-cased first when asked."""
    src = F.lower(text) if lower else text
    return F.array_remove(F.split(src, NON_WORD, -1), "")


def whitespace_tokens(text: Column) -> Column:
    """Split at every single white-space character, keeping empty tokens except trailing ones.

    An empty text gives one empty token; a text of white space only gives none.
    """
    parts = F.split(text, WHITESPACE_CHAR, -1)
    from_end = F.array_position(F.reverse(F.transform(parts, lambda x: x != F.lit(""))), True)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(from_end == 0, F.array().cast("array<string>"))
        .otherwise(F.slice(parts, 1, (F.size(parts) - from_end + 1).cast("int")))
    )
