"""Text columns: lower-casing tokenizer and helpers, all as JVM-side Spark expressions.

The tokenizer follows the behaviour of ``pyspark.ml.feature.Tokenizer``: Unicode lower-casing,
then a split at every single white-space character (space, tab, newline, carriage return, form
feed, vertical tab). Empty tokens between separators and before a leading separator are kept,
empty tokens at the end are dropped, the empty text is one empty token and text made only of
separators has no token. Unlike ``Tokenizer`` a null text gives an empty list instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATOR = "[ \\t\\n\\r\\f\\x0B]"
_TRAILING_SEPARATORS = _SEPARATOR + "+\\z"


def tokenize(text: Column) -> Column:
    """array<string> of the lower-cased tokens of ``text``."""
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, _TRAILING_SEPARATORS, "")
    empty = F.array().cast("array<string>")
    return (
        F.when(text.isNull(), empty)
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", empty)
        .otherwise(F.split(stripped, _SEPARATOR, -1))
    )


def non_empty(tokens: Column) -> Column:
    """The tokens of an array that are not the empty string."""
    return F.filter(tokens, lambda t: t != "")
