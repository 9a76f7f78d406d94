"""Text predicates, keyword rules and display formatting."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any_ignore_case(c: Column | str, words: Sequence[str]) -> Column:
    """True when the text holds any word, in any case, anywhere; NULL text is false.

    Uses a Unicode case-insensitive regular expression, so case folding of
    non-ASCII letters follows the Unicode simple case mapping.
    """
    pattern = "(?iu)(?:" + "|".join(re.escape(w) for w in words) + ")"
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def equals_any(c: Column | str, values: Sequence[str]) -> Column:
    """Exact, case- and space-sensitive membership; NULL is false."""
    return F.coalesce(_col(c).isin(*values), F.lit(False))


def first_matching_rule(text: Column | str, rules: Sequence[tuple[Sequence[str], str]],
                        default: str) -> Column:
    """Category of the first rule with a word inside the lower-cased text.

    ``rules`` is an ordered list of (words, category). Words match anywhere,
    also inside longer words; NULL text takes ``default``. The chain is one
    native CASE expression, so it stays inside whole-stage code generation.
    """
    lowered = F.lower(_col(text))
    expr = None
    for words, category in rules:
        hit = None
        for w in words:
            cond = lowered.contains(w.lower())
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(category)) if expr is None else expr.when(hit, F.lit(category))
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))


@F.pandas_udf(T.StringType())
def _two_decimals(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else format(float(v), ".2f"))


def two_decimals(c: Column | str) -> Column:
    """Fixed two-decimal text, rounded from the exact binary value, ties to even.

    ``format_string`` rounds the shortest decimal text half up (0.125 gives
    0.13); display figures must follow the binary value (0.125 gives 0.12,
    2.675 gives 2.67), which Python's formatter does exactly. Used only on
    one-row summaries.
    """
    return _two_decimals(_col(c).cast("double"))
