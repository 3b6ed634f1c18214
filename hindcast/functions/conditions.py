"""Sorting free-text forecast phrases into weather categories."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindcast.config import CONDITION_RULES, OTHER_CATEGORY


def classify_condition(
    phrase: Column | str,
    rules: Iterable[tuple[str, str]] = CONDITION_RULES,
    default: str = OTHER_CATEGORY,
) -> Column:
    """Category of a phrase: the first rule whose keyword occurs in it, ignoring case.

    The phrase is lower-cased once and tested with plain substring matches, so
    spacing and punctuation are not normalised ("Tiada-hujan" is Rain, not No
    rain) and negations other than the rules' own are not recognised.  Null,
    empty and unmatched phrases get ``default``; the result is never null.
    """
    text = F.lower(F.col(phrase) if isinstance(phrase, str) else phrase)
    result = None
    for keyword, category in rules:
        test = text.contains(keyword.lower())
        result = F.when(test, category) if result is None else result.when(test, category)
    if result is None:
        return F.lit(default)
    return result.otherwise(default)


def classify_columns(
    df: DataFrame,
    columns: Mapping[str, str],
    rules: Iterable[tuple[str, str]] = CONDITION_RULES,
) -> DataFrame:
    """Add one category column per phrase column: ``{output_name: phrase_column}``."""
    rules = tuple(rules)
    return df.withColumns({out: classify_condition(src, rules) for out, src in columns.items()})
