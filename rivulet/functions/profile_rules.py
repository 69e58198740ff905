"""Tag rules over user profiles, as Column predicates (NULL never matches)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule names in pattern order, after the match-anything start stage.
RULES = ["gender", "language", "birthday", "city"]

# A birthday counts only when written year-month-day with dashes.
BIRTHDAY_TEXT = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Born strictly between these two dates.
BIRTHDAY_AFTER = "1980-01-01"
BIRTHDAY_BEFORE = "1989-12-31"


def birthday_date(birthday: Column) -> Column:
    """The date of a dash-written birthday, NULL for any other form or an impossible date."""
    return F.when(birthday.rlike(BIRTHDAY_TEXT), F.try_to_timestamp(birthday, F.lit("yyyy-M-d")).cast("date"))


def rule(name: str) -> Column:
    """The predicate of rule ``name`` over decoded profile columns."""
    if name == "gender":
        return F.col("gender") == "女"
    if name == "language":
        return F.lower(F.col("language")) == "en_us"
    if name == "birthday":
        d = birthday_date(F.col("birthday"))
        return (d > F.lit(BIRTHDAY_AFTER).cast("date")) & (d < F.lit(BIRTHDAY_BEFORE).cast("date"))
    if name == "city":
        return F.lower(F.col("city")) == "memphis"
    raise ValueError(f"unknown rule {name}")


def matches(name: str) -> Column:
    """``rule(name)`` with NULL read as no match."""
    return F.coalesce(rule(name), F.lit(False))
