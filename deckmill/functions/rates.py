"""Counts and rates of game results. Arguments are column names or SQL expressions.

Rounding uses integer arithmetic to avoid floating-point error: 51/40 is exactly 1.275 and must
round to 1.28, but its nearest double would round down.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTCOME_COLUMNS = ("total_matches", "wins", "losses", "ties")
DECIDED = "result IN ('WIN', 'LOSS')"


def outcome_counts(weight: str = "1") -> list[Column]:
    """Return aggregates that count rows by `result`. Unknown results count only in the total."""
    return [
        F.expr(f"sum({weight}) AS total_matches"),
        F.expr(f"sum(if(result = 'WIN', {weight}, 0)) AS wins"),
        F.expr(f"sum(if(result = 'LOSS', {weight}, 0)) AS losses"),
        F.expr(f"sum(if(result = 'TIE', {weight}, 0)) AS ties"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def results_agree(left: str, right: str) -> Column:
    """Check whether two players' reported results for the same game are consistent."""
    return F.expr(
        f"({left} = 'WIN' AND {right} = 'LOSS') OR ({left} = 'LOSS' AND {right} = 'WIN')"
        f" OR ({left} = 'TIE' AND {right} = 'TIE')"
    )


def rounded_ratio(numerator: str, denominator: str, digits: int = 2) -> Column:
    """Divide an integer by a count, rounding half away from zero. Return null if the count is 0."""
    scale = 10**digits
    offset = f"if(({numerator}) < 0, -1, 1) * ({denominator})"
    scaled_ratio = (
        f"({2 * scale}L * ({numerator}) + {offset}) div nullif(2L * ({denominator}), 0)"
    )
    return F.expr(f"({scaled_ratio}) / {scale}D")


def percentage(part: str, total: str) -> Column:
    """Return `part` as a percentage of `total` rounded to two decimals, or null if `total` is 0."""
    return rounded_ratio(f"100L * ({part})", total)


def _to_hundredths(value: str) -> str:
    return f"cast(rint(({value}) * 100) AS bigint)"


def rounded_difference(left: str, right: str) -> Column:
    """Subtract two values with at most two decimal places, avoiding floating-point error."""
    return F.expr(f"({_to_hundredths(left)} - {_to_hundredths(right)}) / 100D")


def mean_of_rounded(value: str) -> Column:
    """Compute the mean of values with at most two decimal places.

    The sum is exact, so equal means compare equal regardless of partitioning.
    """
    return F.expr(f"sum({_to_hundredths(value)}) / nullif(100 * count({value}), 0)")
