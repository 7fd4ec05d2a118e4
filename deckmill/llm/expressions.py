"""Small helpers for writing Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def let(body: str, **values: str) -> str:
    """Return SQL that evaluates `body` with each name bound to a value computed only once.

    A binding may reference earlier ones. An intermediate column is not sufficient, because Spark
    may inline it into a lambda and re-evaluate it for every element.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def draw(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) by hashing the seed and column values.

    A retried task therefore samples the same rows.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def logistic(log_odds: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-log_odds))
