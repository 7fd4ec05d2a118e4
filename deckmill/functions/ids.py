"""Deterministic, content-based IDs that are stable across rebuilds."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for null values in a surrogate key. Published IDs depend on it.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns concatenated with '-'.

    ("a-b", "c") and ("a", "b-c") collide, so jobs join on natural keys and use surrogate keys only
    in published output.
    """
    parts = ", ".join(
        f"coalesce(cast({column} AS string), '{NULL_PLACEHOLDER}')"
        for column in columns
    )
    return F.expr(f"md5(concat_ws('-', {parts}))")


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with existing columns."""
    return f"_{uuid.uuid4().int}"
