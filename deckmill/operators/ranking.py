"""Top-N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per group under a total `order`, numbered from 1 in `rank`.

    Spark limits each group to `limit` rows per input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order))
    return df.withColumn(rank, row_number).filter(f"{rank} <= {int(limit)}")
