"""Per-tournament row counts for the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.sources.schemas import (
    CARD_LINES,
    DECKS,
    MATCHES,
    STANDINGS,
    TOURNAMENTS,
    RawTable,
)
from deckmill.sources.tables import SourceTables


def build_raw_inventory(tables: SourceTables) -> DataFrame:
    """Return a `listed` flag and current row counts per table for every referenced tournament."""

    def select_row_indicator(table: RawTable, count_col: str) -> DataFrame:
        df = tables.current(table)
        return df.selectExpr(
            f"{table.tournament} AS tournament_url", f"1L AS {count_col}"
        )

    line_counts = (
        tables[CARD_LINES]
        .groupBy(F.expr("parent_id AS row_id"))
        .agg(F.expr("count(*) AS card_lines"))
    )
    decks = tables.current(DECKS).join(line_counts, "row_id", "left")
    dfs = [
        select_row_indicator(TOURNAMENTS, "listings"),
        select_row_indicator(STANDINGS, "standings_rows"),
        decks.selectExpr("tournament AS tournament_url", "1L AS decks", "card_lines"),
        select_row_indicator(MATCHES, "match_rows"),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    count_cols = ("standings_rows", "decks", "card_lines", "match_rows")
    return (
        combined.filter("tournament_url IS NOT NULL")
        .groupBy("tournament_url")
        .agg(
            F.expr("count(listings) > 0 AS listed"),
            *[
                F.expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in count_cols
            ],
        )
    )
