"""Read and validate the manually maintained CSV lookups for card sets and archetype rules."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmill.functions.text import parse_iso_date

SET_FILE = "sets.csv"
SET_FIELDS = ("set_name", "abbreviation", "release_date", "regulation")
RULE_FILE = "rules.csv"
RULE_FIELDS = ("card_name_1", "card_name_2", "archetype", "sub_archetype")


class ValidatedFile(NamedTuple):
    """A file's valid records, and its invalid lines with rejection reasons."""

    rows: DataFrame
    rejected: DataFrame


def read_lookup_lines(spark: SparkSession, path: str, file_name: str) -> DataFrame:
    """Read a CSV lookup file as numbered lines with the `lookup_lines` schema."""
    lines = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split("value", "\n"))
    )
    return lines.select(
        F.lit(file_name).alias("file_name"),
        F.expr("pos + 1 AS line_no"),
        F.expr("col AS line"),
    )


def _parse_and_validate(
    lines: DataFrame,
    file_name: str,
    fields: Sequence[str],
    optional_field: str,
    extra_reason: Column,
) -> ValidatedFile:
    """Parse and validate lines after the header. `extra_reason` adds file-specific rejections."""
    text = F.regexp_replace("line", r"\r\z", "")
    schema = ", ".join(f"{field} string" for field in (*fields, "misshapen"))
    record = F.from_csv(
        text, schema, {"escape": '"', "columnNameOfCorruptRecord": "misshapen"}
    )
    records = lines.filter(
        (F.col("file_name") == file_name) & (F.col("line_no") > 1) & (text != "")
    )
    # Extract all fields at once so Spark does not reparse the line with a pruned schema per field.
    records = records.select("file_name", "line_no", "line", F.inline(F.array(record)))
    missing_required = " OR ".join(
        f"{field} IS NULL" for field in fields if field != optional_field
    )
    validated = records.withColumn(
        "reason",
        F.when(F.expr("misshapen IS NOT NULL"), "wrong_field_count")
        .when(F.expr(missing_required), "missing_field")
        .otherwise(extra_reason),
    )
    return ValidatedFile(
        validated.filter("reason IS NULL").select("line_no", *fields),
        validated.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "reason", "line"
        ),
    )


def read_set_file(lines: DataFrame) -> ValidatedFile:
    """Parse the card set calendar, converting `release_date` to a date."""
    release_date = parse_iso_date("release_date")
    bad_date_reason = F.when(release_date.isNull(), "bad_date")
    valid, rejected = _parse_and_validate(
        lines, SET_FILE, SET_FIELDS, "regulation", bad_date_reason
    )
    return ValidatedFile(valid.withColumn("release_date", release_date), rejected)


def read_rule_file(lines: DataFrame) -> ValidatedFile:
    """Parse the archetype rules and rank them by position in the file."""
    valid, rejected = _parse_and_validate(
        lines, RULE_FILE, RULE_FIELDS, "card_name_2", F.lit(None)
    )
    return ValidatedFile(
        valid.selectExpr("line_no - 1L AS meta_rank", *RULE_FIELDS), rejected
    )
