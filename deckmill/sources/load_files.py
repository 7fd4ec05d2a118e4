"""Read and validate JSON Lines load files using only Spark's built-in JSON parser."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmill.sources.schemas import (
    CARD_LIST_TYPE,
    DECKS,
    RAW_TABLES,
    RawTable,
    load_columns,
)

# Maps stored column names to JSON field names where the two differ.
JSON_FIELD_NAMES = {"round": "Round", "p1": "P1", "p2": "P2", "result": "Result"}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}
_FIELDS = tuple(dict.fromkeys(field for table in RAW_TABLES for field in table.fields))
_CARD_STRING_FIELDS = ("name", "code", "kind")
_LINE_COLUMNS = ("line_id", "load_id", "loaded_at", "target_table")

# Spark's parser reformats numbers such as 1.50 or 1e2. To preserve the original text, numbers other
# than plain integers are quoted and prefixed with this sentinel, which is stripped after parsing.
_NUMBER_SENTINEL = "number-5f0c9e27b1d4-"
_SKIP_PATTERN = r'[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE])'
_NEXT_NUMBER_PATTERN = rf"\G((?:{_SKIP_PATTERN})*+)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}}\]])"


def _restore_number_literals(expr: str) -> str:
    restored = f"""regexp_replace({expr}, '"?{_NUMBER_SENTINEL}([^"]*)"?', '$1')"""
    return f"if(contains({expr}, '{_NUMBER_SENTINEL}'), {restored}, {expr})"


def _json_name(field: str) -> str:
    return JSON_FIELD_NAMES.get(field, field)


def read_load_lines(
    spark: SparkSession, path: str, target_table: str, load_id: int
) -> DataFrame:
    """Read JSON Lines files as a single load with the `load_lines` schema.

    `load_id` is the load timestamp in epoch seconds. Line IDs increase by file path, then by
    position in the file, and are unique only within this load.
    """
    sort_keys = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id()",
    ]
    lines = spark.read.text(path).selectExpr(
        "value", f"struct({', '.join(sort_keys)}) AS place"
    )
    return lines.orderBy("place").selectExpr(
        "monotonically_increasing_id() AS line_id",
        *load_columns(load_id),
        f"'{target_table}' AS target_table",
        "value AS line",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON line into columns. Invalid lines get a `reason` and keep the raw `line`.

    Spark's parser ignores anything after the first JSON value. To detect trailing content, each
    line is wrapped in a two-element array, followed by a checksum of the line. The checksum is
    parsed as the second element only if the line is exactly one object.
    """
    field_ddl = ", ".join(
        f"{_json_name(name)}: string" for name in (*_FIELDS, "decklist", "_seal")
    )
    checksum = "string(xxhash64(line))"
    escaped = f"""regexp_replace(line, r'{_NEXT_NUMBER_PATTERN}', '$1"{_NUMBER_SENTINEL}$2"')"""
    wrapped = F.expr(
        f"""concat('{{"objects":[', {escaped}, ',{{"_seal":"', {checksum}, '"}}]}}')"""
    )
    envelope_schema = f"objects array<struct<{field_ddl}>>, _broken string"
    decklist = F.from_json(
        F.expr(escaped), f"decklist {CARD_LIST_TYPE}", _STRICT_JSON_OPTIONS
    )["decklist"]
    payload = F.struct(
        F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS).alias("envelope"),
        F.when(F.col("target_table") == DECKS.name, decklist).alias("decklist"),
    )
    # The generator blocks predicate pushdown, which would make filters reparse each line.
    parsed = lines.select("*", F.inline_outer(F.array(payload))).select(
        "*", "envelope.*"
    )

    def get_field(field: str) -> str:
        return f"get(objects, 0).{_json_name(field)}"

    known_tables = ", ".join(f"'{table.name}'" for table in RAW_TABLES)
    missing_field_cases = " ".join(
        f"WHEN '{table.name}' THEN "
        + " OR ".join(f"{get_field(f)} IS NULL" for f in table.required)
        for table in RAW_TABLES
    )
    is_invalid_card = (
        "card -> card.name IS NULL OR card.kind IS NULL OR card.quantity IS NULL"
    )
    reason = f"""CASE
        WHEN target_table NOT IN ({known_tables}) THEN 'unknown_target'
        WHEN (_broken IS NULL AND size(objects) = 2 AND get(objects, 0) IS NOT NULL
              AND get(objects, 1)._seal = {checksum}) IS NOT TRUE THEN 'bad_json'
        WHEN CASE target_table {missing_field_cases} END THEN 'missing_field'
        WHEN target_table = '{DECKS.name}'
             AND (decklist IS NULL OR exists(decklist, {is_invalid_card})) THEN 'bad_card'
    END"""
    name, code, kind = (
        f"{_restore_number_literals(f'card.{field}')} AS {field}"
        for field in _CARD_STRING_FIELDS
    )
    cards = (
        f"transform(decklist, card -> struct({name}, {code}, card.quantity, {kind}))"
    )
    validated = parsed.selectExpr(
        *_LINE_COLUMNS,
        f"{reason} AS reason",
        "line",
        *[
            f"{_restore_number_literals(get_field(field))} AS {field}"
            for field in _FIELDS
        ],
        f"if(contains({get_field('decklist')}, '{_NUMBER_SENTINEL}'), {cards}, decklist) AS decklist",
    )
    return validated.withColumn("line", F.expr("if(reason IS NULL, NULL, line)"))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the deduplicated invalid lines with their rejection reasons."""
    rejected = parsed.filter("reason IS NOT NULL")
    return rejected.select(*_LINE_COLUMNS, "reason", "line").distinct()


def valid_records(parsed: DataFrame, table: RawTable) -> DataFrame:
    """Return the valid records for `table`. Redelivered lines are not deduplicated."""
    nested_cols = ["decklist"] if table == DECKS else []
    valid = parsed.filter(f"reason IS NULL AND target_table = '{table.name}'")
    return valid.select("line_id", "load_id", "loaded_at", *table.fields, *nested_cols)


def nested_cards(decks: DataFrame) -> DataFrame:
    """Explode `decklist` into one row per entry, with its position and the deck's columns."""
    deck_cols = [column for column in decks.columns if column != "decklist"]
    exploded = decks.selectExpr(*deck_cols, "posexplode(decklist) AS (list_idx, card)")
    return exploded.select(*deck_cols, "list_idx", "card.*")
