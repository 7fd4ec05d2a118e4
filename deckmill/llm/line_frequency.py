"""Remove boilerplate lines by document frequency, and flag documents with too little text left.

Menus, footers and cookie notices repeat across the pages of a site. They are detected by hashing
each normalised line and counting the distinct documents that contain it per host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmill.functions.ids import temp_column_name
from deckmill.llm.expressions import let, quoted
from deckmill.operators.joins import skew_join
from deckmill.sources.files import Scratch, materialize


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing frequent lines and flagging documents as `depleted`.

    A line is removed from a host if more than `host_documents` of its documents contain it, and
    from all hosts if the total count exceeds `corpus_documents`. A document with removed lines is
    `depleted` if it retains fewer than `min_chars` characters or under `min_share` of its length.
    """

    host_documents: int = 10
    corpus_documents: int = 50
    min_chars: int = 100
    min_share: float = 0.25


def remove_frequent_lines(
    docs: DataFrame,
    thresholds: LineThresholds = LineThresholds(),
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add `clean_text`, `n_removed_lines`, `n_removed_chars` and `depleted` to every row.

    Lines are compared by their lowercased letters, with all numbers treated as equal. Lines with no
    letters or digits are never removed. Rows with the same host and text count as one document and
    get the same result, so exact duplicates do not inflate line frequencies. Null hosts are grouped
    as a single host. Null and empty texts are unchanged and not flagged as `depleted`. Empty input
    returns an empty DataFrame.
    """
    host_key, text_key, length_col, removed_col = (temp_column_name() for _ in range(4))
    keyed_docs = docs.withColumns(
        {
            host_key: F.xxhash64(host_col),
            text_key: F.unhex(F.md5(text_col)),
            length_col: F.length(text_col),
        }
    )
    with Scratch(docs.sparkSession, "lines") as scratch:
        lines = scratch.hold(
            _hash_lines(keyed_docs.select(host_key, text_key, text_col))
        )
        frequent_lines = scratch.hold(_find_frequent_lines(lines, thresholds))
        removals = materialize(
            skew_join(lines, frequent_lines, ["line", "host"], "left_semi")
            .groupBy("host", "document")
            .agg(F.collect_set(F.struct("place", "chars")))
            .toDF(host_key, text_key, removed_col),
            "removed-lines",
        )

    chars_with_newlines = f"aggregate({removed_col}.chars, 0L, (sum, n) -> sum + n + 1)"
    removed_chars = F.expr(
        f"if({removed_col} IS NULL, 0, least({chars_with_newlines}, {length_col}))"
    )
    min_chars = F.greatest(
        F.lit(thresholds.min_chars), F.col(length_col) * thresholds.min_share
    )
    clean_text_sql = let(
        "array_join(transform(places, place -> lines[place]), '\\n')",
        lines=f"split({quoted(text_col)}, '\\n')",
        places=f"array_except(sequence(0, size(lines) - 1), {removed_col}.place)",
    )
    output_cols = {
        "clean_text": F.expr(
            f"if({removed_col} IS NULL, {quoted(text_col)}, {clean_text_sql})"
        ),
        "n_removed_lines": F.coalesce(F.array_size(removed_col), F.lit(0)).cast("long"),
        "n_removed_chars": removed_chars,
        "depleted": F.col(removed_col).isNotNull()
        & (F.col(length_col) - removed_chars < min_chars),
    }
    joined = skew_join(keyed_docs, removals, [host_key, text_key], "left")
    return joined.withColumns(output_cols).drop(
        host_key, text_key, length_col, removed_col
    )


def _normalise_line(line: Column) -> Column:
    alphanumeric = F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", "")
    return F.regexp_replace(alphanumeric, r"\p{N}+", "0")


def _hash_lines(keyed_docs: DataFrame) -> DataFrame:
    """Explode documents into one narrow row per line, with its position, length and hash."""
    lines = keyed_docs.toDF("host", "document", "text").select(
        "host", "document", F.posexplode(F.split("text", "\n")).alias("place", "raw")
    )
    line_hash = F.xxhash64(_normalise_line(F.col("raw")))
    return lines.select(
        "host",
        "document",
        "place",
        F.length("raw").alias("chars"),
        line_hash.alias("line"),
    )


def _find_frequent_lines(lines: DataFrame, thresholds: LineThresholds) -> DataFrame:
    """Return the (`line`, `host`) pairs that exceed the per-host or corpus-wide threshold."""
    host_counts = (
        lines.filter("line != xxhash64('')")
        .groupBy("line", "host")
        .agg(F.count_distinct("document").alias("documents"))
    )
    globally_frequent = (
        host_counts.groupBy("line")
        .agg(F.sum("documents").alias("total"))
        .filter(F.col("total") > thresholds.corpus_documents)
    )
    return (
        skew_join(host_counts, globally_frequent, ["line"], "left")
        .filter(
            (F.col("documents") > thresholds.host_documents)
            | F.col("total").isNotNull()
        )
        .select("line", "host")
    )
