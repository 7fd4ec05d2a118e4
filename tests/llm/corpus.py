"""Small test corpora. All prose is synthetic, generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Names the operators use for temporary columns and variables, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "line lines host document place rank row group first count word slot cargo draft number id "
    "vector bucket digest payload value values path gaps n features toxic fold a.b a`b"
).split()

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo yu za an el ir on ur".split()


def prose(seed: int, n_words: int, words_per_line: int = 25) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\n\x0b\x0c\r "),
        make_document(4, "One"),
        make_document(5, "two  WORDS"),
        make_document(6, prose(1, 80), None, None),
        make_document(None, prose(2, 80)),
        make_document(None, None, None, None),
        *[make_document(7, prose(3, 120))] * 3,
        make_document(7, prose(4, 120)),
        make_document(8, prose(3, 120), "fr", "news"),
        make_document(9, prose(5, 60_000)),
        make_document(10, "a" * 20_001),
        make_document(
            -11, "ÉCOLE école naïve 日本語のテキスト 🙂🙂 İß \x00 \x1c x y #*$%&|<>"
        ),
        make_document(
            12, "same line\n\nsame line\r\nsame line\n \n \nla la la la la la"
        ),
    ]


def _table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(SCHEMAS[table_name].names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, SCHEMAS[table_name])


def create_dataframe(
    spark: SparkSession,
    rows: Iterable[Sequence],
    table_name: str = "documents",
    extra: Iterable[str] = (),
) -> DataFrame:
    """Create a DataFrame with the named table's schema. Each `extra` column is filled with its own name."""
    table = _table(table_name, rows)
    for column in extra:
        table = table.append_column(
            column, pa.array([column] * len(table), pa.string())
        )
    return spark.createDataFrame(table).coalesce(2)


def write_corpus_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    for table_name, rows in tables.items():
        pq.write_table(_table(table_name, rows), folder / f"{table_name}.parquet")
    return str(folder)


def assert_extra_columns_unchanged(rows: Sequence) -> None:
    assert rows and all(
        row[column] == column for row in rows for column in CONFLICTING_COLUMNS
    )


def get_final_plan(df: DataFrame) -> str:
    """Return the final physical plan of a DataFrame that has already been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
