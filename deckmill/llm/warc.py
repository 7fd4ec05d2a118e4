"""Write pages to indexed WARC 1.1 archives and read selected records by byte range.

An archive is a directory. `records/` holds the WARC files, with one gzip member per record, and
`index/` is a Parquet table with the file, offset, length, URL and digest of each record.
Readers filter the index first and then fetch only the matching byte ranges.

Each task attempt writes uniquely named files, and only the attempt that Spark commits is indexed,
so an executor failure can at worst leave an orphaned file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from deckmill.llm.blocks import BLOCK_BYTES
from deckmill.operators.joins import skew_join
from deckmill.operators.ranking import top_per_group

# Roll over to a new file at this size, as recommended by the WARC standard.
TARGET_FILE_BYTES = 10**9
# Maximum gap between records coalesced into one read, and the approximate maximum read size.
MAX_GAP_BYTES = 1 << 16
READ_BYTES = 1 << 22

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    [
        *list(INDEX_SCHEMA)[:5],
        pa.field("original_id", pa.string()),
        pa.field("payload", pa.binary()),
    ]
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
# Characters allowed in a URI in addition to letters and digits.
_URI_SAFE_CHARS = "%-._~:/?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class WarcArchive:
    """A WARC archive in a directory that all executors can access through Spark and PyArrow."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Write one record per (`page_id`, `url`, `html`) row, failing if the index already exists.

        The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least
        `min_revisit_bytes` are deduplicated: the first row by page ID and URL (nulls last) becomes
        a response record, and the rest, including exact duplicates of that row, become revisits.
        Invalid URI characters are percent-encoded in the record; the index keeps the original URL.
        Other columns are ignored, and empty input produces an empty index.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_files = partial(
            _write_files, folder=self.folder, date=date, file_bytes=file_bytes
        )

        def write_records(df: DataFrame, record_type: str) -> None:
            index_df = df.mapInArrow(write_files, from_arrow_schema(INDEX_SCHEMA))
            index_df.write.parquet(f"{self.folder}/index/{record_type}")

        payloads_df = pages.selectExpr(
            "bigint(page_id)", "url", "binary(coalesce(html, '')) AS payload"
        )
        payloads_df = payloads_df.toDF("page_id", "url", "payload").withColumn(
            "digest", _payload_digest("payload")
        )
        should_dedup = F.length("payload") >= min_revisit_bytes
        # Spark keeps one row per digest within each task, so duplicate pages are not shuffled.
        sort_cols = [F.asc_nulls_last("page_id"), F.asc_nulls_last("url")]
        deduped_df = top_per_group(
            payloads_df.where(should_dedup), ["digest"], sort_cols, 1
        ).drop("rank")
        responses_df = deduped_df.withColumn("count", F.lit(1))
        if min_revisit_bytes > 0:
            responses_df = responses_df.unionByName(
                payloads_df.where(~should_dedup).groupBy(payloads_df.columns).count()
            )
        write_records(responses_df, "response")

        originals_df = self._index("response").select(
            F.col("payload_digest").alias("digest"),
            F.struct("page_id", "url", "record_id").alias("original"),
        )
        page_counts_df = (
            payloads_df.where(should_dedup).groupBy("page_id", "url", "digest").count()
        )
        is_original = "page_id <=> original.page_id AND url <=> original.url"
        revisits_df = skew_join(page_counts_df, originals_df, ["digest"]).withColumn(
            "count", F.expr(f"count - int({is_original})")
        )
        write_records(revisits_df.where("count > 0"), "revisit")

    def index(self) -> DataFrame:
        """Return the index, with one `INDEX_SCHEMA` row per record."""
        return self._index("response").union(self._index("revisit"))

    def read_records(
        self, index_df: DataFrame, max_gap: int = MAX_GAP_BYTES
    ) -> DataFrame:
        """Read the records for the given index rows as stored; see `RECORD_SCHEMA`.

        Byte ranges are sorted and nearby ranges are coalesced. A revisit has no payload and refers
        to its response by `original_id`. The read fails if a payload does not match its digest.
        """
        ranges_df = index_df.selectExpr(
            "file", f"offset DIV {READ_BYTES} AS span", "offset", "length"
        )
        read_ranges = partial(_read_ranges, folder=self.folder, max_gap=max_gap)
        return (
            ranges_df.repartition(self._tasks(), "file", "span")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_ranges, from_arrow_schema(RECORD_SCHEMA))
        )

    def read_pages(self, condition: Column | str = "true") -> DataFrame:
        """Read the pages whose index rows match `condition`, each with its full `payload`.

        Revisits are resolved to their response's payload, even if that response is filtered out,
        and `refers_to` holds its page ID. The other columns are `page_id`, `url`, `record_type`
        and `payload_digest`.
        """
        revisits_df = self._index("revisit").where(condition)
        referenced_df = self._index("response").join(
            revisits_df.select("payload_digest").distinct(),
            "payload_digest",
            "left_semi",
        )
        originals_df = self.read_records(referenced_df).selectExpr(
            "record_id AS original_id", "page_id AS refers_to", "payload"
        )
        resolved_df = skew_join(
            self.read_records(revisits_df).drop("payload"),
            originals_df,
            ["original_id"],
        )
        return (
            self.read_records(self._index("response").where(condition))
            .unionByName(resolved_df, allowMissingColumns=True)
            .select(
                "page_id",
                "url",
                "record_type",
                "refers_to",
                "payload_digest",
                "payload",
            )
        )

    def _index(self, record_type: str) -> DataFrame:
        reader = self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA))
        return reader.parquet(f"{self.folder}/index/{record_type}")

    def _tasks(self) -> int:
        # Index rows are much smaller than their records, so AQE must not coalesce their partitions.
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))


def coalesce_ranges(ranges: Iterable[dict], max_gap: int) -> Iterator[list[dict]]:
    """Group a file's byte ranges, already sorted by offset, so each group takes a single read."""
    group: list[dict] = []
    for entry in ranges:
        if group and (
            entry["offset"] - group[-1]["offset"] - group[-1]["length"] > max_gap
            or entry["offset"] - group[0]["offset"] >= READ_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _payload_digest(payload_col: str) -> Column:
    """Return the payload's Base32 SHA-1, converting each 10 hex digits to 8 Base32 digits."""
    hex_chunks = f"regexp_extract_all(sha1({payload_col}), '.{{10}}', 0)"
    base32_digits = f"array_join(transform({hex_chunks}, ten -> lpad(conv(ten, 16, 32), 8, '0')), '')"
    return F.translate(
        F.expr(base32_digits),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _resolve_records_folder(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme = urlsplit(folder).scheme
    if scheme in ("", "file"):
        path = folder.removeprefix("file://").removeprefix("file:")
        return pyarrow.fs.LocalFileSystem(), f"{path}/records"
    return pyarrow.fs.FileSystem.from_uri(
        f"{folder.replace('s3a://', 's3://', 1)}/records"
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 512):
            yield from batch[start : start + 512].to_pylist()


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 256 + len(row.get("payload") or b"")
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write `count` records for each row and return their index entries."""
    fs, path = _resolve_records_folder(folder)
    records = (
        _build_page_record(row, copy_index, date)
        for row in _iter_rows(batches)
        for copy_index in range(row["count"])
    )

    def write_and_index_records() -> Iterator[dict]:
        for first_record in records:
            filename = f"{uuid.uuid4().hex}.warc.gz"
            fs.create_dir(path)
            with fs.open_output_stream(
                f"{path}/{filename}", None, BLOCK_BYTES
            ) as stream:
                offset = stream.write(_build_warcinfo_record(filename, date))
                for entry, member in chain([first_record], records):
                    yield entry | {
                        "file": filename,
                        "offset": offset,
                        "length": len(member),
                    }
                    offset += stream.write(member)
                    if offset >= file_bytes:
                        break

    return _rows_to_batches(write_and_index_records(), INDEX_SCHEMA)


def _build_gzip_member(
    record_type: str, record_id: str, date: str, headers: dict, block: bytes
) -> bytes:
    fields = {"WARC-Type": record_type, "WARC-Record-ID": record_id, "WARC-Date": date}
    fields |= headers | {"Content-Length": len(block)}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return _PLACEHOLDER_URL if url is None else quote(url, safe=_URI_SAFE_CHARS)


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    block = b"software: deckmill\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_member("warcinfo", _record_id(filename), date, headers, block)


def _build_page_record(row: dict, copy_index: int, date: str) -> tuple[dict, bytes]:
    """Build the index entry and bytes of a response, or a revisit if the row has an `original`."""
    headers = {
        "WARC-Target-URI": _encode_uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if original := row.get("original"):
        record_type, block = "revisit", block + b"\r\n"
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = original["record_id"]
        headers["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    else:
        record_type = "response"
        block += b"Content-Length: %d\r\n\r\n%b" % (len(row["payload"]), row["payload"])
    entry = {
        "page_id": row["page_id"],
        "url": row["url"],
        "record_type": record_type,
        "payload_digest": row["digest"],
    }
    entry["record_id"] = _record_id(*entry.values(), copy_index, date)
    return entry, _build_gzip_member(
        record_type, entry["record_id"], date, headers, block
    )


def _read_ranges(
    batches: Iterable[pa.RecordBatch], folder: str, max_gap: int
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_records_folder(folder)

    def iter_records() -> Iterator[dict]:
        for filename, ranges in groupby(_iter_rows(batches), itemgetter("file")):
            with fs.open_input_file(f"{path}/{filename}") as file:
                for group in coalesce_ranges(ranges, max_gap):
                    base_offset = group[0]["offset"]
                    data = file.read_at(
                        group[-1]["offset"] + group[-1]["length"] - base_offset,
                        base_offset,
                    )
                    for entry in group:
                        start = entry["offset"] - base_offset
                        yield _parse_record(
                            gzip.decompress(data[start : start + entry["length"]])
                        )

    return _rows_to_batches(iter_records(), RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict:
    header_bytes, _, body = record.partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if headers["WARC-Type"] == "response":
        payload = body[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(
                f"the payload of {headers['WARC-Record-ID']} does not fit its digest"
            )
    url = headers["WARC-Target-URI"]
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": None if url == _PLACEHOLDER_URL else url,
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "payload_digest": digest,
        "original_id": headers.get("WARC-Refers-To"),
        "payload": payload,
    }
