"""Parquet table store with atomic multi-table commits.

Spark writes each new version of a table, or of some of its partitions, to a new folder. A
numbered commit file then references the current folders, and readers use the latest commit.
Partial writes from a failed job are therefore never visible, and nothing is ever overwritten or
deleted.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deckmill.sources.files import Folder, Scratch, new_temp_path

# String partition column. If present, rows are written to one folder per distinct value.
PARTITION = "_partition"

# The large tables consist mostly of hex IDs, which Parquet's default codec cannot compress.
COMPRESSION = "zstd"

_COMMIT_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Raised when a transaction conflicts with another job's commit."""


class TableStore:
    """The tables under one root folder, named like "raw/tournaments"."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at `root`, or create an empty one in the session's shared folder."""
        self.spark = spark
        self.root = (root or new_temp_path(spark, "store")).rstrip("/")
        self._commits = Folder(spark, f"{self.root}/_commits")
        self._newest = (0, {"tables": {}, "marks": {}})

    def _newest_commit(self) -> tuple[int, dict]:
        name = self._commits.last("*.json")
        if name and (version := int(name.removesuffix(".json"))) != self._newest[0]:
            self._newest = (version, json.loads(self._commits.read_text(name)))
        return self._newest

    def _scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*[f"{self.root}/{folder}" for folder in folders])

    def names(self) -> list[str]:
        """Return the sorted names of the committed tables."""
        return sorted(self._newest_commit()[1]["tables"])

    def __contains__(self, name: str) -> bool:
        return name in self._newest_commit()[1]["tables"]

    def read(self, name: str) -> DataFrame:
        """Read the table's latest committed snapshot. Later commits do not affect the result."""
        return Transaction(self).read(name)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table in a single transaction and return it."""
        with self.transaction() as txn:
            return txn.write(name, rows)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes when the block exits, or none of them if it raises."""
        txn = Transaction(self)
        with txn._scratch:
            yield txn
            txn.commit()

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by superseded versions and interrupted jobs.

        They are safe to delete while no job is using the store.
        """
        tables = self._newest_commit()[1]["tables"].values()
        referenced = {
            folder for table in tables for folder in table["folders"].values()
        }
        partition_parents = {folder.rpartition("/part=")[0] for folder in referenced}
        root, candidates = Folder(self.spark, self.root), []
        for data_folder in root.matching("*/data-*") + root.matching("*/*/data-*"):
            candidates += (
                root.matching(f"{data_folder}/part=*")
                if data_folder in partition_parents
                else [data_folder]
            )
        return [
            f"{self.root}/{folder}" for folder in candidates if folder not in referenced
        ]


class Transaction:
    """A set of uncommitted changes. Reads see the starting snapshot plus these changes."""

    def __init__(self, store: TableStore):
        self.spark = store.spark
        self._store = store
        self._start = store._newest_commit()[1]
        self._changes: dict[str, dict] = {"tables": {}, "marks": {}}
        self._scratch = ExitStack()

    def __contains__(self, name: str) -> bool:
        return name in self._changes["tables"] or name in self._start["tables"]

    def _table(self, name: str) -> dict:
        if name not in self:
            raise KeyError(f"no table {name!r} in {self._store.root}")
        return self._changes["tables"].get(name) or self._start["tables"][name]

    def folders(self, name: str) -> dict[str, str]:
        """Map each partition of a table to its folder. An unpartitioned table uses the key ""."""
        return self._table(name)["folders"] if name in self else {}

    def read(self, name: str) -> DataFrame:
        return self.read_partitions(name).drop(PARTITION)

    def read_partitions(
        self, name: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default), including the `PARTITION` column."""
        table = self._table(name)
        folders = [
            path
            for part, path in table["folders"].items()
            if partitions is None or part in partitions
        ]
        return self._store._scan(StructType.fromJson(table["schema"]), folders)

    def materialize(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize `rows` in a temporary table that is deleted when the transaction ends."""
        return self._scratch.enter_context(Scratch(self.spark, label)).hold(rows)

    def mark(self, name: str, default: int) -> int:
        """Return a progress marker committed with the tables, such as a stream's last batch ID."""
        return self._start["marks"].get(name, default)

    def set_mark(self, name: str, value: int) -> None:
        self._changes["marks"][name] = value

    def write(
        self,
        name: str,
        rows: DataFrame,
        replacing: Collection[str] | None = None,
        hidden: Sequence[str] = (),
        comments: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the whole table, or only the partitions in `replacing`, with `rows`.

        Returns the rows as written. `hidden` columns are returned but excluded from the table
        schema, and `comments` are stored as column metadata.
        """
        folder = f"{name}/data-{uuid.uuid4().hex}"
        location = f"{self._store.root}/{folder}"
        if PARTITION in rows.columns:
            writer = rows.withColumn("part", rows[PARTITION]).write.partitionBy("part")
            writer.parquet(location, compression=COMPRESSION)
            partition_folders = Folder(self.spark, location).matching("part=*")
            new_folders = {
                part.removeprefix("part="): f"{folder}/{part}"
                for part in partition_folders
            }
        else:
            rows.write.parquet(location, compression=COMPRESSION)
            new_folders = {"": folder}

        existing_folders = {} if replacing is None else self.folders(name)
        retained_folders = {
            part: path
            for part, path in existing_folders.items()
            if part not in replacing
        }
        if retained_folders.keys() & new_folders.keys():
            raise ValueError(
                f"rows for {name} lie in partitions that are not being replaced"
            )
        schema = rows.schema.jsonValue()
        schema["fields"] = [
            field for field in schema["fields"] if field["name"] not in hidden
        ]
        for field in schema["fields"]:
            if comments and field["name"] in comments:
                field["metadata"] = {"comment": comments[field["name"]]}
        self._changes["tables"][name] = {
            "schema": schema,
            "folders": retained_folders | new_folders,
        }
        return self._store._scan(rows.schema, [folder])

    def alias(self, name: str, alias_name: str) -> None:
        """Register the table's current version under another name without copying data."""
        self._changes["tables"][alias_name] = self._table(name)

    def commit(self) -> None:
        """Commit the changes. Concurrent commits to other tables do not conflict."""
        if not any(self._changes.values()):
            return
        with _COMMIT_LOCK:
            version, latest_state = self._store._newest_commit()
            for section, updates in self._changes.items():
                for name in updates:
                    if latest_state[section].get(name) != self._start[section].get(
                        name
                    ):
                        raise ConcurrentWriteError(f"{name} was changed by another job")
            new_state = {
                section: latest_state[section] | self._changes[section]
                for section in latest_state
            }
            if not self._store._commits.create_text(
                f"{version + 1:010}.json", json.dumps(new_state)
            ):
                raise ConcurrentWriteError("another job committed at the same moment")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer prune downstream joins and unions."""
    return spark.createDataFrame([], schema).filter("false")
