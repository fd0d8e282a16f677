"""Atomic multi-table commits over plain Parquet, using a commit marker.

Each run writes to its own folders and commits by renaming a small marker file in ``runs/``. The
marker lists the folders of every table, and a table consists of all rows in those folders. A failed
run is therefore invisible to readers, and the next run starts from the last published snapshot.
"""

import json
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import reduce
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from batchbook.sources.folders import StorageFolder
from batchbook.sources.scratch import new_scratch_path

# Data is stored in <table>/write_id=<id>, with partition_no=<n> subfolders for partitioned tables.
WRITE, PARTITION = "write_id", "partition_no"


@dataclass(frozen=True)
class TableManifest:
    """A table's schema, data folders and partition count (``fan_out``, 0 if unpartitioned)."""

    schema: StructType
    folders: tuple[str, ...] = ()
    fan_out: int = 0

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read all data folders, including the `PARTITION` column if the table is partitioned."""
        read_schema = StructType(list(self.schema))
        if self.fan_out:
            read_schema.add(WRITE, "string").add(PARTITION, "long")
        paths_by_base = defaultdict(list)
        for folder in self.folders:
            paths_by_base[folder.rpartition(f"/{WRITE}=")[0]].append(folder)
        scans = [
            spark.read.load(
                paths,
                "parquet",
                read_schema,
                **({"basePath": base} if self.fan_out else {}),
            )
            for base, paths in paths_by_base.items()
        ]
        df = reduce(
            DataFrame.unionByName, scans or [spark.read.schema(read_schema).parquet()]
        )
        return df.drop(WRITE) if self.fan_out else df


def partition_no(folder: str) -> int:
    """Parse the partition number from a partition folder's path."""
    return int(folder.rpartition("=")[2])


@dataclass
class Snapshot:
    """The tables of an output folder, as published by one run.

    Attributes:
        run_no: The run number, or 0 if nothing has been published yet.
        epoch: The ID of the last micro-batch a stream published here, or -1 if none.
        input_folder: The location of the input tables that no run has published.
    """

    spark: SparkSession
    folder: str
    tables: dict[str, TableManifest]
    run_no: int = 0
    epoch: int = -1
    input_folder: str | None = None

    @property
    def table_names(self) -> list[str]:
        """The sorted names of the available tables."""
        return sorted(self.tables)

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        manifest = self.tables[table]
        if partitions is not None:
            selected = [
                folder
                for folder in manifest.folders
                if partition_no(folder) in partitions
            ]
            manifest = replace(manifest, folders=tuple(selected))
        df = manifest.scan(self.spark)
        return df.drop(PARTITION) if manifest.fan_out else df

    def begin(self) -> "Run":
        """Start the next run from this snapshot."""
        return Run(self)


class Run(Snapshot):
    """An uncommitted run. It reads its own writes; other readers see them after `publish`.

    Multiple threads may write to different tables or append to the same table.
    """

    def __init__(self, snapshot: Snapshot):
        super().__init__(
            **vars(snapshot)
            | {"tables": dict(snapshot.tables), "run_no": snapshot.run_no + 1}
        )
        self.started_at = datetime.now(UTC)
        self._token = uuid4().hex[:12]
        self._appending = Lock()
        # Runs based on the same snapshot compete for one marker name, regardless of their inputs.
        self._marker = f"{self.run_no:09d}.json"

    def own_folder(self, table: str, fresh: bool = True) -> str:
        """Return a write path unique to this run attempt, and to this call if ``fresh``."""
        suffix = f"-{uuid4().hex[:8]}" if fresh else ""
        return f"{self.folder}/{table}/{WRITE}={self.run_no:09d}-{self._token}{suffix}"

    def append(self, table: str, df: DataFrame, **options: str) -> DataFrame:
        """Append to a table and return the written rows. Missing columns are read as null."""
        folder = self.own_folder(table)
        df.write.options(**options).parquet(folder)
        with self._appending:
            previous = self.tables.get(table, TableManifest(df.schema))
            fields = {field.name: field for field in (*previous.schema, *df.schema)}
            self.tables[table] = TableManifest(
                StructType([*fields.values()]), (*previous.folders, folder)
            )
        return TableManifest(df.schema, (folder,)).scan(self.spark)

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the written rows."""
        self.tables.pop(table, None)
        return self.append(table, df)

    def publish(self, epoch: int | None = None) -> Snapshot:
        """Commit all writes atomically. Raises `FileExistsError` if another run committed first."""
        state = {
            "run_no": self.run_no,
            "epoch": self.epoch if epoch is None else epoch,
            "input_folder": self.input_folder,
        }
        tables = {
            name: {
                "schema": manifest.schema.jsonValue(),
                "folders": [
                    folder.removeprefix(self.folder + "/")
                    for folder in manifest.folders
                ],
                "fan_out": manifest.fan_out,
            }
            for name, manifest in self.tables.items()
        }
        runs_dir = StorageFolder(self.spark, f"{self.folder}/runs")
        runs_dir.write_text(
            f"{self._token}.draft", json.dumps({**state, "tables": tables})
        )
        runs_dir.rename(f"{self._token}.draft", self._marker)
        return Snapshot(self.spark, self.folder, dict(self.tables), **state)


def open_snapshot(spark: SparkSession, folder: str | None = None) -> Snapshot:
    """Load the latest snapshot of an output folder, which defaults to a new scratch folder."""
    folder = StorageFolder(spark, folder or new_scratch_path(spark, "books")).location
    runs_dir = StorageFolder(spark, f"{folder}/runs")
    latest_marker = max(
        (name for name in runs_dir.names() if name.endswith(".json")), default=None
    )
    state = (
        json.loads(runs_dir.read_text(latest_marker))
        if latest_marker
        else {"tables": {}}
    )
    tables = {
        name: TableManifest(
            StructType.fromJson(entry["schema"]),
            tuple(
                path if ":" in path else f"{folder}/{path}" for path in entry["folders"]
            ),
            entry["fan_out"],
        )
        for name, entry in state.pop("tables").items()
    }
    return Snapshot(spark, folder, tables, **state)


def add_run_number(run: Run, df: DataFrame) -> DataFrame:
    """Prepend a ``run_no`` column, for tables that log every run."""
    return df.select(lit(run.run_no).cast("long").alias("run_no"), "*")
