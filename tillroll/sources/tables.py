"""Versioned Parquet tables that stay readable when a job fails mid-write.

Every write goes to a new folder, ``v<version>-<kind>-<token>``, and is committed only once Spark has written its
``_SUCCESS`` marker. Nothing is overwritten or deleted. The kind is ``full`` for a full snapshot, ``part`` for
appended rows, and ``upsert.<key>`` for rows upserted by key. A folder ``v<first>_<last>-...`` is a compacted
copy of those versions, and is read in their place. Concurrent writers to a table are not supported.
"""

import uuid
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from tillroll.session import run_concurrently, create_small_df
from tillroll.sources.files import glob_paths, total_bytes

# The newest folders are compacted when a read would need more than this many.
MAX_LIVE_FOLDERS = 16


class _VersionFolder(NamedTuple):
    version: int
    first_version: int
    kind: str
    path: str


class Table:
    """A versioned table at ``path``. If ``schema`` is given, a table that was never written reads as empty.

    Writes take an optional ``version``, such as a streaming batch ID. If a version is written twice, only one
    of the two folders is read. A batch that computes its rows from ``read(before=version)`` is therefore
    idempotent and can be replayed after a failure.

    ``partition`` is a named expression, such as a month or a bucket, used to partition rows into subfolders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition
        # The folder listing is cached after the first write, which is safe because there is a single writer.
        self._known: list[_VersionFolder] | None = None

    def exists(self) -> bool:
        return bool(self._folders())

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max((folder.version for folder in self._folders()), default=0)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``near`` enables partition pruning: only the partitions its rows map to are listed and read.
        """
        folders = self._live_folders(before)
        if near is None or not folders:
            return self._merged(folders)
        partitions = near.select(self.partition).distinct()
        return self._merged(
            folders,
            [f"{partitions.columns[0]}={value}" for (value,) in partitions.collect()],
        )

    def appended_after(self, version: int) -> DataFrame:
        """Return the rows of all writes after ``version``, for incremental consumers."""
        return self._load(self._written_after(version))

    def has_rows_after(self, version: int) -> bool:
        """Return whether ``appended_after`` has rows. Partitioned tables only list subfolders and read no files."""
        if self.partition is None:
            return not self.appended_after(version).isEmpty()
        return any(
            glob_paths(self.spark, f"{folder.path}/*=*")
            for folder in self._written_after(version)
        )

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the table contents with ``df`` and return the stored rows."""
        return self._write(df, "full", version)

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` and return its rows as stored. Do not mix appends and upserts on the same table."""
        stored = self._write(df, "part", version)
        self._compact()
        return stored

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], version: int | None = None
    ) -> None:
        """Insert or replace rows by key. Keys must be unique in ``changes`` and must determine the partition."""
        self._write(changes, ".".join(["upsert", *keys]), version)
        self._compact()

    def superseded_paths(self) -> list[str]:
        """Return folders that neither the current nor the previous version needs, for a retention job to remove."""
        current = self.version()
        retained = self._live_folders(before=current)
        return [
            folder.path
            for folder in self._folders()
            if folder.version < current and folder not in retained
        ]

    def _compact(self) -> None:
        """Compact the newest folders, starting from the oldest that is no larger than all later ones combined.

        This limits write amplification: a large folder is rewritten only once about as much new data has arrived.
        """
        live = self._live_folders(before=None)
        if len(live) > MAX_LIVE_FOLDERS:
            sizes = [total_bytes(self.spark, folder.path) for folder in live]
            start = next(
                (
                    index
                    for index, size in enumerate(sizes[:-1])
                    if size <= sum(sizes[index + 1 :])
                ),
                -2,
            )
            kind = "full" if live[start].kind == "full" else live[-1].kind
            self._write(
                self._merged(live[start:]),
                kind,
                live[-1].version,
                live[start].first_version,
            )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        version: int | None,
        first_version: int | None = None,
    ) -> DataFrame:
        committed = self._folders()
        version = (
            max((folder.version for folder in committed), default=0) + 1
            if version is None
            else version
        )
        version_range = "_".join(
            f"{number:08d}" for number in (first_version, version) if number is not None
        )
        folder = _parse_version_folder(
            f"{self.path}/v{version_range}-{kind}-{uuid.uuid4().hex[:8]}"
        )
        writer = df.write
        if self.partition is not None:
            partitioned = df.select("*", self.partition)
            # Rebalancing avoids small files while still splitting partitions that are too large for one task.
            writer = partitioned.hint(
                "rebalance", partitioned.columns[-1]
            ).write.partitionBy(partitioned.columns[-1])
        # Invalidate the cached listing, since the commit status is unknown until the write returns.
        self._known = None
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder.path)
        if self.partition is not None and not glob_paths(
            self.spark, f"{folder.path}/*=*"
        ):
            # An empty partitioned write produces no data files, so add an empty file to preserve the schema.
            df.limit(0).write.parquet(folder.path, mode="append")
        self.schema, self._known = df.schema, _deduplicate_folders([*committed, folder])
        return self._load([folder])

    def _merged(
        self, folders: Sequence[_VersionFolder], partitions: Sequence[str] | None = None
    ) -> DataFrame:
        keys = folders[-1].kind.split(".")[1:] if len(folders) > 1 else []
        if not keys:
            return self._load(folders, partitions)
        base, *upserts = [self._load([folder], partitions) for folder in folders]
        versioned = [
            df.withColumn("_version", lit(index)) for index, df in enumerate(upserts)
        ]
        recency_rank = row_number().over(
            Window.partitionBy(*keys).orderBy(desc("_version"))
        )
        changes = reduce(DataFrame.unionByName, versioned)
        latest = (
            changes.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_age", "_version")
        )
        return latest.unionByName(base.join(changes.select(keys), keys, "left_anti"))

    def _load(
        self, folders: Sequence[_VersionFolder], partitions: Sequence[str] | None = None
    ) -> DataFrame:
        paths = [folder.path for folder in folders]
        if partitions is not None:
            pattern = "{" + ",".join(partitions) + "}"
            paths = [
                match
                for path in paths
                if partitions
                for match in glob_paths(self.spark, f"{path}/{pattern}")
            ]
        if paths:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*paths, recursiveFileLookup=True)
        if self.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return create_small_df(self.spark, [], self.schema)

    def _live_folders(self, before: int | None) -> list[_VersionFolder]:
        """Return the fewest folders that cover the latest full snapshot and all subsequent versions."""
        live = []
        for folder in reversed(self._folders()):
            if before is None or folder.version < before:
                live.insert(0, folder)
                before = folder.first_version
                if folder.kind == "full":
                    break
        return live

    def _written_after(self, version: int) -> list[_VersionFolder]:
        return [
            folder
            for folder in self._folders()
            if folder.first_version == folder.version > version
        ]

    def _folders(self) -> list[_VersionFolder]:
        if self._known is not None:
            return self._known
        markers = glob_paths(self.spark, f"{self.path}/v[0-9]*-*-*/_SUCCESS")
        return _deduplicate_folders(
            [
                _parse_version_folder(marker.removesuffix("/_SUCCESS"))
                for marker in markers
            ]
        )


def write_tables(base_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Replace the named tables under ``base_dir`` concurrently and return them as stored."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(Table(spark, f"{base_dir}/{name}").replace, df)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def _parse_version_folder(path: str) -> _VersionFolder:
    version_range, kind, _ = path.rpartition("/v")[2].split("-")
    versions = [int(number) for number in version_range.split("_")]
    return _VersionFolder(versions[-1], versions[0], kind, path)


def _deduplicate_folders(folders: Sequence[_VersionFolder]) -> list[_VersionFolder]:
    """Return one folder per version range, oldest first. A compacted folder sorts after its last version."""
    by_name = sorted(folders, key=lambda folder: folder.path.rpartition("/")[2])
    by_range = {(folder.version, -folder.first_version): folder for folder in by_name}
    return [by_range[version_range] for version_range in sorted(by_range)]
