"""Random, size-bounded shards of training examples for iterative learners."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.functions.draws import seeded_hash
from tillroll.models.arrays import to_matrix
from tillroll.session import materialize

VECTOR_COLUMNS = ["customer_features", "article_features"]

# Task count above which shards share tasks, and the maximum shards per task. Each task pre-aggregates its results.
_PLENTY_OF_TASKS, _SHARDS_PER_TASK = 256, 32
# Limit on feature values per shard, which caps a shard at about 64 MB regardless of vector width.
_MAX_NUMBERS = 16_000_000
_LINE_WIDTH = 32
_PACKED_SCHEMA = "shard long, features binary, labels binary, logits binary"


class Shard(NamedTuple):
    number: int
    features: np.ndarray
    labels: np.ndarray
    logits: np.ndarray


def with_shard_positions(examples: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign each example a random ``shard`` and a random sort key within it, ``place``.

    Both are hashes of the example's key columns, which must uniquely identify each row. This avoids skew
    from customers with many examples and keeps the assignment deterministic across task retries.
    """
    key_cols = [
        name
        for name, data_type in examples.dtypes
        if name not in VECTOR_COLUMNS and data_type != "double"
    ]
    hashed = examples.select(
        *VECTOR_COLUMNS, "label", seeded_hash(seed, "shard", *key_cols).alias("place")
    )
    return hashed.withColumn("shard", (col("place") % n_shards).cast("int"))


def partition_by_shard(
    examples: DataFrame, n_shards: int, n_partitions: int, seed: int
) -> DataFrame:
    """Assign shards using ``with_shard_positions`` and repartition the examples by shard."""
    return with_shard_positions(examples, n_shards, seed).repartitionById(
        n_partitions, "shard"
    )


def coalesce_shards(packed: DataFrame, n_shards: int) -> DataFrame:
    """Coalesce the packed shards to about two partitions per core."""
    n_cores = packed.sparkSession.sparkContext.defaultParallelism
    return packed.coalesce(max(2 * n_cores, math.ceil(n_shards / _SHARDS_PER_TASK)))


@dataclass(frozen=True)
class Shards:
    """Shards serialised as one row of raw bytes each, so a pass needs no shuffle or conversion."""

    packed: DataFrame
    count: int
    n_rows: int
    widths: tuple[int, int]
    feature_type: type = np.float32

    @classmethod
    def of(cls, examples: DataFrame, shard_rows: int, seed: int) -> Shards:
        """Shard the examples. The shard count depends on the data and ``shard_rows``, never on cluster size."""
        n_rows = examples.count()
        if n_rows == 0:
            raise ValueError("There are no examples")
        widths = tuple(
            examples.select([F.size(name) for name in VECTOR_COLUMNS]).first()
        )
        n_shards = math.ceil(n_rows / min(shard_rows, _MAX_NUMBERS // sum(widths)))
        n_partitions = max(
            min(n_shards, _PLENTY_OF_TASKS), math.ceil(n_shards / _SHARDS_PER_TASK)
        )
        float_examples = examples.withColumns(
            {name: col(name).cast("array<float>") for name in VECTOR_COLUMNS}
        )
        grouped = partition_by_shard(
            float_examples, n_shards, n_partitions, seed
        ).groupBy("shard")
        return cls(
            materialize(grouped.applyInArrow(_pack_rows, _PACKED_SCHEMA)),
            n_shards,
            n_rows,
            widths,
        )

    def map(self, func: Callable[[Shard], pa.RecordBatch], schema: str) -> DataFrame:
        """Apply ``func`` to each shard and return the resulting rows."""
        feature_type = self.feature_type
        return self.packed.mapInArrow(
            lambda batches: map(func, _unpack(batches, feature_type)), schema
        )

    def ranked(self, thresholds: np.ndarray) -> Shards:
        """Materialise binned shards, replacing each value with the number of its feature's thresholds below it."""
        bin_dtype = np.min_scalar_type(thresholds.shape[1]).type

        def bin_features(shard: Shard) -> pa.RecordBatch:
            bins = np.zeros(shard.features.T.shape, bin_dtype)
            for edges, column, column_bins in zip(
                thresholds, shard.features.T, bins, strict=True
            ):
                (column > edges[:, None]).view(np.uint8).sum(
                    axis=0, dtype=bin_dtype, out=column_bins
                )
            return _pack(shard._replace(features=bins.T))

        return replace(
            self,
            packed=materialize(self.map(bin_features, _PACKED_SCHEMA)),
            feature_type=bin_dtype,
        )

    def advanced(self, delta_fn: Callable[[Shard], np.ndarray]) -> Shards:
        """Materialise new shards, adding the per-row output of ``delta_fn`` to the running logits."""
        updated = self.map(
            lambda shard: _pack(shard._replace(logits=shard.logits + delta_fn(shard))),
            _PACKED_SCHEMA,
        )
        return replace(self, packed=materialize(updated))

    def in_few_tasks(self) -> Shards:
        """Coalesce to about two partitions per core, to reduce shuffle volume when ``total`` sums large arrays."""
        return replace(self, packed=coalesce_shards(self.packed, self.count))

    def total(
        self, func: Callable[[Shard], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Apply ``func`` to each shard and sum the resulting arrays of the given ``shape`` element-wise."""
        return self.total_of_groups(lambda group: func(*group), shape, group_rows=1)

    def total_of_groups(
        self,
        func: Callable[[list[Shard]], np.ndarray],
        shape: tuple[int, ...],
        group_rows: int,
    ) -> np.ndarray:
        """Like ``total``, but pass ``func`` groups of shards from one partition, about ``group_rows`` rows per group.

        Each partition's partial sum is split into numbered chunks so that a ``groupBy`` can distribute the final sum.
        """
        size = math.prod(shape)
        feature_type = self.feature_type
        group_size = math.ceil(
            min(group_rows, _MAX_NUMBERS / sum(self.widths)) * self.count / self.n_rows
        )
        n_chunks = math.ceil(size / _LINE_WIDTH)
        names = [f"c{index}" for index in range(_LINE_WIDTH)]

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            subtotal = np.zeros(n_chunks * _LINE_WIDTH)
            shards = _unpack(batches, feature_type)
            while group := list(islice(shards, group_size)):
                subtotal[:size] += func(group).reshape(size)
            yield pa.record_batch(
                [np.arange(n_chunks), *subtotal.reshape(_LINE_WIDTH, n_chunks)],
                ["line", *names],
            )

        schema = ", ".join(["line bigint", *[f"{name} double" for name in names]])
        totals = (
            self.packed.mapInArrow(sum_partition, schema)
            .groupBy("line")
            .sum(*names)
            .toArrow()
            .sort_by("line")
        )
        return np.concatenate([column.to_numpy() for column in totals.columns[1:]])[
            :size
        ].reshape(shape)


def _pack_rows(rows: pa.Table) -> pa.Table:
    order = np.argsort(rows["place"].to_numpy())
    features = to_matrix(*rows.select(VECTOR_COLUMNS).columns, dtype=np.float32)[order]
    labels = rows["label"].to_numpy().astype(np.float32)[order]
    return pa.table(
        _pack(Shard(rows["shard"][0].as_py(), features, labels, np.zeros(len(labels))))
    )


def _pack(shard: Shard) -> pa.RecordBatch:
    """Serialise a shard to one row. Features are stored column-major to match how tree learners read them."""
    arrays = {
        "features": shard.features.T,
        "labels": shard.labels,
        "logits": shard.logits,
    }
    return pa.record_batch(
        {"shard": [shard.number]}
        | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _unpack(batches: Iterator[pa.RecordBatch], feature_type: type) -> Iterator[Shard]:
    for batch in batches:
        for shard_id, *arrays in zip(*batch.columns, strict=True):
            buffers = [array.as_buffer() for array in arrays]
            features, labels, logits = map(
                np.frombuffer, buffers, (feature_type, np.float32, np.float64)
            )
            yield Shard(
                shard_id.as_py(), features.reshape(-1, len(labels)).T, labels, logits
            )
