"""Utilities for passing text to Python tasks with bounded memory usage."""

import os
from collections.abc import Callable, Sized
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A task uses tens of bytes of memory per byte of input batch.
_BATCH_BYTES = 4 * 1024 * 1024
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
_SMALLEST_TASK_BYTES = 512 * 1024
_MAX_CACHE_KEY_LENGTH = 64


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def prepare_arrow_batches(df: DataFrame) -> DataFrame:
    """Prepare ``df`` for compute-intensive Python UDFs.

    Limits Arrow batches to 4 MB unless the session already sets a limit. Repartitions inputs that are too
    small for Spark to split across all cores.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    n_cores = spark.sparkContext.defaultParallelism
    if 2 * _SMALLEST_TASK_BYTES <= size_bytes < n_cores * _SMALLEST_SPLIT_BYTES:
        return df.repartition(min(n_cores, size_bytes // _SMALLEST_TASK_BYTES))
    return df


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], Any], source: bytes
) -> Callable[[], Any]:
    """Return a getter that lazily computes ``factory(source)`` and caches it across tasks on each Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Any:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["source"])
        return broadcast.value["built"]

    return get_or_create


def read_tokenizer_file(
    spark: SparkSession, path: str | None, default_name: str
) -> bytes:
    """Read the vocabulary file at ``path``, defaulting to ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if path is None:
        return Path(os.environ["TOKENIZER_DIR"], default_name).read_bytes()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


class BoundedCache(dict):
    """Memoisation cache that is cleared on a miss once it holds ``capacity`` entries."""

    def __init__(self, compute: Callable, capacity: int):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Sized) -> Any:
        if len(self) >= self._capacity:
            self.clear()
        value = self._compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value
