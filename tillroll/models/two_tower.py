"""A two-tower network: one tower embeds customers, the other articles, and their dot product is the logit.

Training is data parallel. In each epoch every shard runs Adam over its own rows from the same starting
state, and Spark averages the results, weighted by row count (Zinkevich et al., 2010; McMahan et al., 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillroll.functions import ColumnOrName
from tillroll.functions.draws import DEFAULT_SEED
from tillroll.models.arrays import to_list_array, to_matrix
from tillroll.models.metrics import with_prediction
from tillroll.models.network import (
    Tower,
    run_adam_epoch,
    parameter_shapes,
    signed_log,
    unflatten,
)
from tillroll.models.shards import VECTOR_COLUMNS, Shard, Shards
from tillroll.session import create_small_df
from tillroll.sources.tables import Table

# Lower bound on the standard deviation used to standardise inputs, so rare categories are not over-amplified.
_MIN_SCALE = 0.25
_PARAMETER_SCHEMA = "tower string, position int, shape array<int>, numbers array<double>, squashes_inputs boolean"


@dataclass(frozen=True)
class TwoTower:
    """Two-tower estimator with linear-ReLU-linear towers. Adam minimises binary cross-entropy over shuffled batches.

    Results are averaged over shards of up to ``shard_rows`` rows, which therefore sets the steps per epoch.
    """

    kind: ClassVar[str] = "nn"
    score_column: ClassVar[str] = "logit"

    units: int = 50
    epochs: int = 4
    batch_size: int = 32
    learning_rate: float = 0.001
    shard_rows: int = 10_000

    def fit(
        self, train: DataFrame, seed: int = DEFAULT_SEED, state_dir: str | None = None
    ) -> TwoTowerModel:
        return list(self.fit_epochs(train, seed, state_dir))[-1]

    def fit_epochs(
        self, train: DataFrame, seed: int = DEFAULT_SEED, state_dir: str | None = None
    ) -> Iterator[TwoTowerModel]:
        """Train the network and yield the model after each epoch.

        If ``state_dir`` is set, the weights and Adam moments are checkpointed after every epoch, and epochs
        with an existing checkpoint are loaded instead of retrained.
        """
        spark = train.sparkSession
        shards = Shards.of(train, self.shard_rows, seed)
        shapes = parameter_shapes(*shards.widths, self.units)
        mean, std = _compute_input_scaling(shards)
        state = _init_state(shapes, seed)
        for epoch in range(1, self.epochs + 1):
            checkpoint = (
                Table(spark, f"{state_dir}/epoch_{epoch}") if state_dir else None
            )
            if checkpoint and checkpoint.exists():
                state = np.array(checkpoint.read().first())
            else:
                state = self._train_epoch(
                    shards, state, shapes, (mean, std), epoch, seed
                )
                if checkpoint:
                    schema = "weights array<double>, momentum array<double>, energy array<double>"
                    checkpoint.replace(create_small_df(spark, [state], schema))
            yield _fold_scaling_into_weights(unflatten(state[0], shapes), mean, std)

    def _train_epoch(
        self,
        shards: Shards,
        state: np.ndarray,
        shapes: list[tuple[int, ...]],
        scaling: tuple[np.ndarray, np.ndarray],
        epoch: int,
        seed: int,
    ) -> np.ndarray:
        (mean, std), batch_size, lr = scaling, self.batch_size, self.learning_rate

        def compute_weighted_state(shard: Shard) -> np.ndarray:
            n_rows = len(shard.labels)
            order = np.random.default_rng(
                [seed % 2**64, epoch, shard.number]
            ).permutation(n_rows)
            inputs = (signed_log(shard.features[order]) - mean) / std
            step_offset = (epoch - 1) * math.ceil(n_rows / batch_size)
            return n_rows * run_adam_epoch(
                state, shapes, inputs, shard.labels[order], step_offset, batch_size, lr
            )

        return shards.total(compute_weighted_state, state.shape) / shards.n_rows


@dataclass(frozen=True)
class TwoTowerModel:
    kind: ClassVar[str] = TwoTower.kind

    customer_tower: Tower
    article_tower: Tower

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add the ``logit`` and ``prediction`` columns."""
        return with_prediction(
            examples.withColumn("logit", logit_per_model([self])[0]), "logit", 0
        )

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [
            (tower_name, position, array.shape, array.ravel(), tower.squashes_inputs)
            for tower_name, tower in (
                ("customer", self.customer_tower),
                ("article", self.article_tower),
            )
            for position, array in enumerate(tower.arrays)
        ]
        create_small_df(spark, rows, _PARAMETER_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TwoTowerModel:
        rows = sorted(spark.read.schema(_PARAMETER_SCHEMA).parquet(path).collect())

        def build_tower(tower_name: str) -> Tower:
            tower_rows = [row for row in rows if row.tower == tower_name]
            return Tower(
                [np.reshape(row.numbers, row.shape) for row in tower_rows],
                tower_rows[0].squashes_inputs,
            )

        return cls(build_tower("customer"), build_tower("article"))


def embedding(tower: Tower, vector: ColumnOrName) -> Column:
    """Compute the tower's embeddings for a column of input vectors."""

    @arrow_udf("array<double>")
    def embed(inputs: pa.Array) -> pa.Array:
        return to_list_array(tower.embed(to_matrix(inputs)))

    return embed(vector).alias("embedding")


def logit_per_model(models: Sequence[TwoTowerModel]) -> Column:
    """Return an array column with one logit per model, so all models are scored in a single pass."""
    towers = [(model.customer_tower, model.article_tower) for model in models]

    @arrow_udf("array<double>")
    def logits(customer_vectors: pa.Array, article_vectors: pa.Array) -> pa.Array:
        customers = to_matrix(customer_vectors)
        articles = to_matrix(article_vectors)
        dot_products = [
            (left.embed(customers) * right.embed(articles)).sum(axis=1)
            for left, right in towers
        ]
        return to_list_array(np.column_stack(dot_products))

    return logits(*VECTOR_COLUMNS)


def _compute_input_scaling(shards: Shards) -> tuple[np.ndarray, np.ndarray]:
    def compute_moment_sums(shard: Shard) -> np.ndarray:
        inputs = signed_log(shard.features)
        return np.array(
            [
                inputs.sum(axis=0, dtype=np.float64),
                (inputs * inputs).sum(axis=0, dtype=np.float64),
            ]
        )

    mean, mean_square = (
        shards.total(compute_moment_sums, (2, sum(shards.widths))) / shards.n_rows
    )
    std = np.sqrt(np.maximum(mean_square - mean * mean, _MIN_SCALE**2))
    return mean.astype(np.float32), std.astype(np.float32)


def _init_state(shapes: list[tuple[int, ...]], seed: int) -> np.ndarray:
    """Initialise the weights uniformly within +/- 1 / sqrt(fan_in) and both Adam moments to zero."""
    rng = np.random.default_rng(seed % 2**64)
    fan_ins = np.repeat([max(shape[0], 1) for shape in shapes[::2]], 2)
    arrays = [
        rng.uniform(-1, 1, shape) / math.sqrt(fan_in)
        for shape, fan_in in zip(shapes, fan_ins, strict=True)
    ]
    weights = np.concatenate(arrays, axis=None)
    return np.array([weights, np.zeros_like(weights), np.zeros_like(weights)])


def _fold_scaling_into_weights(
    params: list[np.ndarray], mean: np.ndarray, std: np.ndarray
) -> TwoTowerModel:
    """Fold the standardisation into each tower's first layer, so inference needs no scaling statistics."""

    def build_tower(tower_params: list[np.ndarray], feature_slice: slice) -> Tower:
        weights, bias, *second_layer = tower_params
        scaled = weights / std[feature_slice, None]
        return Tower(
            [scaled, bias - mean[feature_slice] @ scaled, *second_layer],
            squashes_inputs=True,
        )

    boundary = len(params[0])
    return TwoTowerModel(
        build_tower(params[:4], slice(boundary)),
        build_tower(params[4:], slice(boundary, None)),
    )
