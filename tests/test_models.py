"""Tests of sharding, model training and ranking metrics against independent calculations."""

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when
from tillroll.models import network
from tillroll.models.metrics import evaluate, evaluate_rankings
from tillroll.models.network import Tower
from tillroll.models.shards import Shards
from tillroll.models.two_tower import TwoTower
from tillroll.session import create_small_df

N_ROWS = 3000
RNG = np.random.default_rng(4)
# The label is 1 when the customer's top preference matches the article's group, so neither side predicts it alone.
PREFERENCES = RNG.dirichlet([0.3, 0.3], N_ROWS)
GROUPS = np.eye(2, dtype=np.int32)[RNG.integers(2, size=N_ROWS)]
LABELS = (PREFERENCES.argmax(axis=1) == GROUPS.argmax(axis=1)).astype(np.int32)
CUSTOMERS = np.column_stack([PREFERENCES, RNG.choice([1, 5, 1e12], N_ROWS)])


@pytest.fixture(scope="module")
def examples(spark):
    rows = zip(range(N_ROWS), CUSTOMERS, GROUPS, LABELS, strict=True)
    df = create_small_df(
        spark,
        rows,
        "id int, customer_features array<double>, article_features array<int>, label int",
    )
    return df.withColumn(
        "split", when(col("id") % 5 == 0, "validation").otherwise("train")
    )


def test_shards_have_bounded_size_and_contain_each_row_once(examples):
    shards = Shards.of(examples, shard_rows=300, seed=1)
    sizes = shards.total(
        lambda shard: np.eye(10)[shard.number] * len(shard.labels), (10,)
    )
    assert shards.count == 10 and sizes.sum() == N_ROWS and sizes.max() < 400
    positives_per_group = shards.total(
        lambda shard: shard.features[:, 3:].T @ shard.labels, (2,)
    )
    assert positives_per_group.tolist() == (GROUPS.T @ LABELS).tolist()


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(5)
    shapes = network.parameter_shapes(3, 2, 4)
    weights = rng.normal(size=sum(np.prod(shape) for shape in shapes))
    features = rng.normal(size=(6, 5))
    labels = np.array([0, 1, 1, 0, 1, 0])

    def loss(flat_weights):
        arrays = network.unflatten(flat_weights, shapes)
        customer_embeddings = Tower(arrays[:4], squashes_inputs=False).embed(
            features[:, :3]
        )
        article_embeddings = Tower(arrays[4:], squashes_inputs=False).embed(
            features[:, 3:]
        )
        logits = (customer_embeddings * article_embeddings).sum(axis=1)
        return np.mean(np.logaddexp(0, logits) - logits * labels)

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert network.gradient(
        network.unflatten(weights, shapes), features, labels
    ) == pytest.approx(numerical_gradient, abs=1e-6)


def test_first_adam_step_moves_each_weight_by_the_learning_rate():
    rng = np.random.default_rng(6)
    shapes = network.parameter_shapes(3, 2, 4)
    weights = rng.normal(size=sum(np.prod(shape) for shape in shapes)) / 2
    features = rng.normal(size=(8, 5))
    labels = np.arange(8) % 2
    state = network.run_adam_epoch(
        np.array([weights, 0 * weights, 0 * weights]),
        shapes,
        features,
        labels,
        0,
        8,
        0.001,
    )
    gradient = network.gradient(network.unflatten(weights, shapes), features, labels)
    assert state[0] == pytest.approx(weights - 0.001 * np.sign(gradient), abs=1e-5)


def test_two_tower_learns_and_is_independent_of_row_order(examples):
    estimator = TwoTower(shard_rows=750)
    model, reordered_model = (
        estimator.fit(df)
        for df in (examples, examples.orderBy(desc("id")).repartition(3))
    )
    assert evaluate(model.transform(examples)).first().accuracy > 0.9
    assert model.customer_tower.arrays[0] == pytest.approx(
        reordered_model.customer_tower.arrays[0], abs=1e-6
    )


def test_ranking_metrics_match_hand_computed_results(spark):
    rows = [("a", 1, 10), ("a", 2, 20), ("a", 3, 30), ("b", 1, 10)]
    recommendations = create_small_df(
        spark, rows, "customer_id string, rank int, article_id int"
    )
    purchases = create_small_df(
        spark,
        [("a", 10), ("a", 30), ("b", 20), ("c", 10)],
        "customer_id string, article_id int",
    )
    purchase_counts = create_small_df(
        spark, [("a", 2), ("b", 1), ("c", 1)], "customer_id string, n_bought int"
    )
    assert evaluate_rankings(
        recommendations, purchases, purchase_counts, 3
    ).first() == pytest.approx((3, 2, 1 / 3, (1 + 2 / 3) / 2 / 3))
