"""The feature layout, which maps each feature to a vector position and a table column."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.features.articles import (
    ARTICLE_FEATURES,
    code_articles,
    fit_article_vocabulary,
    collapse_rare_categories,
)
from tillroll.features.customers import ImputationStats, fit_filling, fit_statuses
from tillroll.features.pivots import (
    CUTOFF,
    PURCHASE_FEATURES,
    build_fixed_pivots,
    join_articles_and_pivots,
)
from tillroll.features.vocabulary import (
    Vocabulary,
    flatten_vocabulary,
    fit_vocabulary,
    vocabulary_from_entries,
    collect_entries,
    vocabulary_to_df,
)
from tillroll.operators.shares import unpivot_attributes, value_counts
from tillroll.session import run_concurrently, create_small_df


class FeatureColumn(NamedTuple):
    block: str
    feature: str
    value: str | None
    slot: int
    base_name: str
    column_name: str


_LAYOUT_SCHEMA = "block string, feature string, value string, slot int, base_name string, column_name string"
# Aggregates stored on each example both as separate columns and inside ``customer_features``.
TOTAL_COLUMNS = ("num_purchase", "num_purchase_7d", "avg_price_7d")


@dataclass(frozen=True)
class FeatureLayout:
    """Feature schema, fitted once and saved with the training set and every model to encode new data consistently.

    ``customer_features`` consists of the blocks ``history``, ``recent`` and ``customer``, and
    ``article_features`` of the block ``target``. The mean price over the full history is excluded unless
    ``with_avg_price`` is set. ``cutoff`` is the exclusive upper bound on the training set's pivot dates.
    """

    shares: Vocabulary
    targets: Vocabulary
    statuses: Sequence[str] = ()
    with_avg_price: bool = False
    filling: ImputationStats = ImputationStats()
    cutoff: dt.date = CUTOFF

    @cached_property
    def columns(self) -> list[FeatureColumn]:
        """All features in vector order."""
        history_totals = (
            ["num_purchase", "avg_price"] if self.with_avg_price else ["num_purchase"]
        )
        blocks = {
            "history": _categorical_columns(self.shares, "")
            + _numeric_columns(*history_totals),
            "recent": _categorical_columns(self.shares, "_7d")
            + _numeric_columns("num_purchase_7d", "avg_price_7d"),
            "customer": _numeric_columns("active", "age")
            + _categorical_columns({"status": self.statuses}, ""),
            "target": _categorical_columns(self.targets, "_target"),
        }
        rows = [
            (block, feature, value, slot, sanitize_name(name))
            for block, block_columns in blocks.items()
            for slot, (feature, value, name) in enumerate(block_columns)
        ]
        names = deduplicate_names([row[-1] for row in rows])
        return [
            FeatureColumn(*row, name) for row, name in zip(rows, names, strict=True)
        ]

    @property
    def vectors(self) -> dict[str, list[str]]:
        """The ordered column names of each of the two feature vectors."""
        return {
            "customer_features": [
                column.column_name
                for column in self.columns
                if column.block != "target"
            ],
            "article_features": [
                column.column_name
                for column in self.columns
                if column.block == "target"
            ],
        }

    @property
    def share_codes(self) -> list[tuple[str, int]]:
        """The ``(feature, code)`` pair for each purchase share. Sales channels use their id as the code."""
        return [
            (
                feature,
                (
                    self.targets[feature].index(value) + 1
                    if feature in self.targets
                    else int(value)
                ),
            )
            for feature, value in flatten_vocabulary(self.shares)
        ]

    def widen(self, examples: DataFrame) -> DataFrame:
        """Expand the two feature vectors into one column per feature."""
        feature_exprs = [
            name if name in TOTAL_COLUMNS else f"{vector}[{index}] AS {name}"
            for vector, names in self.vectors.items()
            for index, name in enumerate(names)
        ]
        return examples.selectExpr(
            *examples.drop(*TOTAL_COLUMNS, *self.vectors).columns, *feature_exprs
        )

    def assemble(self, wide_examples: DataFrame) -> DataFrame:
        """Assemble the feature columns into the two vectors. This is the inverse of ``widen``."""
        feature_names = {column.column_name for column in self.columns}
        passthrough_columns = [
            name for name in wide_examples.columns if name not in feature_names
        ]
        array_exprs = [
            f"array({', '.join(names)}) AS {vector}"
            for vector, names in self.vectors.items()
        ]
        assembled = wide_examples.selectExpr(
            *passthrough_columns, *TOTAL_COLUMNS, *array_exprs
        )
        return assembled.withColumn(
            "article_features", col("article_features").cast("array<int>")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(*column, *self.filling, self.cutoff) for column in self.columns]
        return create_small_df(
            spark, rows, f"{_LAYOUT_SCHEMA}, mean_age double, cutoff date"
        ).coalesce(1)

    def unknown_values(
        self, purchases: DataFrame, imputed_customers: DataFrame, articles: DataFrame
    ) -> DataFrame:
        """Return each out-of-vocabulary ``feature`` and ``value`` pair in the sources, with its row count."""
        vocabulary = {**self.shares, **self.targets, "status": self.statuses}
        counts = [
            value_counts(purchases, ["sales_channel_id"], "n_rows"),
            value_counts(imputed_customers, ["status"], "n_rows"),
            value_counts(
                collapse_rare_categories(articles, self.targets),
                ARTICLE_FEATURES,
                "n_rows",
            ),
        ]
        observed = reduce(DataFrame.union, counts).withColumnRenamed(
            "attribute", "feature"
        )
        return observed.join(
            vocabulary_to_df(purchases.sparkSession, vocabulary),
            ["feature", "value"],
            "left_anti",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> FeatureLayout:
        rows = table.collect()

        def get_vocabulary(block: str, features: Sequence[str]) -> Vocabulary:
            entries = [
                (row.feature, row.value)
                for row in rows
                if row.block == block and row.value is not None
            ]
            return vocabulary_from_entries(entries, features)

        return cls(
            shares=get_vocabulary("history", PURCHASE_FEATURES),
            targets=get_vocabulary("target", ARTICLE_FEATURES),
            statuses=get_vocabulary("customer", ["status"])["status"],
            with_avg_price=any(row.feature == "avg_price" for row in rows),
            filling=ImputationStats(rows[0].mean_age),
            cutoff=rows[0].cutoff,
        )


def fit_layout(
    purchases: DataFrame,
    articles: DataFrame,
    customers: DataFrame | None = None,
    targets: Vocabulary | None = None,
    cutoff: dt.date = CUTOFF,
    pivots: DataFrame | None = None,
) -> FeatureLayout:
    """Fit a feature layout to the source tables. Pass ``targets`` to reuse a fitted article vocabulary.

    The share vocabulary covers purchases by customers with a pivot date: those in ``pivots`` or, by default,
    everyone who bought a catalogue article before the cutoff.
    """
    targets = targets or fit_article_vocabulary(articles)
    fit_shares = partial(
        _fit_share_vocabulary, purchases, articles, targets, cutoff, pivots
    )
    if customers is None:
        return FeatureLayout(fit_shares(), targets, cutoff=cutoff)
    shares, statuses, imputation_stats = run_concurrently(
        purchases.sparkSession,
        fit_shares,
        partial(fit_statuses, customers),
        partial(fit_filling, customers),
    )
    return FeatureLayout(
        shares, targets, statuses, filling=imputation_stats, cutoff=cutoff
    )


def sanitize_name(name: str) -> str:
    """Remove all characters except ASCII letters, digits and underscores."""
    return re.sub(r"\W", "", name, flags=re.ASCII)


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to each name that duplicates an earlier one, ignoring case as Spark does."""
    reserved = {name.lower() for name in names}
    seen = set()
    result = []
    for name in names:
        if name.lower() in seen:
            name = next(
                f"{name}_{n}"
                for n in count(2)
                if f"{name}_{n}".lower() not in reserved | seen
            )
        seen.add(name.lower())
        result.append(name)
    return result


def _fit_share_vocabulary(
    purchases: DataFrame,
    articles: DataFrame,
    targets: Vocabulary,
    cutoff: dt.date,
    pivots: DataFrame | None,
) -> Vocabulary:
    encoded_articles = code_articles(articles, targets)
    if pivots is None:
        if shares := _try_fit_shares_before_cutoff(
            purchases, encoded_articles, targets, cutoff
        ):
            return shares
        pivots = build_fixed_pivots(purchases, articles, cutoff - dt.timedelta(days=1))
    combinations = (
        join_articles_and_pivots(purchases, encoded_articles, pivots)
        .select(*PURCHASE_FEATURES)
        .distinct()
    )
    return _decode_vocabulary(fit_vocabulary(combinations, PURCHASE_FEATURES), targets)


def _try_fit_shares_before_cutoff(
    purchases: DataFrame,
    encoded_articles: DataFrame,
    targets: Vocabulary,
    cutoff: dt.date,
) -> Vocabulary | None:
    """Return the vocabulary of all purchases if every value occurs before the cutoff, or None otherwise.

    This fast path avoids any per-customer processing.
    """
    sales = purchases.select(
        "article_id", "sales_channel_id", (col("t_dat") < cutoff).alias("is_early")
    )
    unpivoted = unpivot_attributes(
        sales.distinct().join(encoded_articles, "article_id"),
        PURCHASE_FEATURES,
        keep=["is_early"],
    )
    entries = collect_entries(
        unpivoted.dropna()
        .groupBy("attribute", "value")
        .agg(F.max("is_early").alias("is_early"))
    )
    if all(row.is_early for row in entries):
        return _decode_vocabulary(
            vocabulary_from_entries([row[:2] for row in entries], PURCHASE_FEATURES),
            targets,
        )
    return None


def _decode_vocabulary(encoded: Vocabulary, targets: Vocabulary) -> Vocabulary:
    """Map article feature codes back to their category values, leaving sales channels unchanged."""
    decoded = {
        feature: sorted(targets[feature][int(code) - 1] for code in encoded[feature])
        for feature in targets
    }
    return {**encoded, **decoded}


def _categorical_columns(
    vocabulary: Vocabulary, suffix: str
) -> list[tuple[str, str | None, str]]:
    return [
        (feature, value, f"{feature}_{value}{suffix}")
        for feature, value in flatten_vocabulary(vocabulary)
    ]


def _numeric_columns(*names: str) -> list[tuple[str, str | None, str]]:
    return [(name, None, name) for name in names]
