"""Vocabularies for categorical features. The order of the values determines their vector indices."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from tillroll.operators.shares import unpivot_attributes
from tillroll.session import create_small_df

# Feature name -> its non-null values, in code point order.
Vocabulary = Mapping[str, Sequence[str]]

# Each value becomes a column, so exceeding this limit means an id column was mistaken for a categorical feature.
MAX_VOCABULARY_SIZE = 10_000


def fit_vocabulary(df: DataFrame, features: Sequence[str]) -> Vocabulary:
    """Return the distinct non-null values of each feature in ``df``, as strings."""
    return collect_vocabulary(unpivot_attributes(df, features), features)


def collect_vocabulary(pairs_df: DataFrame, features: Sequence[str]) -> Vocabulary:
    """Build a vocabulary from the ``(attribute, value)`` rows of ``pairs_df``."""
    return vocabulary_from_entries(
        collect_entries(pairs_df.select("attribute", "value").dropna().distinct()),
        features,
    )


def collect_entries(distinct_df: DataFrame) -> list[Row]:
    """Collect rows holding one ``attribute`` value each, raising if there are more than ``MAX_VOCABULARY_SIZE``."""
    entries = distinct_df.limit(MAX_VOCABULARY_SIZE + 1).collect()
    if len(entries) > MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"The features {sorted({row.attribute for row in entries})} take more than {MAX_VOCABULARY_SIZE} values"
        )
    return entries


def vocabulary_to_df(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Convert a vocabulary to rows that ``vocabulary_from_entries`` can read back."""
    return create_small_df(
        spark, flatten_vocabulary(vocabulary), "feature string, value string"
    ).coalesce(1)


def vocabulary_from_entries(
    entries: Iterable[tuple[str, str]], features: Sequence[str]
) -> Vocabulary:
    vocabulary = {feature: [] for feature in features}
    for feature, value in sorted(entries):
        vocabulary[feature].append(value)
    return vocabulary


def flatten_vocabulary(vocabulary: Vocabulary) -> list[tuple[str, str]]:
    """Return the ``(feature, value)`` pairs in vector index order."""
    return [
        (feature, value) for feature, values in vocabulary.items() for value in values
    ]
