"""The seven article attributes used as model features, with rare categories collapsed into ``other``."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, map_from_arrays, when, zeroifnull

from tillroll.features.vocabulary import Vocabulary, collect_vocabulary
from tillroll.functions import constant_array
from tillroll.functions.categories import OTHER, collapse_unlisted, category_index
from tillroll.operators.ranking import top_per_group
from tillroll.operators.shares import value_counts
from tillroll.sources.schemas import require_columns


class Attribute(NamedTuple):
    column: str
    feature: str
    rare_limit: int | None


# A value is rare if it occurs at most `rare_limit` times per REFERENCE_CATALOGUE_SIZE articles.
REFERENCE_CATALOGUE_SIZE = 105_542
ATTRIBUTES = (
    Attribute("perceived_colour_value_name", "perceived_colour_value_name", None),
    Attribute("index_group_name", "index_group_name", None),
    Attribute("graphical_appearance_name", "modified_graphical_appearance_name", 2000),
    Attribute("product_group_name", "modified_product_group_name", 2000),
    Attribute("section_name", "modified_section_name", 3328),
    Attribute("garment_group_name", "modified_garment_group_name", 4874),
    Attribute("product_type_name", "modified_product_type", 1320),
)
ARTICLE_FEATURES = tuple(attribute.feature for attribute in ATTRIBUTES)
COLLAPSIBLE_ATTRIBUTES = tuple(
    attribute for attribute in ATTRIBUTES if attribute.rare_limit
)
_COLUMNS = tuple(attribute.column for attribute in ATTRIBUTES)


def fit_article_vocabulary(
    articles: DataFrame, attributes: Sequence[Attribute] = ATTRIBUTES
) -> Vocabulary:
    """Return the distinct values of each feature after collapsing rare categories.

    Collapsing only needs the vocabulary of ``COLLAPSIBLE_ATTRIBUTES``, whose thresholds limit each attribute
    to fewer than 81 values in any catalogue.
    """
    columns = [attribute.column for attribute in attributes]
    value = when(col("kept"), col("value")).otherwise(OTHER)
    by_column = collect_vocabulary(
        _count_attribute_values(articles, columns).withColumn("value", value), columns
    )
    return {attribute.feature: by_column[attribute.column] for attribute in attributes}


def collapse_rare_categories(
    articles: DataFrame, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Return ``article_id`` and the seven features, with rare categories replaced by ``other``.

    Pass a saved vocabulary to apply the same categories to new articles.
    """
    require_columns(articles, ["article_id", *_COLUMNS], "articles")
    vocabulary = vocabulary or fit_article_vocabulary(articles, COLLAPSIBLE_ATTRIBUTES)
    features = [
        (
            collapse_unlisted(column, vocabulary[feature])
            if rare_limit
            else col(column)
        ).alias(feature)
        for column, feature, rare_limit in ATTRIBUTES
    ]
    return articles.select("article_id", *features)


def code_articles(articles: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Collapse rare categories and encode each vocabulary feature as a 1-based index, or 0 if unknown.

    Purchases are joined to these codes, which are far cheaper to broadcast, shuffle and compare than strings.
    """
    codes = {
        feature: category_index(feature, values).cast("int")
        for feature, values in vocabulary.items()
    }
    return collapse_rare_categories(articles, vocabulary).withColumns(codes)


def one_hot_vector(vocabulary: Vocabulary) -> Column:
    """Build ``article_features`` for an encoded article, with one 0/1 indicator per vocabulary entry."""
    indicators = ", ".join(
        f"int({feature} <=> {code})"
        for feature, values in vocabulary.items()
        for code in range(1, len(values) + 1)
    )
    return expr(f"array({indicators})").cast("array<int>").alias("article_features")


def build_article_vectors(articles: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each article's one-hot vector and its counts of in-vocabulary and out-of-vocabulary values."""
    return code_articles(articles, vocabulary).select(
        "article_id",
        one_hot_vector(vocabulary),
        sum((zeroifnull(feature) > 0).cast("int") for feature in vocabulary).alias(
            "n_set"
        ),
        sum(col(feature).eqNullSafe(0).cast("int") for feature in vocabulary).alias(
            "n_unknown"
        ),
    )


def get_most_frequent_values(articles: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent values of each collapsible attribute, flagging those that are kept."""
    counts = _count_attribute_values(
        articles, [attribute.column for attribute in COLLAPSIBLE_ATTRIBUTES]
    )
    ranked = top_per_group(counts, ["attribute"], [desc("n_articles"), "value"], n)
    return ranked.select("attribute", "rank", "value", "n_articles", "kept")


def _count_attribute_values(articles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count articles per value of each source column, and flag values above the rarity threshold as ``kept``."""
    require_columns(articles, _COLUMNS, "articles")
    limits = constant_array(
        [attribute.rare_limit or 0 for attribute in ATTRIBUTES], "bigint"
    )
    rare_limit = map_from_arrays(constant_array(_COLUMNS), limits)[col("attribute")]
    is_common = (
        col("n_articles") * REFERENCE_CATALOGUE_SIZE > rare_limit * articles.count()
    )
    return value_counts(articles, columns, "n_articles").withColumn("kept", is_common)
