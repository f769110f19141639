"""Customer demographics: cleaned attributes, their shares and the age distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillroll.functions.categories import age_group, normalize_category, to_binary_flag
from tillroll.functions.numbers import finite_or_null
from tillroll.operators.distributions import histogram, count_values
from tillroll.operators.shares import unpivot_attributes, value_shares
from tillroll.session import materialize

# Defaults for a missing club status or news frequency, and alternative spellings of the no-news value.
NO_STATUS = "N/A"
NO_NEWS = "None"
NO_NEWS_SPELLINGS = {"NONE": NO_NEWS}

REPORT_ATTRIBUTES = ("fn", "active", "club_member_status", "fashion_news_frequency")


def clean(customers: DataFrame) -> DataFrame:
    """Convert flags to 0/1, normalise categories and add an age group. Missing ages are not imputed."""
    return customers.select(
        "customer_id",
        to_binary_flag("fn").alias("fn"),
        to_binary_flag("active").alias("active"),
        normalize_category("club_member_status", NO_STATUS).alias("club_member_status"),
        normalize_category("fashion_news_frequency", NO_NEWS, NO_NEWS_SPELLINGS).alias(
            "fashion_news_frequency"
        ),
        finite_or_null("age").alias("age"),
        age_group("age").alias("age_group"),
    )


def attribute_shares(customers: DataFrame) -> DataFrame:
    """Count customers per cleaned value of the news flag, active flag, club status and news frequency."""
    return value_shares(clean(customers), REPORT_ATTRIBUTES, "n_customers")


def age_histograms(customers: DataFrame) -> DataFrame:
    """Compute histograms of known ages, overall and by attribute, with as many bins as there are distinct ages.

    Percentages sum to 100 per attribute, so the histograms of its values add up to the overall histogram.
    """
    cleaned = clean(customers).withColumn("all", lit("all"))
    unpivoted = unpivot_attributes(cleaned, ["all", *REPORT_ATTRIBUTES], keep=["age"])
    by = ["attribute", "category"]
    age_counts = materialize(
        count_values(unpivoted.withColumnRenamed("value", "category"), "age", by)
    )
    n_ages, n_customers = (
        age_counts.filter("attribute = 'all'").agg(count("*"), F.sum("n")).first()
    )
    bins = histogram(age_counts, n_ages, by, whole=n_customers)
    return bins.withColumnsRenamed({"category": "value", "n": "n_customers"})


def age_groups(customers: DataFrame, include_lowest: bool = False) -> DataFrame:
    """Return each customer's ``age_group``, dropping customers without one."""
    return customers.select(
        "customer_id", age_group("age", include_lowest).alias("age_group")
    ).dropna()
