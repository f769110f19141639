"""The customer attributes used as model features: activity, age and club status."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, lit

from tillroll.features.vocabulary import fit_vocabulary
from tillroll.functions.categories import normalize_category
from tillroll.functions.numbers import finite_or_null
from tillroll.operators.customers import NO_STATUS
from tillroll.sources.schemas import require_columns


class ImputationStats(NamedTuple):
    """Fitted statistics for imputing missing customer attributes. ``mean_age`` is None if no age is known."""

    mean_age: float | None = None


def fit_filling(customers: DataFrame) -> ImputationStats:
    return ImputationStats(*customers.agg(avg(finite_or_null("age"))).first())


def impute_customers(
    customers: DataFrame, imputation_stats: ImputationStats | None = None
) -> DataFrame:
    """Impute missing ``active``, ``age`` and ``status`` values with 0, the mean age and ``N/A`` respectively.

    Pass saved ``imputation_stats`` to impute new customers with the values used during training.
    """
    require_columns(
        customers, ["customer_id", "active", "age", "club_member_status"], "customers"
    )
    imputation_stats = imputation_stats or fit_filling(customers)
    return customers.select(
        "customer_id",
        coalesce(finite_or_null("active"), lit(0.0)).alias("active"),
        coalesce(finite_or_null("age"), lit(imputation_stats.mean_age)).alias("age"),
        _imputed_status(),
    )


def fit_statuses(customers: DataFrame) -> Sequence[str]:
    """Return all distinct club statuses for one-hot encoding."""
    return fit_vocabulary(customers.select(_imputed_status()), ["status"])["status"]


def _imputed_status() -> Column:
    return normalize_category("club_member_status", NO_STATUS).alias("status")
