"""A resumable training pipeline. Each stage is persisted, so a restart reruns only incomplete stages."""

from __future__ import annotations

import datetime as dt
import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from tillroll.features.articles import (
    ARTICLE_FEATURES,
    code_articles,
    fit_article_vocabulary,
)
from tillroll.features.customers import impute_customers
from tillroll.features.examples import assemble_training_set
from tillroll.features.layout import FeatureLayout, fit_layout
from tillroll.features.pivots import (
    CUTOFF,
    WEEKLY,
    Periods,
    build_pivots_from_dates,
    sample_random_pivots,
)
from tillroll.features.vocabulary import (
    Vocabulary,
    vocabulary_from_entries,
    vocabulary_to_df,
)
from tillroll.functions.draws import DEFAULT_SEED
from tillroll.models.store import Learner, Model, has_model, load_model, save_model
from tillroll.operators.sampling import (
    TRAIN,
    TRIAL_FRACTION,
    VALIDATION_FRACTION,
    sample_rows,
)
from tillroll.session import run_concurrently, job_dir, create_small_df
from tillroll.sources.files import fingerprint
from tillroll.sources.readers import (
    MAIN_SOURCES,
    read_as,
    read_csv,
    resolve_source_path,
)
from tillroll.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Settings that, together with the source data, determine which examples a run builds."""

    seed: int = DEFAULT_SEED
    # Whether to use only `sample_fraction` of the purchases, for a quick trial run.
    sample: bool = False
    sample_fraction: float = TRIAL_FRACTION
    # Pivot dates precede `cutoff`; purchases after `last_day` are excluded entirely.
    cutoff: dt.date = CUTOFF
    last_day: dt.date | None = None
    # A DataFrame or table path with `customer_id` and `pivot_date`, used instead of randomly sampled pivots.
    pivots: DataFrame | str | None = field(default=None, repr=False)
    periods: Periods = WEEKLY
    validation_fraction: float = VALIDATION_FRACTION
    split_by_customer: bool = False
    with_avg_price: bool = False

    def for_backtest(self) -> RunSettings:
        """Return settings with the cutoff a week earlier, no data after the original cutoff and no validation split."""
        return replace(
            self,
            last_day=self.cutoff,
            cutoff=self.cutoff - dt.timedelta(weeks=1),
            validation_fraction=0,
        )


DEFAULT_RUN_SETTINGS = RunSettings()


def fingerprint_run(spark: SparkSession, data_dir: str, settings: RunSettings) -> str:
    """Return a fingerprint of the source files, settings and pivots that determine a run's examples."""
    files_hash = fingerprint(
        spark, [resolve_source_path(spark, data_dir, name) for name in MAIN_SOURCES]
    )
    description = f"{data_dir.rstrip('/')} (files {files_hash}) with {settings}"
    if settings.pivots is None:
        return description
    pivots = read_as(spark, settings.pivots, "pivots").distinct()
    return f"{description} and pivots {pivots.select(F.hex(bit_xor(xxhash64(*pivots.columns)))).first()[0]}"


class TrainingRun:
    """A training run with stages persisted under ``output_dir``. Missing stages are built on first access.

    The directory is tied to the sources and settings it was created with. To avoid returning stale results,
    reusing it with different sources or settings, or after any source file has changed, raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        settings: RunSettings,
    ):
        self.spark = spark
        self.settings = settings
        self.folder = job_dir(spark, output_dir)
        self._models: dict[Learner, Model] = {}
        self._stages: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._claims: set[tuple[str, str]] = set()
        self._pivot_dates = (
            None
            if settings.pivots is None
            else read_as(spark, settings.pivots, "pivots")
        )
        self._claim("settings", fingerprint_run(spark, data_dir, settings))
        self.source_purchases, self.source_customers, self.source_articles = (
            self._source(resolve_source_path(spark, data_dir, name), name)
            for name in MAIN_SOURCES
        )

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    @cached_property
    def targets(self) -> Vocabulary:
        def fit() -> DataFrame:
            return vocabulary_to_df(
                self.spark, fit_article_vocabulary(self.source_articles)
            )

        return vocabulary_from_entries(
            self._stage("article_vocabulary", fit).collect(), ARTICLE_FEATURES
        )

    @cached_property
    def articles(self) -> DataFrame:
        return self._stage(
            "coded_articles", lambda: code_articles(self.source_articles, self.targets)
        )

    @cached_property
    def customers(self) -> DataFrame:
        return impute_customers(self.source_customers, self.layout.filling)

    @cached_property
    def purchases(self) -> DataFrame:
        """Purchases up to and including ``last_day``, sampled if ``sample`` is enabled."""
        settings, purchases = self.settings, self.source_purchases
        if settings.last_day:
            purchases = purchases.filter(col("t_dat") <= settings.last_day)
        if not settings.sample:
            return purchases
        return self._stage(
            "sampled_purchases",
            lambda: sample_rows(purchases, settings.sample_fraction, settings.seed),
        )

    @cached_property
    def pivots(self) -> DataFrame:
        def build() -> DataFrame:
            purchases = self.purchases
            articles = self.source_articles
            settings = self.settings
            if self._pivot_dates is not None:
                return build_pivots_from_dates(
                    purchases, articles, self._pivot_dates, settings.periods
                )
            return sample_random_pivots(
                purchases, articles, settings.cutoff, settings.seed, settings.periods
            )

        return self._stage("pivots", build)

    @cached_property
    def layout(self) -> FeatureLayout:
        def fit() -> DataFrame:
            sources = self.purchases, self.source_articles, self.source_customers
            pivots = None if self._pivot_dates is None else self.pivots
            layout = fit_layout(*sources, self.targets, self.settings.cutoff, pivots)
            return replace(
                layout, with_avg_price=self.settings.with_avg_price
            ).to_table(self.spark)

        return FeatureLayout.from_table(self._stage("feature_layout", fit))

    @cached_property
    def examples(self) -> DataFrame:
        """Examples with their train/validation split, stored in wide format and assembled into vectors on read."""

        def build() -> DataFrame:
            pivots, articles, layout = run_concurrently(
                self.spark,
                lambda: self.pivots,
                lambda: self.articles,
                lambda: self.layout,
            )
            examples = assemble_training_set(
                self.purchases,
                pivots,
                articles,
                self.customers,
                layout,
                self.settings.seed,
                self.settings.periods,
                self.settings.validation_fraction,
                self.settings.split_by_customer,
            )
            return layout.widen(examples)

        wide_df = self._stage("training_set", build)
        return self.layout.assemble(wide_df)

    @cached_property
    def train(self) -> DataFrame | None:
        """The training split, or None if it is empty."""
        train_df = self.examples.filter(col("split") == TRAIN)
        return None if train_df.isEmpty() else train_df

    def model_dir(self, learner: Learner) -> str:
        self._claim(f"models/{learner.kind}/settings", str(learner))
        return f"{self.folder}/models/{learner.kind}"

    def model(self, learner: Learner) -> Model | None:
        """Load the model, fitting and saving it first if needed. Return None if the training split is empty."""
        if learner not in self._models and self.train is not None:
            model_dir = self.model_dir(learner)
            if not has_model(self.spark, model_dir):
                logger.info("Fitting %s", learner)
                model = learner.fit(
                    self.train, self.settings.seed, state_dir=f"{model_dir}/state"
                )
                save_model(self.spark, model_dir, model, self.layout)
            self._models[learner], _ = load_model(self.spark, model_dir)
        return self._models.get(learner)

    def score(self, learner: Learner, examples: DataFrame) -> DataFrame:
        """Add the model's score and ``prediction`` columns to the examples; both are null if there is no model."""
        model = self.model(learner)
        if model is not None:
            return model.transform(examples)
        null_col = lit(None)
        return examples.withColumns(
            {
                learner.score_column: null_col.cast("double"),
                "prediction": null_col.cast("int"),
            }
        )

    def _source(self, path: str, name: str) -> DataFrame:
        """Read a source. CSV is ingested as the run's first stage, which validates every field of every record."""
        if path.endswith(".csv"):
            return self._stage(
                f"imported_{name}", lambda: read_csv(self.spark, path, name)
            )
        return read_as(self.spark, path, name)

    def _stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        # Lock per stage, since concurrent stages may depend on the same upstream stage.
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._stages:
                table = self.table(name)
                logger.info("Preparing %s", table.path)
                self._stages[name] = (
                    table.read() if table.exists() else table.replace(build())
                )
            return self._stages[name]

    def _claim(self, name: str, description: str) -> None:
        if (name, description) in self._claims:
            return
        table = self.table(name)
        if not table.exists():
            table.replace(
                create_small_df(self.spark, [(description,)], "description string")
            )
        elif (stored := table.read().first().description) != description:
            raise ValueError(
                f"{self.folder} holds a run of {stored}; use another folder for {description}"
            )
        self._claims.add((name, description))
