"""Queries that run each operator on ``documents.parquet`` or ``embeddings.parquet`` in ``data_dir``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tillroll.llm.edits import build_masking_edits
from tillroll.llm.exact_dedup import find_copies
from tillroll.llm.jaccard_join import JaccardJoin
from tillroll.llm.language_id import LanguageLearner
from tillroll.llm.ngram_model import TrigramLearner
from tillroll.llm.packing import pack_documents
from tillroll.llm.personal_data import SEED_REGEXES, with_personal_data
from tillroll.llm.pieces import PieceTokenizer
from tillroll.llm.secret_scan import PLACEHOLDER, SECRET_PATTERNS, with_secrets
from tillroll.llm.token_counts import TokenCounter
from tillroll.llm.vector_search import DualTreeSearch, quantise

_NEAR_DUPLICATE_JOIN = JaccardJoin(n=4, threshold_pct=85)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of passwords, keys and other incompressible strings in a sensitive context."""
    return _build_span_report(
        with_secrets(read_documents(spark, data_dir)), "secrets", list(SECRET_PATTERNS)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring ASCII case."""
    return find_copies(read_documents(spark, data_dir)).drop("row_hash")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans: email and IP addresses, card and phone numbers, and contextual matches."""
    return _build_span_report(
        with_personal_data(read_documents(spark, data_dir)),
        "personal_data",
        list(SEED_REGEXES),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by at least 85% Jaccard similarity on four-word shingles."""
    return _NEAR_DUPLICATE_JOIN.components(read_documents(spark, data_dir)).drop(
        "row_hash"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document chunks to 2,048-word sequences that mix sources and separate exact and near duplicates."""
    return pack_documents(
        read_documents(spark, data_dir), near_copies=_NEAR_DUPLICATE_JOIN
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for every twentieth embedding, quantised to steps of 1/64."""
    vectors = quantise(spark.read.parquet(f"{data_dir}/embeddings.parquet"), scale=64)
    return DualTreeSearch(k=20).top_k(vectors.filter("vec_id % 20 = 0"), vectors)


def token_counts(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after masking its secrets."""
    counter = TokenCounter(spark, ranks_path)
    docs = with_secrets(read_documents(spark, data_dir)).withColumn(
        "edits", build_masking_edits("secrets", PLACEHOLDER)
    )
    counted = counter.with_counts(docs).withColumn("n_before", col("n_tokens"))
    return counter.apply_edits(counted).select(
        "doc_id",
        col("n_before").alias("n_tokens"),
        size("edits").alias("n_edits"),
        col("n_tokens").alias("n_tokens_masked"),
        "n_reencoded",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on a 90% split."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=10)
    model = TrigramLearner().fit(docs.filter(~held_out), with_scores=True)
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    held_out_scores = model.score(docs.filter(held_out | held_out.isNull()))
    scored = model.training_scores.union(held_out_scores).withColumn(
        "held_out", held_out
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network, holding out 25% of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    classifier = LanguageLearner().fit(docs.filter("NOT held_out"))
    return classifier.with_language(docs).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    encoded = PieceTokenizer(spark, model_path).with_piece_ids(
        read_documents(spark, data_dir)
    )
    return encoded.select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        "round_trip",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. A null id yields null, so that row is scored but not trained on."""
    return crc32(col("doc_id").cast("string")) % of == fold


def _build_span_report(
    docs: DataFrame, spans_col: str, rule_kinds: Sequence[str]
) -> DataFrame:
    """Return counts and a digest of each document's rule-based spans, plus a serialized list of all its spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ],
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col(spans_col)).alias("spans"),
    )
