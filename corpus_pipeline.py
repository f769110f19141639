"""Convert raw documents into packed training sequences in five stages, each written to Parquet.

Every stage takes the Spark session, the previous stage's output, and the input data directory.
All but the last preserve the document schema. Run with ``spark-submit corpus_pipeline.py INPUT OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.jaccard_join import JaccardJoin
from tillroll.llm.language_id import LanguageLearner
from tillroll.llm.packing import pack_documents
from tillroll.llm.queries import read_documents
from tillroll.llm.secret_scan import mask_secrets
from tillroll.session import build_session, job_dir
from tillroll.sources.tables import Table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or score below 0.5 for every labelled language."""
    return LanguageLearner().fit(docs).keep_recognised(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (five-word shingles, Jaccard similarity >= 80%) and keep the smallest id per cluster."""
    return JaccardJoin(n=5, threshold_pct=80).drop_near_copies(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No documents are dropped."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a 2,048-word sequence."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents.parquet``. Each output is saved under its stage name and read back for the next."""
    base_dir = job_dir(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = Table(spark, f"{base_dir}/{name}").replace(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sf_dir", metavar="INPUT", help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "output_dir", metavar="OUTPUT", help="folder for the table of each stage"
    )
    run(build_session(), **vars(parser.parse_args())).show()
