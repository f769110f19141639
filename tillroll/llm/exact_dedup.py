"""Exact deduplication using salted aggregation to handle skew.

Texts are duplicates if they are identical after ASCII lowercasing. Duplicates are aggregated in three stages:

1. map-side, within each batch of a task, before any shuffle;
2. by digest and salt, so that a heavily duplicated text is spread over many tasks;
3. across salts, by merging the partial aggregates.

Every stage compares full texts; the digest only co-locates candidates. A text whose digest occurs once
cannot match any other, so its content is dropped before the shuffle and only its id is sent.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    dense_rank,
    explode,
    least,
    lit,
    rank,
    row_number,
    size,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from tillroll.llm.rows import filter_by_decisions, row_hash, write_and_reload
from tillroll.llm.runs import run_offsets
from tillroll.llm.texts import prepare_arrow_batches, text_or_empty
from tillroll.operators.skew import join_dimension
from tillroll.session import materialize

_LOCAL_GROUPS_SCHEMA = "digest long, text_sha256 string, content binary, members array<struct<doc_id: long, row_hash: long>>"
_SALTED_GROUP_KEY = ["digest", "salt", "variant"]


def find_copies(
    docs: DataFrame, rows_per_salt: int = 64, digest_bytes: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_hash`` for each document.

    Each duplicate group keeps the row with the largest ``doc_id``; null ids sort first. Null and empty texts
    form one group. Rows with the same id and text are all counted and get the same keep decision.

    A digest with ``n`` rows after the first stage gets ``n / rows_per_salt`` salts, capped at ``sqrt(n)`` to
    balance the other two stages. Neither ``rows_per_salt`` nor ``digest_bytes`` affects the result.
    """
    rows = prepare_arrow_batches(docs).select(
        struct(col("doc_id").cast("long").alias("doc_id"), row_hash()), text_or_empty()
    )
    local_groups = rows.mapInArrow(
        partial(_combine_locally, digest_bytes), _LOCAL_GROUPS_SCHEMA
    )

    digests = write_and_reload(local_groups.select("digest"))
    n_salts = ceil(least(col("count") / rows_per_salt, sqrt("count"))).alias("n_salts")
    salt_counts = write_and_reload(
        digests.groupBy("digest").count().filter("count > 1").select("digest", n_salts)
    )
    salted = join_dimension(
        local_groups, salt_counts, "digest", "left", probe=digests
    ).select(
        "digest",
        # Salt by partition id so that a retried task assigns the same salts even if it batches rows differently.
        (spark_partition_id() % coalesce("n_salts", lit(1))).alias("salt"),
        when(col("n_salts").isNotNull(), col("content")).alias("content"),
        "text_sha256",
        "members",
    )
    partials = materialize(_aggregate_salted_groups(salted))
    groups = partials.select(*_SALTED_GROUP_KEY, "text_sha256", "members").join(
        _merge_partial_aggregates(partials), _SALTED_GROUP_KEY
    )
    return groups.withColumn("member", explode("members")).select(
        "member.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("member") == col("winner")).alias("kept"),
        "text_sha256",
        "member.row_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one unmodified row per distinct text, as selected by ``find_copies``."""
    return filter_by_decisions(docs, find_copies(docs))


def _combine_locally(
    digest_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, texts = batch.columns
        encoded = pc.ascii_lower(texts).cast(pa.binary()).dictionary_encode()
        group_ids = encoded.indices.to_numpy()
        hashes = [
            hashlib.sha256(content.as_buffer()).digest()
            for content in encoded.dictionary
        ]
        digests = [
            int.from_bytes(value[:digest_bytes], signed=True) for value in hashes
        ]
        yield pa.record_batch(
            {
                "digest": pa.array(digests, pa.int64()),
                "text_sha256": pa.array([value.hex() for value in hashes], pa.string()),
                "content": encoded.dictionary,
                "members": pa.ListArray.from_arrays(
                    run_offsets(np.bincount(group_ids)),
                    members.take(group_ids.argsort()),
                ),
            }
        )


def _aggregate_salted_groups(salted: DataFrame) -> DataFrame:
    """Rank the distinct texts per digest and salt and add partial aggregates. One row per group retains the text."""
    content_window = Window.partitionBy("digest", "salt").orderBy("content")
    group_window = content_window.rangeBetween(Window.currentRow, Window.currentRow)
    partials = salted.withColumns(
        {
            "variant": dense_rank().over(content_window),
            "leads": row_number().over(content_window) == rank().over(content_window),
            "salt_winner": F.max(array_max("members")).over(group_window),
            "salt_size": F.sum(size("members")).over(group_window),
        }
    )
    return partials.withColumn("content", when(col("leads"), col("content")))


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    group_window = Window.partitionBy("digest", "content")
    return partials.filter("leads").select(
        *_SALTED_GROUP_KEY,
        F.max("salt_winner").over(group_window).alias("winner"),
        F.sum("salt_size").over(group_window).alias("group_size"),
    )
