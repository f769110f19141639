"""Word-level joins and aggregations over rows of compressed arrays rather than one row per word.

One row per word would shuffle ten times the size of the text. Instead, a *block* row holds the words of a few
megabytes of documents. It sends one *message* of distinct keys to each key *bucket*, and may receive a response.
Each key is therefore shuffled once per block, regardless of skew. Blocks must be checkpointed before they send
requests, since responses refer to them by position.

The bucket count grows with the corpus, which would leave fewer and fewer keys per message. Beyond a few thousand
buckets, a block therefore sends one message per bucket range to an intermediate node (a *stop*) in that range, which
merges the messages of many blocks and repartitions them for the next hop. There are as many intermediate nodes as
buckets, each with the same load as a bucket. Responses follow the request route in reverse.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import count, pairwise, starmap, tee
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, monotonically_increasing_id

from tillroll.llm.rows import row_hash, scratch
from tillroll.llm.runs import run_offsets, run_lengths, run_starts, run_sums
from tillroll.llm.texts import prepare_arrow_batches, text_or_empty
from tillroll.session import shuffle_partitions

HASH_BITS = 62
BLOCKS = "block long, documents binary, n_words long, payload binary"
PARCELS = "block long, bucket long, payload binary"
_LEAST_WORDS = 20_000
# Maximum number of messages per sender per hop. At this fan-out, one intermediate hop handles about 100 TB of text.
_FAN_OUT = 4096
_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

Columns = Sequence[np.ndarray]
# The destination bucket of each key, and columns that describe the keys.
RoutedKeys = tuple[np.ndarray, Columns]


class Block(NamedTuple):
    number: int
    documents: pa.RecordBatch
    columns: Columns

    def as_row(self, n_words: int) -> pa.RecordBatch:
        documents = pickle.dumps(self.documents)
        payload = _compress_columns(self.columns)
        return pa.record_batch(
            {
                "block": [self.number],
                "documents": [documents],
                "n_words": [n_words],
                "payload": [payload],
            }
        )


class Message(NamedTuple):
    sender: int
    columns: Columns


def build_word_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into blocks holding ``doc_id``, ``row_hash`` and the columns from ``split_words``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = batch.drop_columns("text").take(np.arange(len(batch)))
            word_columns = split_words(batch["text"])
            yield Block(0, documents, word_columns).as_row(n_words=len(word_columns[1]))

    prepared_docs = prepare_arrow_batches(docs).select(
        col("doc_id").cast("long"), row_hash(), text_or_empty().alias("text")
    )
    return prepared_docs.mapInArrow(encode_batches, BLOCKS).withColumn(
        "block", monotonically_increasing_id()
    )


def split_words(texts: pa.Array) -> Columns:
    """Lowercase ASCII letters and split on ASCII whitespace (space, and tab through carriage return).

    Returns the word count of each text, a dictionary code for each word, and the sorted hashes that the codes index.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    codes, hashes = pd.factorize(
        (_hash_words(words)[is_word] >> (64 - HASH_BITS)).view(np.int64)
    )
    sorted_hashes, ranks = np.unique(hashes, return_inverse=True)
    return (
        run_sums(is_word.astype(np.int64), pc.list_value_length(word_lists).to_numpy()),
        ranks.take(codes),
        sorted_hashes,
    )


def _hash_words(words: pa.LargeBinaryArray) -> np.ndarray:
    """Hash words of up to 16 bytes with vectorized operations, as two integers each, and longer words individually."""
    offsets = np.frombuffer(
        words.buffers()[1], np.int64, len(words) + 1, 8 * words.offset
    )
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    content = bytes(words.buffers()[2] or b"") + bytes(16)
    uint64_windows = np.ndarray(len(content) - 7, "<u8", content, strides=[1])
    hashes = mix64(np.arange(17)).take(lengths, mode="clip")
    for byte_offset in (0, 8):
        masks = _BYTE_MASKS.take(lengths - byte_offset, mode="clip")
        hashes = mix64(hashes ^ (uint64_windows[starts + byte_offset] & masks))
    long_word_indices = np.flatnonzero(lengths > 16)
    bounds = zip(
        offsets[long_word_indices].tolist(),
        offsets[long_word_indices + 1].tolist(),
        strict=True,
    )
    hashes[long_word_indices] = [
        xxhash.xxh3_64_intdigest(content[start:end]) for start, end in bounds
    ]
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def bucket_count(blocks: DataFrame, bucket_words: int) -> int:
    """Choose a bucket count that caps each bucket at about ``bucket_words`` words and keeps shuffle tasks busy."""
    n_words = blocks.select(F.sum("n_words")).first()[0] or 0
    return max(
        math.ceil(n_words / bucket_words),
        min(shuffle_partitions(blocks), n_words // _LEAST_WORDS + 1),
    )


def map_block_columns(
    blocks: DataFrame, map_fn: Callable[[Block], Columns]
) -> DataFrame:
    """Replace each block's columns with ``map_fn(block)``, e.g. to keep only those needed after a shuffle."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _deserialize_block(row)
            yield block._replace(columns=map_fn(block)).as_row(row["n_words"])

    return blocks.mapInArrow(map_batches, BLOCKS)


def send_to_buckets(
    blocks: DataFrame,
    n_buckets: int,
    keys_of: Callable[[Block], RoutedKeys],
    traced: bool = False,
) -> DataFrame:
    """Route keys to their buckets as messages. If ``traced``, each intermediate node appends a sender column."""
    first_stride, *remaining_strides = _hop_strides(n_buckets)

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield _build_hop_messages(
                row["block"], first_stride, *keys_of(_deserialize_block(row))
            )

    return _route_through_hops(
        blocks.mapInArrow(emit_messages, PARCELS), remaining_strides, traced
    )


def reduce_buckets(
    messages: DataFrame,
    reduce_fn: Callable[[int, Iterator[Message]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``reduce_fn`` with each bucket's id and an iterator over its messages, and return the resulting rows."""
    return _reduce_serialized_buckets(
        messages,
        lambda bucket, rows: reduce_fn(bucket, map(_deserialize_message, rows)),
        schema,
    )


def forward_messages(
    messages: DataFrame,
    n_buckets: int,
    n_columns: int,
    route_fn: Callable[[int, Columns], RoutedKeys],
) -> DataFrame:
    """Forward messages to new buckets. ``route_fn`` receives each source bucket's id and its concatenated rows."""
    first_stride, *remaining_strides = _hop_strides(n_buckets)

    def emit_messages(
        bucket: int, arrived: Iterator[Message]
    ) -> Iterator[pa.RecordBatch]:
        yield _build_hop_messages(
            bucket, first_stride, *route_fn(bucket, concat_messages(arrived, n_columns))
        )

    return _route_through_hops(
        reduce_buckets(messages, emit_messages, PARCELS),
        remaining_strides,
        traced=False,
    )


def ask(
    blocks: DataFrame,
    n_buckets: int,
    keys_of: Callable[[Block], RoutedKeys],
    reply: Callable[[int, Iterator[Message]], Iterable[Columns]],
) -> DataFrame:
    """Query buckets and route responses back to the blocks. ``reply`` answers requests in order, one row per key."""
    n_stops = len(_hop_strides(n_buckets)) - 1
    requests = send_to_buckets(blocks, n_buckets, keys_of, traced=True)
    return _route_responses_back(
        reduce_buckets(requests, partial(_build_responses, reply, n_stops), PARCELS),
        n_stops,
    )


@contextmanager
def tell_and_ask(
    blocks: DataFrame,
    n_buckets: int,
    keys_of: Callable[[Block], RoutedKeys],
    others: DataFrame,
    learn: Callable[[int, Iterator[Message], Iterator[Message]], RoutedKeys],
    reply: Callable[[int, Iterator[Message]], Iterable[Columns]] | None,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Combine ``forward_messages`` and ``ask`` in one shuffle, yielding the forwarded messages and the responses.

    ``learn`` receives a bucket's requests from the blocks and its messages from ``others``. Then ``reply``, if given,
    answers the requests, which are buffered in compressed form. The results are valid only inside the context.
    """
    first_stride, *remaining_strides = _hop_strides(n_buckets)

    def emit_messages(bucket: int, rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        requests, other_messages = [], []
        for row in rows:
            (other_messages if row["block"] is None else requests).append(row)
        keys = learn(
            bucket,
            _drop_trace_columns(
                map(_deserialize_message, requests), len(remaining_strides)
            ),
            map(_deserialize_message, other_messages),
        )
        outgoing = _build_hop_messages(bucket, first_stride, *keys)
        yield outgoing.set_column(0, "block", pa.nulls(len(outgoing), pa.int64()))
        if reply:
            yield from _build_responses(
                reply,
                len(remaining_strides),
                bucket,
                map(_deserialize_message, requests),
            )

    # Only requests and responses have a non-null block id.
    messages = send_to_buckets(blocks, n_buckets, keys_of, traced=True).unionByName(
        others.drop("block"), allowMissingColumns=True
    )
    with scratch(
        _reduce_serialized_buckets(messages, emit_messages, PARCELS)
    ) as emitted:
        forwarded = emitted.where(isnull("block"))
        responses = emitted.where(isnotnull("block"))
        yield _route_through_hops(
            forwarded, remaining_strides, traced=False
        ), _route_responses_back(responses, len(remaining_strides))


def join_responses(
    blocks: DataFrame,
    responses: DataFrame,
    merge_fn: Callable[[Block, list[Message]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``merge_fn`` with each block and its responses in bucket order, and return the resulting rows."""

    def merge_group(group: pa.Table) -> pa.Table:
        *response_rows, block_row = group.sort_by("bucket").to_pylist()
        messages = [
            Message(row["block"], _decompress_columns(row["payload"]))
            for row in response_rows
        ]
        return pa.Table.from_batches(
            [merge_fn(_deserialize_block(block_row), messages)]
        )

    return (
        blocks.unionByName(responses, allowMissingColumns=True)
        .groupBy("block")
        .applyInArrow(merge_group, schema)
    )


def concat_messages(messages: Iterable[Message], n_columns: int) -> Columns:
    """Concatenate the rows of all messages, in order."""
    column_chunks = zip(
        [np.zeros(0, np.int64)] * n_columns,
        *[message.columns for message in messages],
        strict=True,
    )
    return [np.concatenate(chunks) for chunks in column_chunks]


def response_indices(buckets: np.ndarray) -> np.ndarray:
    """Return each key's row index in the concatenated responses, given the bucket it was sent to."""
    indices = np.empty(len(buckets), np.intp)
    indices[_argsort_by_bucket(buckets)] = np.arange(len(buckets))
    return indices


def _reduce_serialized_buckets(
    messages: DataFrame,
    reduce_fn: Callable[[int, Iterator[dict]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def reduce_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from reduce_fn(
            key[0].as_py(), (row for row in _rows(batches) if row["payload"])
        )

    keyed_messages = messages.withColumn("bucket", col("bucket").cast("int"))
    return (
        keyed_messages.repartitionById(shuffle_partitions(messages), "bucket")
        .groupBy("bucket")
        .applyInArrow(reduce_group, schema)
    )


def _build_responses(
    reply: Callable, n_stops: int, bucket: int, arrived: Iterator[Message]
) -> Iterator[pa.RecordBatch]:
    requests, traced_requests = tee(arrived)
    for response, (sender, columns) in zip(
        reply(bucket, _drop_trace_columns(requests, n_stops)),
        traced_requests,
        strict=True,
    ):
        yield _serialize_messages(
            [(sender, bucket, [*response, *columns[len(columns) - n_stops :]])]
        )


def _drop_trace_columns(messages: Iterator[Message], n_stops: int) -> Iterator[Message]:
    return (
        Message(sender, columns[: len(columns) - n_stops])
        for sender, columns in messages
    )


def _route_responses_back(responses: DataFrame, n_stops: int) -> DataFrame:
    def route_to_previous_hop(group: pa.Table) -> pa.Table:
        payloads = group.sort_by("bucket")["payload"].to_pylist()
        *columns, senders = map(
            np.concatenate, zip(*map(_decompress_columns, payloads), strict=True)
        )
        node_ids, receivers, outgoing_payloads = _partition_into_messages(
            group["block"][0].as_py(), senders, columns
        ).columns
        return pa.table(
            {"block": receivers, "bucket": node_ids, "payload": outgoing_payloads}
        )

    for _ in range(n_stops):
        responses = responses.groupBy("block").applyInArrow(
            route_to_previous_hop, PARCELS
        )
    return responses


def _hop_strides(n_buckets: int) -> list[int]:
    """Return the number of buckets that share a message at each hop. The last stride is always 1."""
    n_hops = next(hops for hops in count(1) if _FAN_OUT**hops >= n_buckets)
    fan_out = math.ceil(n_buckets ** (1 / n_hops))
    return [fan_out**remaining for remaining in reversed(range(n_hops))]


def _route_through_hops(
    messages: DataFrame, strides: Sequence[int], traced: bool
) -> DataFrame:
    for stride in strides:
        messages = reduce_buckets(
            messages, partial(_repartition_at_hop, stride, traced), PARCELS
        )
    return messages


def _repartition_at_hop(
    stride: int, traced: bool, stop: int, arrived: Iterator[Message]
) -> Iterator[pa.RecordBatch]:
    senders, chunks = zip(*arrived, strict=True)
    *columns, buckets = map(np.concatenate, zip(*chunks, strict=True))
    if traced:
        columns.append(np.repeat(senders, [len(chunk[0]) for chunk in chunks]))
    yield _build_hop_messages(stop, stride, buckets, columns)


def _build_hop_messages(
    sender: int, stride: int, buckets: np.ndarray, columns: Columns
) -> pa.RecordBatch:
    """Build the messages for one hop. Intermediate hops append each key's destination bucket as the last column."""
    if stride == 1:
        return _partition_into_messages(sender, buckets, columns)
    salt = int(mix64(np.array([sender]))[0]) % stride
    return _partition_into_messages(
        sender, buckets - buckets % stride + salt, [*columns, buckets]
    )


def _partition_into_messages(
    sender: int, buckets: np.ndarray, columns: Columns
) -> pa.RecordBatch:
    order = _argsort_by_bucket(buckets)
    buckets, *columns = (column.take(order) for column in (buckets, *columns))
    partitions = starmap(slice, pairwise(run_offsets(run_lengths(run_starts(buckets)))))
    return _serialize_messages(
        [
            (sender, buckets[part.start], [column[part] for column in columns])
            for part in partitions
        ]
    )


def _argsort_by_bucket(buckets: np.ndarray) -> np.ndarray:
    return np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _deserialize_block(row: dict) -> Block:
    return Block(
        row["block"],
        pickle.loads(row["documents"]),
        _decompress_columns(row["payload"]),
    )


def _deserialize_message(row: dict) -> Message:
    return Message(row["block"], _decompress_columns(row["payload"]))


def _serialize_messages(messages: Sequence[tuple[int, int, Columns]]) -> pa.RecordBatch:
    rows = [
        {"block": block, "bucket": int(bucket), "payload": _compress_columns(columns)}
        for block, bucket, columns in messages
    ]
    schema = pa.schema(
        {"block": pa.int64(), "bucket": pa.int64(), "payload": pa.binary()}
    )
    return pa.RecordBatch.from_pylist(rows, schema)


def _compress_columns(columns: Columns) -> bytes:
    """Compress non-negative integer columns one byte plane at a time, delta-encoding sorted columns."""
    compressor = zstandard.ZstdCompressor(level=1)
    packed = []
    for column in columns:
        is_sorted = bool((column[1:] >= column[:-1]).all())
        values = np.ascontiguousarray(
            np.diff(column, prepend=0) if is_sorted else column, "<i8"
        )
        planes = (
            values.view(np.uint8)
            .reshape(-1, 8)
            .T[: math.ceil(int(values.max(initial=0)).bit_length() / 8)]
        )
        packed.append(
            (
                len(values),
                is_sorted,
                [compressor.compress(plane.copy()) for plane in planes],
            )
        )
    return pickle.dumps(packed)


def _decompress_columns(payload: bytes) -> Columns:
    decompressor = zstandard.ZstdDecompressor()
    columns = []
    for length, is_sorted, planes in pickle.loads(payload):
        values = np.zeros(length, "<i8")
        for byte_index, plane in enumerate(planes):
            values.view(np.uint8)[byte_index::8] = np.frombuffer(
                decompressor.decompress(plane), np.uint8
            )
        columns.append(values.cumsum() if is_sorted else values)
    return columns
