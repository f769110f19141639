"""Shuffle-free SentencePiece encoding and decoding of DataFrames. See ``transducer`` for the algorithm."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillroll.llm.piece_model import PieceModel
from tillroll.llm.runs import run_offsets
from tillroll.llm.texts import (
    prepare_arrow_batches,
    cache_per_worker,
    read_tokenizer_file,
    text_or_empty,
)
from tillroll.llm.transducer import Decoder, Encoder


class PieceTokenizer:
    """Tokenizer that produces the same ids as the SentencePiece library for a given ``.model`` file."""

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        content = read_tokenizer_file(spark, model_path, "piece_bpe_32k.model")
        # Fail fast on an unsupported model, before any task starts.
        PieceModel.parse(content)
        self._machines = cache_per_worker(spark, _build_codecs, content)

    def with_piece_ids(self, docs: DataFrame) -> DataFrame:
        """Add ``piece_ids`` and a ``round_trip`` flag indicating whether they decode back to ``text``.

        The round trip is lossless unless the model normalizes characters, drops spaces or lacks byte fallback, or
        the text contains the whitespace marker U+2581, which decodes to a space. Null or empty text yields no ids.
        Control piece names are encoded as ordinary text.
        """
        get_codecs = self._machines

        @arrow_udf("piece_ids array<int>, round_trip boolean")
        def encode(texts: pa.Array) -> pa.Array:
            encoder, decoder = get_codecs()
            encoded = list(map(encoder.encode, texts.to_pylist()))
            offsets = run_offsets(np.array([len(ids) // 4 for ids in encoded]))
            id_lists = pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(encoded), np.int32)
            )
            round_trip = pc.equal(decoder.decode(id_lists), texts)
            return pa.StructArray.from_arrays(
                [id_lists, round_trip], ["piece_ids", "round_trip"]
            )

        result = encode(text_or_empty())
        return prepare_arrow_batches(docs).withColumns(
            {name: result[name] for name in ("piece_ids", "round_trip")}
        )

    def with_text(self, encoded: DataFrame) -> DataFrame:
        """Decode ``piece_ids`` into a ``text`` column, which is null where ``piece_ids`` is null.

        Control ids produce no output, a null or unknown id decodes to U+2047, and invalid UTF-8 becomes U+FFFD.
        """
        get_codecs = self._machines

        @arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return get_codecs()[1].decode(id_lists)

        return prepare_arrow_batches(encoded).withColumn("text", decode("piece_ids"))


def _build_codecs(content: bytes) -> tuple[Encoder, Decoder]:
    model = PieceModel.parse(content)
    return Encoder(model), Decoder(model)
