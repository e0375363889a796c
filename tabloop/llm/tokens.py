"""Tokenize documents and split the token IDs into pieces for sequence packing."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabloop.functions.columns import quoted
from tabloop.llm.batches import map_texts
from tabloop.llm.word_encoder import WordEncoder, encode_text, pack_ids

ID_BYTES = 4
# Use large slices because the word cache is queried once per slice.
SLICE_BYTES = 10 * 1024 * 1024

EncodeFn = Callable[[pa.Array], Iterator[bytes]]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def _build_encoder(tokenizer_json: str, by_word: bool) -> EncodeFn:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word:
        return WordEncoder(tokenizer).encode
    return lambda texts: (encode_text(tokenizer, text.as_py()) for text in texts)


def make_task_encoder(
    spark: SparkSession, tokenizer_file: str, by_word: bool
) -> EncodeFn:
    """Return a function that encodes texts as little-endian uint32 token IDs. Executors do not need the file."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Fail fast on the driver if the tokenizer is unsupported, rather than in the first task.
    _build_encoder(tokenizer_json, by_word)
    # Workers retain broadcast values between tasks, so the encoder and its cache are reused.
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(texts: pa.Array) -> Iterator[bytes]:
        state = broadcast_state.value
        if "encode" not in state:
            state["encode"] = _build_encoder(state["definition"], by_word)
        return state["encode"](texts)

    return encode


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    by_word: bool = False,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document is encoded as its token IDs followed by ``end_id``. Only documents longer than ``max_tokens``
    are split, into full pieces and a remainder. ``by_word`` is for tokenizers that split on and discard
    whitespace: each worker then encodes each distinct word only once, which is several times faster.

    Null or empty text yields only ``end_id``. Every row is treated as a document, even with a null or duplicate ID.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if max_tokens < 1:
        raise ValueError("a piece holds at least one token")
    encode = make_task_encoder(docs.sparkSession, tokenizer_file, by_word)
    end_token = pack_ids([end_id])
    piece_bytes = ID_BYTES * max_tokens

    def encode_and_split(texts: pa.Array) -> list[list[bytes]]:
        encoded = (ids + end_token for ids in encode(texts))
        return [
            [
                ids[offset : offset + piece_bytes]
                for offset in range(0, len(ids), piece_bytes)
            ]
            for ids in encoded
        ]

    pieces = F.posexplode(
        map_texts(encode_and_split, pa.list_(pa.binary()), text_col, SLICE_BYTES)
    ).alias("piece", "ids")
    return docs.select(F.col(quoted(id_col)).alias("doc_id"), pieces).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_tokens}L as start",
        f"length(ids) div {ID_BYTES} as length",
        "ids",
    )
