"""Encode documents to byte-level BPE token ids and decode them, without a shuffle.

Each input row produces exactly one output row, regardless of its `doc_id` or any duplicates, so
empty input produces empty output. A null text or id array is treated as empty. Other columns are
ignored.
"""

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarry.llm.bpe_transducer import Decoder, Encoder, Vocabulary
from tarry.llm.frames import map_text_chunks, broadcast_by_value

_CHUNK_SIZE = 1 << 16


def default_tokenizer_path() -> str:
    """Return the path to the 50k byte-level tokenizer under `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a tokenizer, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _iter_chunks(sequence: Sequence) -> Iterator[Sequence]:
    return (
        sequence[start : start + _CHUNK_SIZE]
        for start in range(0, len(sequence), _CHUNK_SIZE)
    )


def _encode_batch(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    buffers = [bytearray() for _ in range(len(texts))]
    for text_index, ids in encoder.encode_many(
        _iter_chunks(text or "") for text in texts.to_pylist()
    ):
        buffers[text_index] += ids
    offsets = np.cumsum([0, *(len(ids) // 4 for ids in buffers)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(buffers), np.int32))


def _decode_batch(decoder: Decoder, token_ids: pa.ListArray) -> pa.Array:
    rows = (
        ids.values.drop_null().to_numpy() if ids.is_valid else () for ids in token_ids
    )
    return pa.array(
        ["".join(decoder.decode(_iter_chunks(ids))) for ids in rows], pa.string()
    )


def _map_texts(
    docs: DataFrame, schema: str, batch_fn: Callable[[pa.Array], dict]
) -> DataFrame:
    """Apply `batch_fn` to each batch of texts; return `doc_id` and the columns in `schema`."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"doc_id": batch["doc_id"]} | batch_fn(batch["text"]))

    docs = docs.select("doc_id", "text")
    return map_text_chunks(
        docs, "text", process_batch, f"doc_id {docs.dtypes[0][1]}, {schema}"
    )


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each `text` without truncation and return `doc_id` and `token_ids`.

    No special tokens are inserted, but any that appear literally in the text get their own ids.
    """
    encoder = broadcast_by_value(
        docs.sparkSession, Encoder(Vocabulary.from_file(tokenizer_path))
    )
    return _map_texts(
        docs,
        "token_ids array<int>",
        lambda texts: {"token_ids": _encode_batch(encoder.value, texts)},
    )


def decode(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `token_ids`, including special tokens, and return `doc_id` and `text`.

    Null and unknown ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = broadcast_by_value(
        encoded_docs.sparkSession, Decoder(Vocabulary.from_file(tokenizer_path))
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                1, "text", _decode_batch(decoder.value, batch["token_ids"])
            )

    encoded_docs = encoded_docs.select("doc_id", "token_ids")
    return encoded_docs.mapInArrow(
        decode_partition, f"doc_id {encoded_docs.dtypes[0][1]}, text string"
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and then decode in one pass; return `doc_id`, `token_ids` and `decoded`."""
    vocabulary = Vocabulary.from_file(tokenizer_path)
    transducers = broadcast_by_value(
        docs.sparkSession, (Encoder(vocabulary), Decoder(vocabulary))
    )

    def encode_and_decode(texts: pa.Array) -> dict:
        encoder, decoder = transducers.value
        token_ids = _encode_batch(encoder, texts)
        return {"token_ids": token_ids, "decoded": _decode_batch(decoder, token_ids)}

    return _map_texts(docs, "token_ids array<int>, decoded string", encode_and_decode)
