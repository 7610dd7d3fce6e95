"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    min_by,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from tarry.llm.words import iter_chunk_slices
from tarry.operators.skew import fits_broadcast

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def map_ngrams(words: Column, width: int, func: Callable[..., Column]) -> Column:
    """Apply `func(position, *ngram)` to each n-gram of `width` words, with 1-based positions.

    Shorter input produces one n-gram padded with nulls, which hash functions skip. Accessing words
    individually is much cheaper than calling `slice` inside a lambda.
    """
    starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
    offsets = range(-1, width - 1)
    return transform(
        starts, lambda i: func(i, *(get(words, i + offset) for offset in offsets))
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate on `doc_id`, keeping the row whose JSON encoding sorts first.

    The duplicate check reads only ids, so full rows are not shuffled if the ids are already unique.
    """
    docs = docs.where(col("doc_id").isNotNull())
    if (
        docs.groupBy("doc_id")
        .agg(count("*").alias("copies"))
        .where("copies > 1")
        .count()
        == 0
    ):
        return docs
    row = struct("*")
    return (
        docs.groupBy("doc_id")
        .agg(min_by(row, to_json(row)).alias("row"))
        .select("row.*")
    )


def filter_by_id(docs: DataFrame, ids: DataFrame, keep: bool) -> DataFrame:
    """Keep the documents whose `doc_id` is in `ids`, or drop them if `keep` is false.

    `ids` is evaluated to check its size, so it should be cheap to read twice. If it is small
    enough to broadcast, no text is shuffled.
    """
    ids = ids.select(col("doc_id").alias("listed"))
    lookup = broadcast(ids) if fits_broadcast(ids) else ids
    return docs.join(
        lookup, docs["doc_id"] == lookup["listed"], "left_semi" if keep else "left_anti"
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. With full documents, the JVM and Python buffers grow to
    hundreds of megabytes off-heap. The setting is read at execution time, so it must remain set.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_text_chunks(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to small chunks of whole rows, sized by `text_col`, without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Python workers are reused, and their allocators retain memory freed by earlier tasks.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch[text_col]):
                yield from func(batch[chunk_slice])

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


class _PickleByValue:
    """Wrapper that cloudpickles a value with its classes and unpickles as the original value."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast `value` using cloudpickle. Each Python worker caches one copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
