"""Helpers for building small DataFrames for the corpus tests. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """
    band block bucket category component_id copies count digest found host kept key listed lot match
    perspective piece position rank row score shard shingles signature size slot start template
    token_ids tokens toxic turns values
""".split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct))
    ).coalesce(2)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a `(doc_id, text)` DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def generate_random_words(
    seed: int, num_words: int, alphabet: str = "bcdfghklmnprstvz"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(num_words)
    ]


def prose(seed: int, num_words: int) -> str:
    return " ".join(generate_random_words(seed, num_words))


def uses_python_udf(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InArrow|InPandas", plan))
