"""Synthetic documents for the corpus operator tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from batchbook.sources.scratch import materialize

FUNCTION_WORDS = "the of and to a in is that it for".split()
SYLLABLES = "ka lo mi ne ru sa ti vo be da fu ge".split()

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "row",
    "key",
    "code",
    "blob",
    "draw",
    "names",
    "matches",
    "_salt",
    "a.b",
)


def words(seed: int, count: int) -> list[str]:
    """Generate random pseudo-words. Different seeds share almost no n-grams."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(seed: int, count: int) -> str:
    """Generate sentences that mix pseudo-words with English function words."""
    rng = random.Random(seed)
    tokens = [
        rng.choice([word, word, rng.choice(FUNCTION_WORDS)])
        for word in words(seed, count)
    ]
    return " ".join(
        " ".join(tokens[i : i + 11]).capitalize() + "." for i in range(0, count, 11)
    )


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a materialized DataFrame from the given rows."""
    return materialize(spark.createDataFrame(list(rows), schema).coalesce(2))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CLASHING_COLUMNS])


def preserves_clashing_columns(records: list[dict]) -> bool:
    return all(row[name] == name for row in records for name in CLASHING_COLUMNS)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
