"""Helpers for building small test corpora. All words, texts and addresses are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fare_engine.session import create_small_df

SYLLABLES = ["ba", "ko", "mi", "tu", "ren", "sal", "vo", "di", "na", "pé", "gu", "lo"]
WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "it's  they'll\n\nWE'RE 12,5% ...\x00\x1c end ",
    "no\u00a0break \u2003wide\u3000space \u0085 \u2028line",
    "İß Ünï 日本語のテキスト 🛫🧑‍🚀 e\u0301",
    "before<|endoftext|>after <|endoftext|> <|endoftext|",
    "x" * 3_000,
]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_small_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with doc_id and text columns."""
    return table(spark, rows, "doc_id bigint, text string")


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns plus one whose name needs quoting, each with its own name as a literal value."""
    return df.withColumns({name: lit(name) for name in (*column_names, "odd.`name")})


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Sample words with a bias toward short ones, as in natural language."""
    return [WORDS[int(len(WORDS) ** rng.random()) - 1] for _ in range(num_words)]


def random_prose(rng: random.Random, num_words: int) -> str:
    """Generate random sentences with ``num_words`` words in total."""
    words = random_words(rng, num_words)
    sentences = (
        " ".join(words[start : start + 9]).capitalize()
        for start in range(0, num_words, 9)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.sample(
            WORDS, rng.randint(len(words) < 2, 1)
        )
    return " ".join(words)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
