"""Helpers for small test corpora. All texts, addresses and labels are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playerworth.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul straße",
    "no break space\u0085next\x1cline",
    "zero\x00byte and 😀 emoji 漢字かな",
    "it's 3.14, isn't it?\r\n\r\n  yes  ",
    "same same same same same same same same same same same same",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "count host kept language lookup_key n_words path prefix records score shard start template token total words"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_df(spark, rows, schema: str) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def create_documents_df(spark, texts, extra_rows=()) -> DataFrame:
    """Create documents with IDs from 0, plus any extra (id, text) rows and columns that operators must ignore."""
    return with_conflicting_columns(
        create_df(spark, [*enumerate(texts), *extra_rows], "doc_id long, text string")
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def tokenize_lowercase(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def random_words(
    rng: random.Random,
    count: int,
    syllables=("ka", "lo", "mi", "nu", "pe", "ra", "si", "to"),
):
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
