"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from txnflow.sources.literal import create_literal_df

SYLLABLES = (
    "ba co di fe gu ha ji ko lu me ni po ra se ti vu an er in on st th ing".split()
)


def table(spark, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return create_literal_df(
        spark, struct_type, [dict(zip(struct_type.names, row)) for row in rows]
    )


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts, with sequential `doc_id` values starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def records(df: DataFrame, *order_by: str) -> list[dict]:
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in order_by or ["doc_id"]])
        .to_pylist()
    )


def random_words(seed: int, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(seed: int, count: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(random_words(seed, count, syllables))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
