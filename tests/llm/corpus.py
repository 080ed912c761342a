"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedworth.sources.local import create_local_df

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "count",
    "size",
    "label",
    "row",
    "row_key",
    "digest",
    "stays",
    "key",
    "n_tokens",
    "a.b",
)
SYLLABLES = ("ba", "de", "ki", "lo", "mu", "na", "pe", "ri", "so", "tu")


def make_words(
    seed: int, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate random words from the given syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(seed: int, count: int = 60, **kwargs) -> str:
    return " ".join(make_words(seed, count, **kwargs))


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "12 34 !?",
    "two  WORDS\n",
    "É é İ ß \xa0 ▁ \x00 新村 \U0001f3e0 <|endoftext|> <s>",
    "x" * 20_000,
    make_text(99, 60_000),
)
# Every edge-case text, plus a duplicate row, a duplicate id, and rows with null ids.
EDGE_CASE_ROWS = (
    *enumerate(EDGE_CASE_TEXTS),
    (20, make_text(1)),
    (20, make_text(1)),
    (20, make_text(2)),
    (None, make_text(2)),
    (None, None),
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with a null ``lang`` and extra columns that collide with the operators'."""
    extra_cols = {
        "lang": lit(None).cast("string"),
        **dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")),
    }
    return create_local_df(spark, rows, "doc_id bigint, text string").withColumns(
        extra_cols
    )


def to_string_array(texts: Iterable[str | None]) -> pa.Array:
    return pa.array(texts, pa.string())


def split_words(text: str | None) -> list[bytes]:
    """Lowercase and split the text as bytes, so only ASCII letters and ASCII whitespace are affected."""
    return (text or "").encode().lower().split()


def shingle_set(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}
