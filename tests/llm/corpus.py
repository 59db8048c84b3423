"""Small test corpora. All words, toxic terms and corrupted texts in them are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanreach.sources.scratch import literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators also create, used to test for name collisions.
CLASHING_COLUMNS = [
    "score",
    "label",
    "words",
    "n_tokens",
    "kept",
    "block",
    "text_key",
    "count",
    "row",
    "origin",
]


def vocabulary(syllables: str = "ba ce di fo gu ha je ki lo mu na pe") -> list[str]:
    return [
        "".join(parts)
        for size in (2, 3)
        for parts in product(syllables.split(), repeat=size)
    ]


WORDS = vocabulary()


def generate_prose(seed: int, n_words: int = 120, words: Sequence[str] = WORDS) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    sampled_words = random.Random(seed).choices(words, k=n_words)
    sentences = [
        " ".join(sampled_words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def generate_low_quality_text(seed: int) -> str:
    """Generate prose corrupted in one of four ways, selected by the seed."""
    words = generate_prose(seed).split()
    corrupted_variants = [
        [word + "###" for word in words],
        [word.upper() + "!!" for word in words],
        [word + " |" for word in words],
        [word for word in words[:4] for _ in range(30)],
    ]
    return " ".join(corrupted_variants[seed % 4])


LONG_TEXT = generate_prose(-1, 120_000)

EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "aa", "web"),
    (9003, " \t\r\n ", "aa", None),
    (9004, "1234 ... 5678", None, "web"),
    (9005, "Ünïcödé \U0001f9a9 \x00 ▁ İ", "aa", "books"),
    (9006, LONG_TEXT, "aa", "books"),
    (9007, generate_prose(9007), "aa", "web"),
    (9007, generate_prose(9007), "aa", "web"),
    (None, generate_prose(9008), "aa", "web"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame, padding short rows with nulls and adding the columns in CLASHING_COLUMNS."""
    df = literal_table(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(n_partitions)
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})
