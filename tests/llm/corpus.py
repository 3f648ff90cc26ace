"""Synthetic text and DataFrame helpers for the corpus operator tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.sources.tables import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"
# Column names the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "doc_key row runs spans lines words hash count node first digest bytes size order lane offset "
    "label score statistics sections findings stratum level kept n_words token _group _salt"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential IDs starting at 0."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return create_local_dataframe(spark, rows, SCHEMA).coalesce(2)


LONG_TEXT = "\n".join(generate_text(1000 + line, 100) for line in range(400))
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n ", "en", None),
    (4, "one", None, "web"),
    (5, LONG_TEXT, "en", "books"),
    (6, generate_text(6, 60), "en", "web"),
    (6, generate_text(6, 60), "en", "web"),
    (7, generate_text(7, 40), "en", "web"),
    (7, generate_text(8, 40), "de", "web"),
    (8, generate_text(6, 60), "en", "books"),
    (None, generate_text(6, 60), "en", "web"),
    (None, generate_text(9, 30), "en", None),
    (None, None, None, None),
    (9, "Ünï çödé 日本語の文 🙂🙂\x00 İß x\r\n" + generate_text(10, 25), "ja", "wéb"),
]


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build a corpus with nulls, empty and long texts, duplicate rows and IDs, and conflicting column names."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return (
        create_local_dataframe(spark, EDGE_CASE_ROWS, SCHEMA)
        .withColumns(extra_columns)
        .coalesce(2)
    )


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def retained_row_counts(result_df: DataFrame, source_df: DataFrame) -> Counter:
    """Assert the schema and extra columns are unchanged, then count the retained (doc_id, text) pairs."""
    assert result_df.dtypes == source_df.dtypes
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return Counter((row.doc_id, row.text) for row in rows)
