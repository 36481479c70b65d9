"""Small synthetic corpora for tests."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMN_NAMES = """
    row count word value key mask root block bucket bundle pool place copy start score kept keep_id
    group_size text_sha256 fingerprint checksum identity log_weight spans tokens node vector a.b
""".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 400) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "su", "ta", "vé", "no"]
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in f"{word_id:o}")
        for word_id in word_ids
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank, long or duplicate text and null, duplicate, negative or huge IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "one  TWO"),
        (6, generate_text(6, 60)),
        (6, generate_text(6, 60)),
        (7, generate_text(7, 60_000)),
        (8, "Ünïcode stays 日本語 😀 whole\x0b\x0c\r\x00\x1c  end"),
        (9, "x" * 20_000),
        (-4, generate_text(8, 30)),
        (2**62, generate_text(8, 30)),
        (None, generate_text(9, 40)),
        (None, generate_text(10, 40)),
        (None, None),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "") if lower else text
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
