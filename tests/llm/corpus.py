"""Helpers for small test corpora. All texts, languages and insults in these tests are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ta ka ma na la pa sa ra ti ki mi ni".split(),
    "bb": "ost urg ölz ung ach orp uch ütz erb ock".split(),
    "cc": "ви до ре жу лы ще фя бо зе цу".split(),
}

# Column names that the operators themselves use, for testing name collisions.
COLLIDING_COLUMNS = (
    "row key_id key_text digest size score kept removed spans count label draw rank node "
    "copies n_words rejected grade offset length first content others"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def prose(seed: object, words: int = 60, lang: str = "aa") -> str:
    """Generate one line of synthetic words, deterministic for a given seed."""
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_words(text: str, n_edits: int, seed: object) -> str:
    """Replace ``n_edits`` randomly chosen words with random tokens."""
    rng = random.Random(f"{seed}")
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "12 + 34 = 46"),
    (904, "It's  É́   ΟΔΟΣ 中文 😀.\x00 <|endoftext|> <|ENDOFTEXT|>\r\n\n a, b."),
    (905, prose("long", 120_000)),
    (906, "k" * 20_000),
    (907, prose("twice")),
    (907, prose("twice")),
    (908, prose("one of two")),
    (908, prose("two of two")),
    (None, prose("no id")),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = (
        dict(zip(("doc_id", "text", "lang", "source"), row, strict=False))
        for row in rows
    )
    return table(spark, records, DOCUMENTS_SCHEMA)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those that the operators add."""
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, lit("mine")))
