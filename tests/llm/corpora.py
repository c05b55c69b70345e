"""Helpers for building small synthetic test corpora."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def texts(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).coalesce(2)


def with_conflicting_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add sentinel columns whose names collide with those used by the operator under test."""
    return df.withColumns({name: F.lit("mine") for name in col_names})


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate a deterministic word sequence that is distinct for each seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(num_words)]


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_TO_LOWER)
    )


def ngrams(words: list, n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


_SYLLABLES = {
    "aa": "ka lo mi na pu ta ki ro".split(),
    "bb": "sch tz ung ei ber üf keit ach".split(),
    "cc": "eau oi ré que ou ment è ille".split(),
}


def generate_text(lang: str, seed: int, num_words: int = 80) -> str:
    """Generate text in one of three synthetic languages."""
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)
