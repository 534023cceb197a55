"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two   WORDS \n",
    "It's a.b,c... don't\x1cstop\x00here",
    "Été à Zürich, 日本語　の    文 😀 é ́x ΟΔΟΣ İ\u0085 z",
    "line\nline\r\nline\n\n \nline",
    "a <|endoftext|> b<|endoftext|>.",
    "x" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "size count key row document text_hash fingerprint spans taken copies good length start shard tied cuts"

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "é",
    "ver",
    "on",
    "di",
    "pa",
    "stro",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, words: int) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(
            [""] * 8 + [",", "."]
        )

    return "".join(
        generate_word() + rng.choice(" " * 20 + "\n") for _ in range(words)
    ).strip()


def junk(rng: random.Random, words: int) -> str:
    """Generate text with the same layout as :func:`prose`, corrupted with symbols, all caps or repeated words."""
    corrupt_word = rng.choice(
        [
            lambda word: f"{word}$$$",
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} {word}",
        ]
    )
    return re.sub(r"\S+", lambda match: corrupt_word(match[0]), prose(rng, words))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    document_rows = [
        (doc_id, text, "en", (*source, "web")[0], text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return frame(spark, document_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS.split(), "odd name"], F.lit("extra"))
    )


@cache
def _load_tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


def reference_token_ids(file: str, text: str | None) -> list[int]:
    """Return the token IDs from encoding the whole text in a single call."""
    return _load_tokenizer(file).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
