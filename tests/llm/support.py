"""Small synthetic corpora, and pure-Python helpers for splitting words and reading tables."""

import random
import re
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq

TEXTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "no break and\x1cno\x85split here at all",
    "Ünï çödé 😀 漢字 \x00 İ ẞ",
    "x" * 70_000,
    "again " * 9_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random text from a synthetic vocabulary of `vocab_size` words."""
    return " ".join(_make_word(rng.randrange(vocab_size)) for _ in range(n_words))


def read_table_rows(source_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(source_dir / f"{table_name}.parquet").to_pylist()


def _make_word(word_id: int) -> str:
    syllables = ["ka", "lo", "min", "ne", "pra", "ri", "su", "te", "vo", "zan"]
    return "".join(syllables[int(digit)] for digit in str(word_id))
