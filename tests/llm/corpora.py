"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "before blob_id block content count digest found ids lone overlap row score secrets shingles size spans tag "
    "tokens toxic"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's what they'RE'll'd've'r 'l 'rex ''s !'s x'y '",
    "nul\x00byte and \x1c\x1f\x7f controls",
    "no\xa0break\xa0   wide　 \x85 blanks  \n\n\n  end  ",
    "İstanbul ΟΔΟΣ Straße ǅ ﬁ Ⅻ ½ ² é Å 한",
    "漢字かな 😀👩‍👩‍👧 𝒜𝒷 ﻿� ١٢٣",
    "before<|endoftext|>after \n <|startoftext|≯ <|ENDOFTEXT|> <|endof",
    "12345 3.14, x1y2;z: end.",
]

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["grumblewort", "snarg", "fizzlepate"]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def prose(generator: random.Random, words: int, vocabulary: int = 2_000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    syllables = ["th", "er", "on", "an", "ré", "In", "ing", "ou", "st", "ble"]
    ranks = (int(vocabulary ** generator.random()) for _ in range(words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )


def generate_fuzz_text(generator: random.Random, num_fragments: int) -> str:
    """Concatenate random substrings of the edge-case texts to cover transitions between character classes."""
    source = " ".join(filter(None, EDGE_CASE_TEXTS))
    starts = generator.choices(range(len(source)), k=num_fragments)
    return "".join(
        source[start : start + generator.choice([1, 1, 2, 3, 15])] for start in starts
    )


def apply_random_edits(generator: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[generator.randrange(len(words))] = prose(generator, 1)
    return " ".join(words)


def insulting(generator: random.Random, words: int) -> str:
    return " ".join(
        f"{prose(generator, 24)} {generator.choice(TOXIC_WORDS)}"
        for _ in range(words // 25)
    )


def generate_labelled_corpus(
    generator: random.Random,
) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and their labels. Every sixth document is toxic."""
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(300)]
    return [
        (doc_id, (insulting if is_toxic else prose)(generator, 100))
        for doc_id, is_toxic in labels
    ], labels


def _to_arrow_table(documents: list[tuple]) -> pa.Table:
    ids, texts = ([row[column] for row in documents] for column in (0, 1))
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def make_documents_df(spark: SparkSession, documents: list[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with three partitions and extra columns to expose name collisions."""
    df = spark.createDataFrame(_to_arrow_table(documents)).repartition(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS.split()})


def write_corpus(
    data_dir: Path, documents: list[tuple], **extra_tables: pa.Table
) -> str:
    for name, table in {
        "documents": _to_arrow_table(documents),
        **extra_tables,
    }.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())
