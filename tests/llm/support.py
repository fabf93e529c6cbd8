"""Small synthetic corpora and pure Python reference implementations for the corpus tests."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, make_df

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Two  words\n",
    "É é \U0001f6b2 no\xa0break line break \x1f\x85 nul\0l",
    "same line\nsame line\n\n\nsame line \nsame line\r\n \n ",
    "la " * 300,
    "tic tac toe " * 70,
    "#*$%&|<> " * 60,
    "x" * 1_200_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score kept shard slot row key hash node count copies rate tokens words shingles size label"
    " bucket owner kind start end hex position _slice component_id item grade features block"
).split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class TextGenerator:
    """Generates synthetic text from a vocabulary with Zipf-like word frequencies."""

    def __init__(self, seed: int, alphabet: str = "abcdefghiklmnoprstu"):
        self.chance = random.Random(seed)
        lengths = [2 + min(rank // 10, 2 + rank % 5) for rank in range(3_000)]
        vocab_rng = random.Random(alphabet)
        self.vocabulary = [
            "".join(vocab_rng.choices(alphabet, k=length)) for length in lengths
        ]
        self._weights = list(accumulate(1 / (rank + 5) for rank in range(len(lengths))))

    def words(self, count: int) -> list[str]:
        return self.chance.choices(self.vocabulary, cum_weights=self._weights, k=count)

    def text(self, count: int | None = None) -> str:
        return " ".join(
            self.words(self.chance.randint(60, 300) if count is None else count)
        )

    def edited(self, words: Sequence[str], num_edits: int) -> list[str]:
        result = list(words)
        for _ in range(num_edits):
            pos = self.chance.randrange(len(result) + 1)
            result[pos : pos + self.chance.randint(0, 1)] = self.words(
                self.chance.randint(0, 1)
            )
        return result

    def junk(self) -> str:
        words = self.words(self.chance.randint(60, 300))
        uppercased = (word.upper() + "!!" for word in words)
        return self.chance.choice(
            [" | ".join(words), " ".join(uppercased), "$$$ ".join(words)]
        )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return tokenize((text or "").translate(_ASCII_LOWER))


def make_shingles(words: Sequence[str], width: int = 5) -> set[tuple]:
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text, ...)`` rows, plus conflicting columns."""
    docs = make_df(spark, list(rows), TABLE_SCHEMAS["documents"]).repartition(3)
    return docs.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), StructType.fromDDL(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_sample_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
