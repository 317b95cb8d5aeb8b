"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "row_id row_hash document count start end words line rank spans score kept group a.b".split()


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int) -> str:
    rng, alphabet = Random(seed), "abcdeéñß"
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(num_words)
    )


def edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, duplicate IDs and rows, odd whitespace and long text."""
    shared_text = random_text(1, 90)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, "Two WORDS"),
        (6, f"{random_text(2, 70)}\n{shared_text}\n{random_text(3, 20)}"),
        (
            7,
            f"\n  {shared_text.replace(' ', '  ', 3)}\r\n\n{random_text(4, 60)} 🎭 字 字 \x1c\x00 É\n",
        ),
        (8, random_text(5, 80)),
        (8, random_text(5, 80)),
        (9, random_text(6, 60)),
        (9, random_text(7, 60)),
        (None, shared_text),
        (None, random_text(8, 55)),
        (None, None),
        (-(2**63), random_text(9, 30_000)),
        (2**63 - 1, "la " * 5_000),
        (10, "x" * 20_000),
    ]


def create_documents_df(spark: SparkSession, documents: list[Document]) -> DataFrame:
    """Create a multi-partition DataFrame with a `source` column and conflicting column names."""
    ids, texts = zip(*documents, strict=True) if documents else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    source_col = when(col("doc_id") % 2 == 0, "even.example").alias("source")
    return (
        spark.createDataFrame(table).repartition(3).select("*", source_col, *extra_cols)
    )


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def read_stored_documents(data_dir: str) -> list[Document]:
    return read_stored_rows(data_dir, "documents", "doc_id", "text")
