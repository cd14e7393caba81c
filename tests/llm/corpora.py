"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo xu".split()
_VOCABULARY = [
    *_SYLLABLES,
    *(a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "st")),
]
_ZIPF_WEIGHTS = [1 / (rank + 3) for rank in range(len(_VOCABULARY))]
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "row words kept score size draw copies node label ids start count text_hash source_key fold spans".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(_VOCABULARY, _ZIPF_WEIGHTS, k=n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r "),
    (-4, "One"),
    (-5, " ONE\n"),
    (-6, "ÉTÉ İstanbul ΟΔΟΣ 漢字かな 🙂🙂 é a b   c \u0085 d\x1ce\x00f"),
    (-7, "it's  'twas  <|endoftext|>   x\n\n y \r\nz  "),
    (-8, generate_text(-8, 60_000)),
    (-9, "x" * 5000),
    (-10, generate_text(-10)),
    (-10, generate_text(-10)),
    (-11, generate_text(-11)),
    (-11, generate_text(-12)),
    (None, generate_text(-13)),
    (None, None),
    (2**62, "a\nb\na\n\n\n \n \na\r\nb"),
]


def _documents_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow documents table from (doc_id, text[, source]) tuples."""
    records = [
        (doc_id, text, "en", *(rest or ["web"]), text and len(text) or 0)
        for doc_id, text, *rest in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(_DOCUMENTS_SCHEMA.names, record)) for record in records],
        _DOCUMENTS_SCHEMA,
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that collide with internal names."""
    return (
        spark.createDataFrame(_documents_table(rows))
        .repartition(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    )


def write_tables(folder: Path, rows: list[tuple], labels: list[tuple] = ()) -> str:
    """Write documents, (doc_id, quality, toxic) labels and empty embeddings as Parquet; return the folder path."""
    pq.write_table(_documents_table(rows), folder / "documents.parquet")
    labels_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    records = [dict(zip(labels_schema.names, row)) for row in labels]
    pq.write_table(
        pa.Table.from_pylist(records, labels_schema), folder / "labels.parquet"
    )
    embeddings_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    pq.write_table(embeddings_schema.empty_table(), folder / "embeddings.parquet")
    return str(folder)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
