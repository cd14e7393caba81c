"""Corpus table schemas and the text, tokenization and fold helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlane.llm.arrays import BATCH_BYTES
from parlane.session import new_work_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Row limit for broadcasting a table with a few numeric columns (tens of megabytes).
MAX_BROADCAST_KEYS = 1_000_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder, so it survives executor loss and supports column pruning."""
    path = new_work_folder(df.sparkSession)
    df.write.options(**{"compression": "zstd", "parquet.block.size": 16 << 20}).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, sample_hash: Column, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``sample_hash``, a unique 64-bit hash. Scans ``df`` twice.

    A plain sort and limit would send ``sample_size`` rows from every partition to one task. Prefiltering on the hash
    leaves about twice ``sample_size`` rows in total; the probability of leaving too few is below 1e-13.
    """
    fraction = (2 * sample_size + 64) / max(df.count(), 1)
    return (
        df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(sample_size)
    )


def sanitized_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced and nulls converted to empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text`` to avoid name collisions with an operator's columns.

    Also caps Arrow batches at ``BATCH_BYTES`` unless the session already sets a limit. With Spark's default, each task
    can hold several copies of a 64 MB batch off-heap.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    return docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))


def words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )


def with_row_struct(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` alongside a ``row`` struct that nests all columns of ``docs`` to avoid name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)
