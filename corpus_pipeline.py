"""Convert raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
input table directory. Every stage except the last preserves its input columns, including any extra ones. Empty input
produces empty output at every stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlane.llm import mixing, secret_scan
from parlane.llm.corpus import read_table
from parlane.llm.minhash import MinHash, drop_near_duplicates
from parlane.llm.packing import pack_documents
from parlane.llm.quality_rules import fit_likelihood_ratio, filter_by_quality
from parlane.llm.queries import (
    SOURCE_WEIGHTS,
    load_packing_vocabulary,
    filter_trusted_documents,
)
from parlane.session import build_session, new_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short or repetitive, or whose n-grams diverge from the trusted documents."""
    return filter_by_quality(
        docs, fit_likelihood_ratio(filter_trusted_documents(docs, sf_dir), docs)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and near-duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, MinHash(percent=80))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. All rows are kept, and null text stays null."""
    model = secret_scan.fit_secret_model(secret_scan.label_findings(docs))
    return secret_scan.redact_secrets(docs, model).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Each document appears zero to three times."""
    doc_stats_df = mixing.measure_documents(docs)
    return mixing.mix_documents(
        docs,
        mixing.plan_mix(
            doc_stats_df, mixing.assign_cyclic_weights(doc_stats_df, SOURCE_WEIGHTS)
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including duplicates, into segments of 2048-token sequences. Null text encodes as EOS only."""
    segments_df = pack_documents(docs, load_packing_vocabulary())
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet under ``output_dir`` for the next to read."""
    base_dir = output_dir or new_work_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
