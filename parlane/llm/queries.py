"""Named queries that each apply one operator, as it runs in production, to a full table in a Parquet directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlane.llm import mixing, secret_scan, subword_lattice
from parlane.llm.corpus import in_fold, read_table
from parlane.llm.lattice_hashing import LatticeHash, find_near_duplicate_vectors
from parlane.llm.learning import join_labelled_texts, get_consistent_labels
from parlane.llm.minhash import MinHash, find_near_duplicates
from parlane.llm.packing import pack_documents
from parlane.llm.quality_classifier import fit_quality, score_quality
from parlane.llm.quality_rules import fit_likelihood_ratio, evaluate_quality
from parlane.llm.token_files import read_token_files, write_token_files
from parlane.llm.tokens import Vocabulary, tokenizer_path
from parlane.llm.toxicity import fit_toxicity, score_toxicity
from parlane.session import new_work_folder

SOURCE_WEIGHTS = (5, 2, 1)


def filter_trusted_documents(docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the documents in ``docs`` that are labelled high quality."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return join_labelled_texts(
        docs, get_consistent_labels(labels, "quality").filter("label = 1")
    )


def load_packing_vocabulary() -> Vocabulary:
    return Vocabulary.load(tokenizer_path("word_bpe_49k.json"), end_id=1)


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability over all subword segmentations, holding out 20% from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    counts = subword_lattice.count_words(docs.filter(~held_out))
    model = subword_lattice.fit_subword_model(
        subword_lattice.SubwordModel.load(tokenizer_path("piece_bpe_32k.model")), counts
    )
    scored = subword_lattice.score_documents(docs, model, counts)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def likelihood_ratio_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether its n-grams resemble those of the trusted documents."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = evaluate_quality(
        docs, fit_likelihood_ratio(filter_trusted_documents(docs, data_dir), docs)
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "row.doc_id", *metric_columns, "base_failed", "kept", "log_ratio"
    )


def hilbert_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), load_packing_vocabulary()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(percent=85)
    ).drop("text_hash")


def ranked_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset and checksum."""
    token_dir = output_dir or new_work_folder(spark)
    vocabulary = Vocabulary.load(tokenizer_path("byte_bpe_50k.json"), end_id=0)
    write_token_files(read_table(spark, data_dir, "documents"), vocabulary, token_dir)
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted source mix the same size as the corpus."""
    doc_sizes = mixing.measure_documents(read_table(spark, data_dir, "documents"))
    return mixing.build_mix_report(
        doc_sizes,
        mixing.plan_mix(
            doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _scores_to_predictions(score_toxicity(docs, model), held_out, 0.5)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate cluster and its number of neighbours with cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), LatticeHash(cosine=0.9)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out 25% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _scores_to_predictions(score_quality(docs, model), held_out, 0.7)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts, a digest of those matches, and all findings as ``kind:start:end``.

    A finding spans the full match, so for an assignment it starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents")
    findings = secret_scan.find_secrets(
        docs, secret_scan.fit_secret_model(secret_scan.label_findings(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        start = span["start"] - span["lead"]
        rank = F.array_position(F.lit(list(secret_scan.KINDS)), span["kind"])
        entry = F.concat_ws(":", span["kind"], start, span["end"])
        return F.struct(start.alias("start"), rank.alias("rank"), entry.alias("entry"))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["entry"], ","
        )

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        F.sha2(format_spans(filter_spans(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def _scores_to_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
