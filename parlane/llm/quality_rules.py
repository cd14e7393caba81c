"""Quality filter based on the likelihood ratio of a text's n-grams between a trusted corpus and the raw corpus.

Word unigrams, bigrams and two-character suffixes are hashed into a fixed number of buckets, and each corpus is modelled
as a multinomial over those buckets (Xie et al., 2023). Everything runs in the JVM. Counting shuffles one row per bucket
per task; evaluation is row-wise and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlane.execution import checkpoint
from parlane.llm.corpus import sanitized_text, with_row_struct, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_WINDOW_WORDS = 3
_NGRAMS_PER_WORD = 3


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log ratios as a JSON array, and the minimum mean log ratio per n-gram required to keep a text."""

    log_ratios: str
    buckets: int
    threshold: float


def fit_likelihood_ratio(
    trusted: DataFrame,
    raw: DataFrame,
    buckets: int = 1 << 15,
    smoothing: float = 5.0,
    threshold: float = -0.25,
) -> LikelihoodRatio:
    """Fit per-bucket log ratios from the n-gram counts of all texts in both corpora.

    The raw counts are scaled to the trusted total, and ``smoothing`` is added to both, so a bucket with little
    evidence has a ratio near one. If either corpus has no words, every ratio is one and rejects nothing.
    """
    combined = trusted.select("text", F.lit(True).alias("trusted")).union(
        raw.select("text", F.lit(False))
    )
    tokenized = combined.select(words(sanitized_text()).alias("words"), "trusted")
    bigrams = tokenized.select(
        F.inline(F.arrays_zip("words", _drop_first_element("words"))).alias(
            "word", "following"
        ),
        "trusted",
    )
    bucket = F.explode(
        F.array(*_ngram_buckets(F.col("word"), F.col("following"), buckets))
    ).alias("bucket")
    by_bucket = bigrams.select(bucket, "trusted").groupBy("bucket")
    observed_counts = by_bucket.agg(
        F.count_if("trusted").alias("target"),
        F.count_if(~F.col("trusted")).alias("raw"),
    )
    counts = checkpoint(
        raw.sparkSession.range(buckets)
        .toDF("bucket")
        .join(observed_counts, "bucket", "left")
        .fillna(0)
    )

    n_target, n_raw = counts.agg(F.sum("target"), F.sum("raw")).first()
    expected = F.col("raw") * (n_target / n_raw) if n_raw else F.col("target")
    log_ratio = F.round(
        F.log((F.col("target") + smoothing) / (expected + smoothing)), 4
    ).alias("log_ratio")
    ordered_log_ratios = F.sort_array(F.collect_list(F.struct("bucket", log_ratio)))[
        "log_ratio"
    ]
    return LikelihoodRatio(
        counts.agg(F.to_json(ordered_log_ratios)).first()[0], buckets, threshold
    )


def evaluate_quality(docs: DataFrame, model: LikelihoodRatio) -> DataFrame:
    """Return each input row as the struct ``row``, along with its quality metrics and filter flags.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words`` (words covered by repeated trigrams) and ``log_ratio``. Texts that are too short
    or too repetitive are flagged ``base_failed``. The rest are ``kept`` if ``log_ratio`` is at or above the threshold.

    Null or blank text gets zero for every metric and fails. Each row's result depends only on its own text.
    """
    text = F.col("text")
    n_words = F.size("words").cast("bigint")
    tokenized = with_row_struct(docs, sanitized_text().alias("text")).withColumns(
        {
            "words": words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
            ),
        }
    )
    metrics = F.struct(
        n_words.alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("bigint")
        .alias("n_dup_lines"),
        _count_covered_words(F.col("repeats")).alias("n_repeat_words"),
        (
            _total_log_ratio(model) / (_NGRAMS_PER_WORD * F.greatest(n_words, F.lit(1)))
        ).alias("log_ratio"),
    )
    # The generator blocks predicate pushdown. A pushed-down filter would re-split the text for every word.
    with_metrics = _with_repeated_windows(tokenized).select(
        "row", F.inline(F.array(metrics))
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    flagged = with_metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )
    return flagged.withColumn(
        "kept", ~F.col("base_failed") & (F.col("log_ratio") >= model.threshold)
    )


def filter_by_quality(docs: DataFrame, model: LikelihoodRatio) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    return evaluate_quality(docs, model).filter("kept").select("row.*")


def _drop_first_element(column: str) -> Column:
    return F.slice(column, 2, F.size(column))


def _ngram_buckets(word: Column, next_word: Column, buckets: int) -> list[Column]:
    """Return a word's unigram, bigram and suffix hash buckets. The last word of a text is paired with null."""
    ngrams = [(word,), (word, next_word), (F.substring(word, -2, 2),)]
    return [
        F.pmod(F.xxhash64(F.lit(kind), *parts), buckets).cast("int")
        for kind, parts in enumerate(ngrams)
    ]


def _total_log_ratio(model: LikelihoodRatio) -> Column:
    log_ratios = F.from_json(F.lit(model.log_ratios), "array<double>")

    def score_word(word: Column, next_word: Column) -> Column:
        unigram, bigram, suffix = (
            log_ratios[bucket]
            for bucket in _ngram_buckets(word, next_word, model.buckets)
        )
        return unigram + bigram + suffix

    return F.aggregate(
        F.zip_with("words", _drop_first_element("words"), score_word),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start positions of the sliding windows over ``words`` that occur more than once.

    Each window's hash and position are packed into one long, so a primitive sort makes identical windows adjacent.
    """
    tokens = F.col("words")
    keys = F.col("window_keys")
    position_mask = F.col("low_bits")

    def build_key(word: Column, position: Column) -> Column:
        window_hash = F.xxhash64(
            word, *(tokens[position + offset] for offset in range(1, _WINDOW_WORDS))
        )
        return F.coalesce(
            window_hash.bitwiseAND(F.bitwise_not(position_mask)).bitwiseOR(position),
            F.lit(0),
        )

    def get_window(key: Column) -> Column:
        return F.slice(
            tokens, key.bitwiseAND(position_mask).cast("int") + 1, _WINDOW_WORDS
        )

    def matches_at(key: Column, index: Column) -> Column:
        other_key = F.get(keys, index)
        return F.when(
            key.bitwiseOR(position_mask) == other_key.bitwiseOR(position_mask),
            get_window(key) == get_window(other_key),
        )

    first_words = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - _WINDOW_WORDS + 1, F.lit(0))
    )
    repeated_keys = F.filter(
        keys, lambda key, i: matches_at(key, i - 1) | matches_at(key, i + 1)
    )
    return (
        df.withColumn("low_bits", F.expr("shiftleft(1L, length(bin(size(words)))) - 1"))
        .withColumn("window_keys", F.sort_array(F.transform(first_words, build_key)))
        .withColumn(
            "repeats",
            F.sort_array(
                F.transform(repeated_keys, lambda key: key.bitwiseAND(position_mask))
            ),
        )
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by at least one window, given the window start positions in ascending order."""
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS)),
    )
    return F.aggregate(word_counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
