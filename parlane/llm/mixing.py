"""Mix sources to target weights using deterministic hash-threshold sampling.

Each document has a fixed sampling hash, ``draw``. A source upsampled 2.4 times contributes every document twice, plus
a third copy of those whose hash is below its threshold. The threshold comes from a histogram of word counts by hash,
refining only the bucket in which the budget is reached. Documents are never sorted or shuffled, and the mix for a
smaller budget is a subset of the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlane.execution import broadcast_if_small, materialize_control_table
from parlane.llm.corpus import sanitized_text, with_row_struct, words, written
from parlane.llm.ordering import with_running_total

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 12


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return the per-row statistics needed to plan a mix: ``doc_id``, ``source``, ``size`` in words and ``draw``."""
    word_count = F.size(words(sanitized_text())).cast("bigint")
    return written(
        docs.select("doc_id", "source", word_count.alias("size"), _draw(seed))
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weights`` round-robin, in code point order with nulls last."""
    sources = materialize_control_table(
        docs.select("source")
        .distinct()
        .select("source", _source_key(), F.lit(1).alias("one"))
    )
    indexed_sources = with_running_total(sources, ["source_key"], "one", "number")
    return indexed_sources.select(
        "source",
        F.lit(list(map(float, weights)))[F.col("number") % len(weights)].alias(
            "weight"
        ),
    )


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``passes`` and ``threshold`` for each source and ``budget``.

    Each budget is a fraction of the total word count, split across sources in proportion to ``weights``. Targets are
    capped at ``max_repeats`` times the source size, and the excess is redistributed until no source exceeds its cap.
    Sources with no words or no positive weight get a target of zero, and null is treated as a regular source.
    Documents are never split, so the sampled word count is within half a document of the target. Rows with the same id
    and text share a hash and count as one document for this bound.
    """
    keyed_stats = doc_stats.select(_source_key(), "size", "draw")
    source_sizes = (
        doc_stats.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .select("*", _source_key())
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources = materialize_control_table(
        source_sizes.join(positive_weights, "source_key", "left").fillna(0, "weight")
    )
    source_size = F.col("source_size")
    cap = max_repeats * F.col("source_size")
    total_words = sources.agg(F.sum(source_size)).first()[0] or 0

    budget_scales = [
        F.struct(
            F.lit(float(budget)),
            F.lit(_solve_words_per_weight(sources, cap, budget * total_words)),
        )
        for budget in budgets
    ]
    targets = sources.select(
        "*", F.inline(F.array(*budget_scales)).alias("budget", "level")
    )
    targets = targets.withColumn(
        "target", F.least(F.col("level") * F.col("weight"), cap.cast("double"))
    )
    targets = targets.withColumn(
        "passes", F.floor(F.col("target") / F.greatest(source_size, F.lit(1)))
    )
    remainders = targets.select(
        "source_key",
        "budget",
        (F.col("target") - F.col("passes") * source_size).alias("wanted"),
    )
    plan = targets.join(
        _compute_sampling_thresholds(keyed_stats, remainders),
        ["source_key", "budget"],
        "left",
    ).fillna(0, "threshold")
    return materialize_control_table(
        plan.select("source", "budget", "source_size", "target", "passes", "threshold")
    )


def build_mix_report(
    doc_stats: DataFrame, plan: DataFrame, budget: float = 1.0
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (sampled words) and ``copies`` per row."""
    with_copies = _with_copies(
        doc_stats.select("doc_id", "size", "draw", _source_key()), plan, budget
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return with_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def mix_documents(
    docs: DataFrame, plan: DataFrame, budget: float = 1.0, seed: int = 0
) -> DataFrame:
    """Resample ``docs`` according to ``plan``, keeping all columns. Use the ``seed`` given to ``measure_documents``."""
    with_copies = _with_copies(
        with_row_struct(docs, _draw(seed), _source_key()), plan, budget
    )
    return with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _draw(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    ).alias("draw")


def _source_key() -> Column:
    """Return a non-null join key for ``source`` that sorts null sources last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("source_key")


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, word_budget: float
) -> float:
    """Find the words per unit of weight at which the capped targets sum to ``word_budget`` or all reach their cap."""
    scale = 0.0
    while True:
        is_below_cap = scale * F.col("weight") < cap
        uncapped_weight, capped_words = sources.agg(
            F.sum(F.when(is_below_cap, F.col("weight"))),
            F.sum(F.when(~is_below_cap, cap)),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (word_budget - (capped_words or 0)) / uncapped_weight)
            <= scale
        ):
            return scale
        scale = next_scale


def _compute_sampling_thresholds(
    doc_stats: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find the hash threshold per source and budget that brings the sampled word count closest to ``wanted``."""
    key_columns = ["source_key", "budget"]
    boundaries = materialize_control_table(
        remainders.filter("wanted > 0").withColumn("prefix", F.lit(0).cast("bigint"))
    )
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundary_docs = doc_stats.withColumn(
            "prefix", F.shiftright("draw", shift + _BUCKET_BITS)
        )
        boundary_docs = boundary_docs.join(
            broadcast_if_small(boundaries.select(*key_columns, "prefix", "wanted")),
            ["source_key", "prefix"],
        )
        histogram = boundary_docs.groupBy(
            *key_columns, "wanted", F.shiftright("draw", shift).alias("prefix")
        ).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("first"),
            F.max("draw").alias("last"),
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy(*key_columns).orderBy("prefix")
        ) - F.col("words")
        bucket_remainders = histogram.withColumn(
            "wanted", F.col("wanted") - preceding_words
        )
        boundaries = materialize_control_table(
            bucket_remainders.filter("0 <= wanted AND wanted < words")
        )
        if not boundaries.filter("first < last").count():
            break
    include_boundary = (2 * F.col("wanted") >= F.col("words")).cast("bigint")
    return boundaries.select(
        *key_columns, (F.col("first") + include_boundary).alias("threshold")
    )


def _with_copies(df: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    budget_plan = (
        plan.filter(F.col("budget") == budget)
        .select("*", _source_key())
        .drop("source", "budget")
    )
    if budget_plan.isEmpty() and not plan.isEmpty():
        raise ValueError(f"The plan has no budget of {budget}.")
    extra_copy = (F.col("draw") < F.col("threshold")).cast("bigint")
    return df.join(broadcast_if_small(budget_plan), "source_key").withColumn(
        "copies", F.col("passes") + extra_copy
    )
