"""Detect and redact credentials.

Regex rules detect well-known formats. In addition, every run of token characters that contains a digit or a case change
is a candidate, which a character-level network classifies using its context. The network never overrides a rule match.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlane.llm import arrays
from parlane.llm.arrays import Batches
from parlane.llm.char_network import CharNetwork, Snippet
from parlane.llm.corpus import select_texts, sanitized_text, written
from parlane.llm.learning import NUM_FOLDS, PlattCalibrator
from parlane.llm.secret_examples import generate_synthetic_examples

# Maps each kind to its regex, whose capture group is the secret, and the minimum length of that group.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED = "learned"
KINDS = (*RULES, LEARNED)
CONTEXT_CHARS = 24

_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_.-]"
_NON_WORD_PATTERN = "[0-9]|[a-z][A-Z]"
_CANDIDATE_PATTERN = re.compile(
    rf"(?<!{_TOKEN_CHAR_PATTERN})(?={_TOKEN_CHAR_PATTERN}{{8}})(?={_TOKEN_CHAR_PATTERN}*?(?:{_NON_WORD_PATTERN})){_TOKEN_CHAR_PATTERN}{{8,}}(?<!\.)={{0,2}}"
)
# Numbers, dates, IP addresses, hostnames and email usernames.
_BENIGN_PATTERN = re.compile(r"[0-9+./-]+|[a-z0-9.-]+\.[a-z]{2,6}|[a-z]+\.[0-9]+")
_BATCH_BYTES = 1 << 20
_EPOCHS = 5
# Weights are quantized to integer multiples of this step, so their mean doesn't depend on summation order.
_WEIGHT_STEP = 2.0**-30
_MARGIN_STEP = 2.0**-8
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "lead": pa.int64(),
    }
)
_FINDING_ARROW_SCHEMA = pa.schema(
    {
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "label": pa.int32(),
    }
)
_FINDING_SCHEMA = "before string, value string, after string, label int"


class Span(NamedTuple):
    """The location of a secret in code points, from ``start`` (inclusive) to ``end`` (exclusive).

    The full match begins ``lead`` code points earlier, at the name the secret is assigned to.
    """

    kind: str
    start: int
    end: int
    probability: float = 1.0
    lead: int = 0


@dataclass(frozen=True)
class SecretModel:
    """Classifies a candidate as a secret if its calibrated probability is at least ``threshold``."""

    network: CharNetwork
    calibration: PlattCalibrator
    threshold: float

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans in each text, sorted by start offset and then in ``KINDS`` order."""
        spans_by_row = find_rule_spans(texts)
        unmatched = [
            candidate
            for *candidate, matched in _iter_candidates(texts, spans_by_row)
            if not matched
        ]
        probabilities = self.calibration(
            self.network.margins([snippet for *_, snippet in unmatched])
        )
        for (row, start, (_, value, _)), probability in zip(
            unmatched, probabilities.tolist()
        ):
            if probability >= self.threshold:
                spans_by_row[row].append(
                    Span(LEARNED, start, start + len(value), probability)
                )
        return [
            sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))
            for spans in spans_by_row
        ]


def find_rule_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's leftmost, non-overlapping matches per rule. Only texts that match in Arrow reach Python."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in RULES.items():
        for row, text in _iter_matching_rows(texts, pattern):
            matches = (
                match
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[1]) >= min_length
            )
            spans_by_row[row] += [
                Span(kind, *match.span(1), lead=match.start(1) - match.start())
                for match in matches
            ]
    return spans_by_row


def label_findings(docs: DataFrame) -> DataFrame:
    """Label the candidates that need no manual review, returning ``before``, ``value``, ``after`` and ``label``.

    Candidates inside a rule match are positives. Numbers, hostnames and email usernames are negatives. Manually
    labelled findings can be unioned with the result.
    """

    def label_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.limit_batch_bytes(batches, limit=_BATCH_BYTES):
            rows = [
                dict(zip(_FINDING_ARROW_SCHEMA.names, (*snippet, int(matched))))
                for *_, snippet, matched in _iter_candidates(
                    batch["text"], find_rule_spans(batch["text"])
                )
                if matched or _BENIGN_PATTERN.fullmatch(snippet[1])
            ]
            yield pa.RecordBatch.from_pylist(rows, _FINDING_ARROW_SCHEMA)

    return select_texts(docs).mapInArrow(label_batches, _FINDING_SCHEMA)


def fit_secret_model(
    findings: DataFrame,
    recall: float = 0.99,
    shard_findings: int = 4000,
    generated: int = 4000,
) -> SecretModel:
    """Train a model on all distinct findings, with no limit on count or length. Rows with a null field are dropped.

    Findings are hash-partitioned into shards of about ``shard_findings`` rows, each augmented with ``generated``
    synthetic examples. In every epoch, tasks train the network on each shard and Spark averages the weights.

    A quarter of the values are held out for calibration. The threshold is 0.5, lowered as needed for the expected
    recall on unseen secrets to reach ``recall``.
    """
    distinct_df = written(
        findings.select(*_FINDING_ARROW_SCHEMA.names)
        .dropna()
        .filter("label IN (0, 1)")
        .distinct()
    )
    n_shards = max(1, math.ceil(distinct_df.count() / shard_findings))
    examples = written(_build_sharded_examples(distinct_df, n_shards, generated))
    is_holdout = F.crc32(F.col("value").cast("binary")) % NUM_FOLDS == 0

    network = CharNetwork.untrained(np.random.default_rng(0))
    for epoch in range(_EPOCHS):
        network = _train_averaged_epoch(
            network, examples.filter(~is_holdout).repartition(n_shards, "shard"), epoch
        )
    margins, labels, counts = _compute_margin_histogram(
        network, examples.filter(is_holdout)
    )
    calibrator = PlattCalibrator.fit(margins, labels, counts)
    threshold = compute_recall_threshold(
        calibrator(margins[labels == 1]), recall, counts[labels == 1]
    )
    return SecretModel(network, calibrator, min(0.5, threshold))


def compute_recall_threshold(
    scores: np.ndarray, recall: float, counts: np.ndarray | int = 1
) -> float:
    """Return the highest of ``scores`` that an unseen secret reaches with probability ``recall``.

    Each score represents ``counts`` known secrets. Returns zero if there are too few samples.
    """
    order = np.argsort(scores)
    counts = np.broadcast_to(counts, scores.shape)
    max_misses = int((1 - recall) * (counts.sum() + 1))
    return (
        float(scores[order[np.searchsorted(np.cumsum(counts[order]), max_misses)]])
        if max_misses
        else 0.0
    )


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``probability``, ``lead``) for every row.

    A span covers the secret itself, not the name it is assigned to. Spans of different kinds may overlap. A null or
    empty text has no spans. Each text is scanned in full, independently of other rows.
    """

    def scan_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.limit_batch_bytes(batches, limit=_BATCH_BYTES):
            spans = pa.array(model.spans(batch["text"]), pa.list_(_SPAN_ARROW_TYPE))
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    span_type = "struct<kind: string, start: bigint, end: bigint, probability: double, lead: bigint>"
    return select_texts(docs).mapInArrow(
        scan_batches, f"doc_id bigint, spans array<{span_type}>"
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each merged secret span in ``text`` with ``placeholder``, preserving all rows, columns and nulls."""

    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted = []
        for batch_slice in arrays.slice_by_size(
            pc.binary_length(texts).to_numpy(), _BATCH_BYTES
        ):
            scanned = zip(texts[batch_slice], model.spans(texts[batch_slice]))
            redacted += [
                _redact_spans(text.as_py(), spans, placeholder) if spans else None
                for text, spans in scanned
            ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text",
        F.coalesce(F.arrow_udf(redact_texts, "string")(sanitized_text()), "text"),
    )


def _build_sharded_examples(
    findings: DataFrame, n_shards: int, generated: int
) -> DataFrame:
    """Assign each finding a ``shard`` and add ``generated`` synthetic examples per shard, reusing benign contexts."""

    def augment_shard(key: tuple[pa.Scalar], _: pa.Table, shard: pa.Table) -> pa.Table:
        shard_id = key[0].as_py()
        shard = _sort_by_all_columns(shard)
        examples = list(zip(_to_snippets(shard), map(int, shard["label"].to_pylist())))
        benign_contexts = [
            (before, after) for (before, _, after), label in examples if not label
        ]
        examples += generate_synthetic_examples(
            generated, benign_contexts, CONTEXT_CHARS, seed=shard_id
        )
        rows = [
            dict(zip(_FINDING_ARROW_SCHEMA.names, (*snippet, label)), shard=shard_id)
            for snippet, label in examples
        ]
        return pa.Table.from_pylist(
            rows, _FINDING_ARROW_SCHEMA.append(pa.field("shard", pa.int64()))
        )

    shard_ids = findings.sparkSession.range(n_shards, numPartitions=1).toDF("shard")
    sharded_df = findings.withColumn(
        "shard", F.pmod(F.xxhash64(*_FINDING_ARROW_SCHEMA.names), n_shards)
    )
    grouped_ids, grouped_findings = (
        df.repartition(n_shards, "shard").groupBy("shard")
        for df in (shard_ids, sharded_df)
    )
    return grouped_ids.cogroup(grouped_findings).applyInArrow(
        augment_shard, f"{_FINDING_SCHEMA}, shard bigint"
    )


def _train_averaged_epoch(
    network: CharNetwork, examples: DataFrame, epoch: int
) -> CharNetwork:
    """Train ``network`` for one epoch on each shard independently and average the resulting weights."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = _sort_by_all_columns(shard)
        weights = network.after_epoch(
            _to_snippets(shard), shard["label"].to_numpy(), epoch, _EPOCHS
        ).weights
        return pa.table(
            {
                "place": np.arange(len(weights)),
                "steps": np.rint(weights / _WEIGHT_STEP).astype(np.int64),
            }
        )

    shard_weights = examples.groupBy("shard").applyInArrow(
        train_shard, "place bigint, steps bigint"
    )
    mean_weights = shard_weights.groupBy("place").agg(
        (F.sum("steps") / F.count("*") * _WEIGHT_STEP).alias("weight")
    )
    return network.with_weights(
        mean_weights.toArrow().sort_by("place")["weight"].to_numpy()
    )


def _compute_margin_histogram(
    network: CharNetwork, examples: DataFrame
) -> list[np.ndarray]:
    """Return margins, labels and the example count per pair. Margins are rounded down, which favours recall."""

    def compute_margins(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.limit_batch_bytes(batches, "value", _BATCH_BYTES):
            margins = (
                np.floor(network.margins(_to_snippets(batch)) / _MARGIN_STEP)
                * _MARGIN_STEP
            )
            yield pa.record_batch({"margin": margins, "label": batch["label"]})

    counts = (
        examples.mapInArrow(compute_margins, "margin double, label int")
        .groupBy("margin", "label")
        .count()
    )
    return [
        column.to_numpy() for column in _sort_by_all_columns(counts.toArrow()).columns
    ]


def _sort_by_all_columns(table: pa.Table) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in table.column_names])


def _to_snippets(table: pa.Table | pa.RecordBatch) -> list[Snippet]:
    return list(
        zip(*(table[name].to_pylist() for name in ("before", "value", "after")))
    )


def _iter_matching_rows(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, texts[row].as_py()


def _iter_candidates(
    texts: pa.Array, rule_spans: list[list[Span]]
) -> Iterator[tuple[int, int, Snippet, bool]]:
    """Yield each candidate's row index, start offset and snippet, and whether rule matches fully cover it."""
    for row, text in _iter_matching_rows(texts, _NON_WORD_PATTERN):
        covered = np.zeros(len(text), bool)
        for span in rule_spans[row]:
            covered[span.start : span.end] = True
        for start, end in (match.span() for match in _CANDIDATE_PATTERN.finditer(text)):
            snippet = (
                text[max(0, start - CONTEXT_CHARS) : start],
                text[start:end],
                text[end : end + CONTEXT_CHARS],
            )
            yield row, start, snippet, bool(covered[start:end].all())


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    segments, end = [], 0
    for span in spans:
        if span.start > end or not segments:
            segments.append(text[end : span.start])
        end = max(end, span.end)
    return placeholder.join([*segments, text[end:]])
