"""Strict JSON payload parsing, without type coercion or partial results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parlane.functions.expressions import evaluate_once

_END_SENTINEL = "end of payload"


def parse_payload(payload: Column) -> Column:
    """Parse a payload as a variant, returning null unless the entire string is a single valid JSON value."""
    # The parser stops after the first value. Wrapping it in an array with a sentinel makes trailing text an error.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), payload, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return evaluate_once(
        wrapped,
        lambda pair: F.when(
            get_json_string(pair, "$[1]") == _END_SENTINEL, _get_variant(pair, "$[0]")
        ),
    )


def get_json_string(document: Column, path: str) -> Column:
    """Return the JSON string at ``path``, or null if the value is missing or has another type."""
    return _get_typed_value(document, path, "STRING")


def get_json_integer(document: Column, path: str) -> Column:
    """Return the JSON integer at ``path``, or null if the value is missing or has another type."""
    return _get_typed_value(document, path, "BIGINT")


def _get_variant(document: Column, path: str) -> Column:
    return F.try_variant_get(document, path, "variant")


def _get_typed_value(document: Column, path: str, sql_type: str) -> Column:
    actual_type = F.schema_of_variant(_get_variant(document, path))
    return F.when(actual_type == sql_type, F.try_variant_get(document, path, sql_type))


def form_decode(text: Column) -> Column:
    """Decode form-encoded text once, preserving invalid percent escapes and replacing invalid UTF-8 with U+FFFD."""
    return F.url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))
