"""Convert full texts to token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parlane.llm import arrays
from parlane.llm.arrays import Batches
from parlane.llm.corpus import select_texts, written

# Defines a total order on tokenized rows. The arbitrary row number only breaks ties on both id and tokens.
DOC_SORT_KEYS = ("doc_id", "ids_hash", "row_no")

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Chunking changes this text's token ids if the tokenizer looks across word boundaries or marks the start of the input.
_PROBE_TEXT = "One  of the\n words,\tit's in New York: 12 345 (a) é Σ end of the line . Mr. Lee, e.g. here."
_CHUNK_BATCH_SIZE = 512


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return str(Path(folder, filename))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, read once and sent to the executors, with its end-of-document token id."""

    definition: str
    size: int
    end_id: int

    @classmethod
    def load(cls, path: str, end_id: int) -> Vocabulary:
        definition = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        definition_json = json.dumps(definition)
        return cls(
            definition_json,
            max(Tokenizer.from_str(definition_json).get_vocab_size(), end_id + 1),
            end_id,
        )

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype (uint16 or uint32) that fits every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


class Encoder:
    """Tokenizes batches of texts, treating special token strings as plain text.

    Most tokenizers never let a token cross the space before a word or the punctuation after it. For those, texts are
    split at these boundaries and each distinct chunk is tokenized only once, which produces the same ids faster.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        tokenizer.encode_special_tokens = True
        # A bound method would create a reference cycle, keeping the cache and the encoder alive long after the job.
        tokenize = partial(_tokenize, tokenizer, vocabulary.dtype)
        self._known = arrays.StringMemoizer(
            tokenize, pa.list_(pa.from_numpy_dtype(vocabulary.dtype))
        )
        probe = pa.array([_PROBE_TEXT])
        self._by_word = (
            tokenize(probe).flatten()
            == tokenize(_split_into_chunks(probe)[0]).flatten()
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, with the end-of-document id appended to each text."""
        chunks, text_offsets = (
            _split_into_chunks(texts)
            if self._by_word
            else (texts, np.arange(len(texts) + 1))
        )
        encoded = chunks.cast(pa.string()).dictionary_encode()
        cached_ids, starts = arrays.from_lists(self._known(encoded.dictionary))
        chunk_idx = encoded.indices.to_numpy()
        lengths = np.diff(starts)[chunk_idx]
        ids = cached_ids[arrays.concat_ranges(starts[chunk_idx], lengths)]
        offsets = arrays.lengths_to_offsets(lengths)[text_offsets]
        return np.insert(
            ids, offsets[1:], self._vocabulary.end_id
        ), offsets + np.arange(len(offsets))


def tokenize_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    **key_funcs: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Tokenize documents into a materialized table of ``n_tokens``, ``ids`` and the ``DOC_SORT_KEYS`` columns.

    ``ids`` holds the token ids as bytes in the vocabulary's dtype. Each function in ``key_funcs`` adds an integer
    column, computed from a batch's ids and offsets.
    """
    # A Python worker loads a broadcast once for all its tasks, so later tasks reuse the encoder's token cache.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = worker_cache.value.pop("encoder", None) or Encoder(vocabulary)
        for batch in arrays.limit_batch_bytes(batches):
            ids, offsets = encoder(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": arrays.to_binary(ids, offsets),
            }
            yield pa.record_batch(
                columns
                | {name: key_func(ids, offsets) for name, key_func in key_funcs.items()}
            )
        worker_cache.value["encoder"] = encoder

    schema = "doc_id bigint, n_tokens bigint, ids binary" + "".join(
        f", {name} bigint" for name in key_funcs
    )
    tiebreakers = {
        "ids_hash": F.xxhash64("ids"),
        "row_no": F.monotonically_increasing_id(),
    }
    return written(
        select_texts(docs).mapInArrow(tokenize_batches, schema).withColumns(tiebreakers)
    )


def _tokenize(tokenizer: Tokenizer, dtype: np.dtype, chunks: pa.Array) -> pa.Array:
    parts = []
    for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
        strings = chunks[start : start + _CHUNK_BATCH_SIZE].to_pylist()
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), dtype)
        parts.append(
            arrays.to_lists(
                flat_ids,
                arrays.lengths_to_offsets(np.fromiter(map(len, ids), np.int64)),
            )
        )
    return pa.concat_arrays(parts)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, and return the chunks and per-text offsets.

    A chunk starts at each space not followed by whitespace, and at each period or comma after a lowercase letter.
    """
    data, offsets = arrays.from_binary(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    next_bytes = data[spaces + 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        spaces[
            (next_bytes > ord(" ")) & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
        ]
    ] = True
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[
        punctuation[
            (data[punctuation - 1] >= ord("a")) & (data[punctuation - 1] <= ord("z"))
        ]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)
