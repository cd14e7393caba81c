"""Read and write binary token files, which store each token id as its frequency rank in one to four bytes.

The encoding is Stream VByte (Lemire, Kurz and Rupp, 2018). Each control byte holds the lengths of four ranks. Control
bytes are stored separately from data bytes, so readers decode by table lookup instead of branching on every byte.

A dataset is a folder containing:

- ``ranks.u32``: the token id for each rank, most frequent first.
- ``tokens-<start>.svb``: documents in ascending id order, beginning at corpus offset ``start``. A file is a series of
  blocks, each with a header, per-document entries (id, null flag, token count), control bytes and data bytes.
- ``manifest``: a Parquet table of the files. It is committed last, and readers load only the files it lists.

All numbers are little-endian. Tasks access the folder through ``pyarrow.fs``.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlane.filesystem import FileSystem
from parlane.llm import arrays
from parlane.llm.arrays import Batches
from parlane.llm.ordering import with_running_total
from parlane.llm.tokens import DOC_SORT_KEYS, Vocabulary, tokenize_documents
from parlane.sources.folder_tasks import open_store

_MAGIC = b"SVB1"
# Magic bytes, corpus offset of the first token, document count, body size and body CRC-32.
_HEADER_FORMAT = "<4sQIQI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = (
    "file string, start bigint, n_docs bigint, n_tokens bigint, n_bytes bigint"
)

_CODE_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_LENGTHS_BY_CONTROL = (np.arange(256, dtype=np.uint8)[:, None] >> _CODE_SHIFTS & 3) + 1
# For each control byte, a mask of which of the 16 bytes in its four ranks are stored.
_BYTE_MASK_BY_CONTROL = (np.arange(4) < _LENGTHS_BY_CONTROL[:, :, None]).reshape(
    256, 16
)


def encode_ranks(ranks: np.ndarray) -> bytes:
    """Encode uint32 ranks as control bytes followed by data bytes, padding the input to a multiple of four values."""
    padded = np.pad(ranks.astype("<u4"), (0, -len(ranks) % 4))
    codes = (
        (padded >= 1 << 8).view(np.uint8) + (padded >= 1 << 16) + (padded >= 1 << 24)
    ).reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return (
        control.tobytes()
        + padded.view(np.uint8)
        .compress(_BYTE_MASK_BY_CONTROL.take(control, 0).ravel())
        .tobytes()
    )


def decode_ranks(encoded: bytes, count: int) -> np.ndarray:
    control, data = np.split(np.frombuffer(encoded, np.uint8), [(count + 3) // 4])
    unpacked = np.zeros(16 * len(control), np.uint8)
    unpacked[np.flatnonzero(_BYTE_MASK_BY_CONTROL.take(control, 0))] = data
    return unpacked.view("<u4")[:count]


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, tokens_per_file: int = 1 << 28
) -> DataFrame:
    """Tokenize all documents into a new dataset in ``folder``, and return its manifest.

    Tokens are ranked by corpus frequency, with ties broken by token id. A null or empty text yields only the
    end-of-document token. Null document ids sort first, and duplicate rows are kept. Empty input writes no token files.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, folder)
    if fs.exists("manifest"):
        raise FileExistsError(f"{fs.folder} already holds token files.")

    tokenized_df = tokenize_documents(docs, vocabulary)
    id_of_rank = _sort_ids_by_frequency(tokenized_df, vocabulary.size, vocabulary.dtype)
    _write_atomically(fs.folder, "ranks.u32", [id_of_rank.tobytes()])

    sorted_df = with_running_total(
        tokenized_df, DOC_SORT_KEYS, "n_tokens", "start", tokens_per_file
    )
    rank_of_id = np.argsort(id_of_rank).astype("<u4")
    write_partition = partial(
        _write_file, folder=fs.folder, rank_of_id=rank_of_id, dtype=vocabulary.dtype
    )
    manifest = sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    manifest.repartition(1).sortWithinPartitions("start").write.parquet(
        fs.url("manifest")
    )
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(fs.url("manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

    A corrupt or truncated file fails the job.
    """
    folder = FileSystem(spark, folder).folder

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for manifest_entry in chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            remaining_docs = manifest_entry["n_docs"]
            for block in read_blocks(folder, manifest_entry["file"]):
                remaining_docs -= len(block)
                yield block
            if remaining_docs:
                raise OSError(
                    f"{manifest_entry['file']} doesn't hold the documents that the manifest lists."
                )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    partitioned_manifest = manifest.repartitionByRange(
        max(1, manifest.count()), "start"
    )
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_blocks(folder: str, filename: str) -> Iterator[pa.RecordBatch]:
    """Yield the documents in a file, one block at a time. A training job can call this without Spark."""
    store, root = open_store(folder)
    with store.open_input_stream(f"{root}/ranks.u32") as source:
        id_of_rank = np.frombuffer(source.read(), "<u4")
    with store.open_input_stream(f"{root}/{filename}") as source:
        while header := source.read(_HEADER_BYTES):
            magic, start, n_docs, size, checksum = struct.unpack(
                _HEADER_FORMAT, header.ljust(_HEADER_BYTES, b"\0")
            )
            if (
                magic != _MAGIC
                or not size
                or zlib.crc32(body := source.read(size)) != checksum
            ):
                raise OSError(f"{filename} is damaged.")
            entries = np.frombuffer(body, _ENTRY_DTYPE, n_docs)
            offsets = arrays.lengths_to_offsets(entries["n_tokens"].astype(np.int64))
            ids = id_of_rank.take(decode_ranks(body[entries.nbytes :], offsets[-1]))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=entries["no_id"].copy()
                    ),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": arrays.to_binary(ids, offsets),
                }
            )


def _sort_ids_by_frequency(
    tokenized_df: DataFrame, vocab_size: int, dtype: np.dtype
) -> np.ndarray:
    """Return all token ids, most frequent first. At most one row per id is collected to the driver."""

    def count_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in arrays.limit_batch_bytes(batches, "ids"):
            counts += np.bincount(
                arrays.from_binary(batch["ids"], dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals_df = (
        tokenized_df.select("ids")
        .mapInArrow(count_ids, "id bigint, n bigint")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    totals = totals_df.toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return np.argsort(-counts, kind="stable").astype("<u4")


def _write_file(
    batches: Batches, folder: str, rank_of_id: np.ndarray, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    blocks = arrays.limit_batch_bytes(batches, "ids", 1 << 20)
    if (first_block := next(blocks, None)) is None:
        return
    start = first_block["start"][0].as_py()
    manifest_entry = {
        "file": f"tokens-{start:016d}.svb",
        "start": start,
        "n_docs": 0,
        "n_tokens": 0,
        "n_bytes": 0,
    }

    def serialize_block(block: pa.RecordBatch) -> bytes:
        ids, offsets = arrays.from_binary(block["ids"], dtype)
        entries = np.zeros(len(block), _ENTRY_DTYPE)
        entries["doc_id"], entries["no_id"] = (
            block["doc_id"].fill_null(0),
            block["doc_id"].is_null(),
        )
        entries["n_tokens"] = np.diff(offsets)
        body = entries.tobytes() + encode_ranks(rank_of_id.take(ids))
        manifest_entry["n_docs"] += len(block)
        manifest_entry["n_tokens"] += len(ids)
        manifest_entry["n_bytes"] += _HEADER_BYTES + len(body)
        return (
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC,
                block["start"][0].as_py(),
                len(block),
                len(body),
                zlib.crc32(body),
            )
            + body
        )

    _write_atomically(
        folder,
        manifest_entry["file"],
        map(serialize_block, chain([first_block], blocks)),
    )
    yield pa.RecordBatch.from_pylist([manifest_entry])


def _write_atomically(folder: str, filename: str, parts: Iterable[bytes]) -> None:
    """Write to a temporary path unique to this attempt, then rename, so a failed task publishes no partial file."""
    store, root = open_store(folder)
    store.create_dir(root)
    temp_path = f"{root}/.{filename}.{uuid.uuid4().hex}"
    with store.open_output_stream(temp_path) as sink:
        for part in parts:
            sink.write(part)
    store.move(temp_path, f"{root}/{filename}")
