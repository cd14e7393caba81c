"""Executor-side functions for listing and reading landing folders.

Spark's built-in file sources ignore names starting with ``_`` or ``.``, skip empty files and never reprocess a path.
Vendor files must not be lost for any of these reasons, so tasks list and read them through ``pyarrow.fs``.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors need pyarrow but don't need parlane installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An entry with a size is a listed file. One without is a pending search for the prefix ``path`` under ``root``.
ENTRY_SCHEMA = (
    "root string, key string, path string, changed_us bigint, size_bytes bigint"
)

_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "root": pa.string(),
        "key": pa.string(),
        "path": pa.string(),
        "changed_us": pa.int64(),
        "size_bytes": pa.int64(),
    }
)
_MAX_BATCH_ENTRIES = 10_000
_MAX_BATCH_BYTES = 16 << 20


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a file system and path. Hadoop leaves local paths unescaped and uses s3a for S3."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)


def search(
    batches: Iterable[pa.RecordBatch], folders_per_task: int
) -> Iterator[pa.RecordBatch]:
    """List files by prefix. Subfolders beyond ``folders_per_task`` are returned as pending searches for other tasks."""
    searches = (
        row
        for batch in batches
        for row in batch.select(["root", "key", "path"]).to_pylist()
    )
    for entries in batched(
        _iter_entries(deque(searches), folders_per_task), _MAX_BATCH_ENTRIES
    ):
        yield pa.RecordBatch.from_pylist(list(entries), _ENTRY_ARROW_SCHEMA)


def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the ``content`` of each ``path``, or null if the file is missing or its size has changed since listing."""
    get_store = cache(open_store)
    for batch in batches:
        start, contents, buffered_bytes = 0, [], 0
        for end, file in enumerate(
            batch.select(["root", "path", "size_bytes"]).to_pylist(), 1
        ):
            store, base_path = get_store(file["root"])
            try:
                with store.open_input_stream(
                    f"{base_path}/{file['path']}", compression=None
                ) as stream:
                    content = stream.read()
                contents.append(content if len(content) == file["size_bytes"] else None)
            except FileNotFoundError:
                contents.append(None)
            buffered_bytes += file["size_bytes"]
            if buffered_bytes >= _MAX_BATCH_BYTES or end == len(batch):
                yield batch[start:end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                start, contents, buffered_bytes = end, [], 0


def _iter_entries(queue: deque[dict], remaining_folders: int) -> Iterator[dict]:
    get_store, cached_folder, listing = cache(open_store), None, []
    while queue:
        request = queue.popleft()
        store, base_path = get_store(request["root"])
        folder, sep, name_prefix = request["path"].rpartition("/")
        if cached_folder != (request["root"], folder):
            cached_folder = request["root"], folder
            is_folder = (
                store.get_file_info(f"{base_path}{sep}{folder}").type
                == fs.FileType.Directory
            )
            listing = (
                store.get_file_info(fs.FileSelector(f"{base_path}{sep}{folder}"))
                if is_folder
                else []
            )
        for entry in (
            entry for entry in listing if entry.base_name.startswith(name_prefix)
        ):
            path = f"{folder}{sep}{entry.base_name}"
            if entry.is_file:
                yield request | {
                    "path": path,
                    "changed_us": entry.mtime_ns // 1000,
                    "size_bytes": entry.size,
                }
            elif remaining_folders:
                remaining_folders -= 1
                queue.append(request | {"path": f"{path}/"})
            else:
                yield request | {"path": f"{path}/"}
