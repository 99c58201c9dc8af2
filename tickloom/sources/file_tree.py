"""Distributed whole-file reads and writes for directory trees.

Spark's built-in file sources skip empty files and names starting with '_' or '.', and they collect
the entire listing on the driver. This module lists the tree on the executors and returns one row per file.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, chain
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.session import cut_lineage
from tickloom.sources.folders import Folder, new_staging_name

_UNSAFE = re.compile(r"[%:\\\x00-\x1f]")
_MAX_NAME_BYTES = 250
_PIECE_CHARACTERS = 60

# Markers stripped during decoding: a placeholder for an empty directory name, a period for a file name
# that needs one, and a separator between the segments of an overlong name.
_EMPTY, _PERIOD, _JOINT = "%_", "%.", "%+/"

_FOLDERS_PER_TASK = 64
_ENTRIES_PER_PAGE = 10_000
_FILES_PER_TASK = 2000
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 16 << 20

Batches = Iterator[pa.RecordBatch]


def encode_object_path(path: str) -> str:
    """Encode an object path as a safe relative file path. Ordinary paths are unchanged.

    Anything a file system would reject or misinterpret is percent-escaped. Directory names never contain
    a period and file names always do, which prevents path traversal and file/directory name collisions.
    """
    *folders, basename = path.split("/")
    encoded_parts = [
        _JOINT.join(map(_encode_folder_name, _split_name(folder))) for folder in folders
    ]
    *leading, tail = _split_name(basename)
    needs_period = "." not in tail or not tail.strip(".")
    encoded_parts.append(
        _JOINT.join(
            [
                *map(_encode_folder_name, leading),
                _percent_escape(tail) + _PERIOD * needs_period,
            ]
        )
    )
    return "/".join(encoded_parts)


def decode_object_path(name: str) -> str:
    """Invert `encode_object_path`. Names the encoder could not have produced are returned unchanged."""
    path = unquote(name.replace(_JOINT, "").replace(_EMPTY, "").replace(_PERIOD, ""))
    return path if encode_object_path(path) == name else name


def _percent_escape(name: str) -> str:
    return _UNSAFE.sub(lambda match: f"%{ord(match[0]):02X}", name)


def _encode_folder_name(name: str) -> str:
    return _percent_escape(name).replace(".", "%2E") or _EMPTY


def _split_name(name: str) -> list[str]:
    if len(_encode_folder_name(name).encode()) <= _MAX_NAME_BYTES:
        return [name]
    return [
        name[start : start + _PIECE_CHARACTERS]
        for start in range(0, len(name), _PIECE_CHARACTERS)
    ]


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))


def write_tree(objects: DataFrame, location: str) -> None:
    """Write objects with a unique `path` and a `body` as files in a new directory, and publish it atomically."""
    parent_location, name = posixpath.split(
        Folder(objects.sparkSession, location).location
    )
    parent = Folder(objects.sparkSession, parent_location)
    staging_name = new_staging_name()
    if parent.has(name):
        raise FileExistsError(location)
    staging_location = parent / staging_name

    def write_files(batches: Batches) -> Batches:
        filesystem, root = open_location(staging_location)
        for batch in batches:
            file_paths = [
                f"{root}/{encode_object_path(path)}"
                for path in batch["path"].to_pylist()
            ]
            for folder in set(map(posixpath.dirname, file_paths)):
                filesystem.create_dir(folder)
            for file_path, body in zip(file_paths, batch["body"]):
                with filesystem.open_output_stream(
                    file_path, compression=None
                ) as stream:
                    stream.write(body.as_buffer())
        return iter(())

    Folder(objects.sparkSession, staging_location).create()
    objects.select("path", "body").mapInArrow(write_files, "path string").write.format(
        "noop"
    ).mode("append").save()
    parent.publish(staging_name, name)


class _Entry(NamedTuple):
    """A file or directory with its root-relative path as bytes. Inaccessible entries appear as files with no size."""

    name: bytes
    size_bytes: int | None = None
    is_folder: bool = False


_ENTRY_SCHEMA = pa.schema(
    {"name": pa.binary(), "size_bytes": pa.int64(), "is_folder": pa.bool_()}
)


def list_tree(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list the relative `name` (as bytes) and `size_bytes` of every file under a directory.

    Each task traverses up to `_FOLDERS_PER_TASK` subdirectories and returns the rest for redistribution.
    Entries are yielded incrementally in pages. Inaccessible entries and subdirectories have a null size.
    """
    location = Folder(spark, location).location

    def list_entries(batches: Batches) -> Batches:
        folders = (name for batch in batches for name in batch["name"].to_pylist())
        for page in batched(
            _walk(*open_location(location), folders), _ENTRIES_PER_PAGE
        ):
            yield pa.record_batch(list(zip(*page)), schema=_ENTRY_SCHEMA)

    listings = []
    pending_folders = spark.sql("SELECT X'' AS name")
    pending_count = 1
    while pending_count:
        num_tasks = min(pending_count, spark.sparkContext.defaultParallelism)
        listings.append(
            cut_lineage(
                pending_folders.repartition(num_tasks).mapInArrow(
                    list_entries, from_arrow_schema(_ENTRY_SCHEMA)
                )
            )
        )
        pending_folders = listings[-1].where("is_folder").select("name")
        pending_count = pending_folders.count()
    return reduce(DataFrame.union, listings).where("NOT is_folder").drop("is_folder")


def _walk(
    files: fs.FileSystem, root: str, folders: Iterator[bytes]
) -> Iterator[_Entry]:
    list_entries = (
        _list_local_entries
        if isinstance(files, fs.LocalFileSystem)
        else partial(_list_remote_entries, files)
    )
    queued_folders: list[bytes] = []
    for folder in chain(folders, queued_folders):
        try:
            for entry in list_entries(root, folder):
                if entry.is_folder and len(queued_folders) < _FOLDERS_PER_TASK:
                    queued_folders.append(entry.name)
                else:
                    yield entry
        except (OSError, UnicodeError):
            if not folder:
                raise
            yield _Entry(folder)


def _list_local_entries(root: str, folder: bytes) -> Iterator[_Entry]:
    """List a directory with `os.scandir`, which, unlike PyArrow, is lazy and supports names in any encoding."""
    with os.scandir(os.path.join(os.fsencode(root), folder)) as dir_entries:
        for dir_entry in dir_entries:
            name = os.path.join(folder, dir_entry.name)
            try:
                entry = _Entry(
                    name,
                    dir_entry.stat().st_size if dir_entry.is_file() else None,
                    dir_entry.is_dir(),
                )
            except OSError:
                entry = _Entry(name)
            yield entry


def _list_remote_entries(
    files: fs.FileSystem, root: str, folder: bytes
) -> Iterator[_Entry]:
    for file_info in files.get_file_info(
        fs.FileSelector(f"{root}/{folder.decode()}".rstrip("/"))
    ):
        yield _Entry(
            file_info.path[len(root) + 1 :].encode(),
            file_info.size,
            file_info.type == fs.FileType.Directory,
        )


def read_tree(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read the `path`, `size_bytes` and full `body` of every file under a directory.

    Unreadable files have a null `body`. Non-UTF-8 bytes in file names are backslash-escaped.
    """
    location = Folder(spark, location).location
    schema = pa.schema(
        {"path": pa.string(), "size_bytes": pa.int64(), "body": pa.binary()}
    )

    def read_files(batches: Batches) -> Batches:
        filesystem, root = open_location(location)
        rows, buffered_bytes = [], 0
        for entry in (_Entry(**row) for batch in batches for row in batch.to_pylist()):
            path = decode_object_path(entry.name.decode(errors="backslashreplace"))
            body = (
                None
                if entry.size_bytes is None
                else _read_body(filesystem, f"{root}/{os.fsdecode(entry.name)}")
            )
            rows.append({"path": path, "size_bytes": entry.size_bytes, "body": body})
            if (
                buffered_bytes := buffered_bytes + len(path) + len(body or b"")
            ) >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    listing = list_tree(spark, location)
    file_count, total_bytes = listing.selectExpr(
        "count(*)", "coalesce(sum(size_bytes), 0)"
    ).first()
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        file_count // _FILES_PER_TASK,
        total_bytes // _BYTES_PER_TASK,
    )
    return listing.repartition(num_tasks, "name").mapInArrow(
        read_files, from_arrow_schema(schema)
    )


def _read_body(files: fs.FileSystem, name: str) -> bytes | None:
    try:
        with (
            open(name, "rb")
            if isinstance(files, fs.LocalFileSystem)
            else files.open_input_file(name)
        ) as stream:
            return stream.read()
    except OSError:
        return None
