"""Encode text windows as packed records with a 128-bit digest to find duplicates across shards."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import run_bounds
from tickloom.llm.corpus import DOC_KEY
from tickloom.llm.texts import Texts

SPAN_COLUMNS = [*DOC_KEY, "start", "end"]
WINDOW_RECORD_DTYPE = np.dtype(
    [
        ("id", "i8"),
        ("variant", "i4"),
        ("start", "i4"),
        ("end", "i4"),
        ("digest", "u8", 2),
    ]
)


def build_digest_records(
    spans: Mapping[str, pa.Array], contents: Iterable[bytes]
) -> np.ndarray:
    """Build one record per window from its `SPAN_COLUMNS` values and the digest of its content."""
    digests = np.fromiter(
        (hashlib.blake2b(content, digest_size=16).digest() for content in contents),
        "V16",
    )
    windows = np.empty(len(digests), WINDOW_RECORD_DTYPE)
    windows["digest"] = digests.view(np.uint64).reshape(-1, 2)
    for name in SPAN_COLUMNS:
        windows[name] = spans[name]
    return windows


def split_first_and_duplicates(
    windows: np.ndarray, include_same_document: bool
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the records at each digest's first occurrence, and the `SPAN_COLUMNS` of the remaining duplicates."""
    windows = windows[windows["digest"][:, 0].argsort()]
    group_sizes = np.diff(run_bounds(windows["digest"][:, 0]))
    is_unique = (group_sizes == 1).repeat(group_sizes)
    candidates = windows[~is_unique]
    candidates = candidates[
        np.lexsort(
            [
                candidates["start"],
                candidates["variant"],
                candidates["id"],
                *candidates["digest"].T,
            ]
        )
    ]
    digest_bounds = run_bounds(*candidates["digest"].T)
    locations = candidates[[*DOC_KEY, "start"] if include_same_document else DOC_KEY]
    is_duplicate = (
        locations != locations[digest_bounds[:-1].repeat(np.diff(digest_bounds))]
    )
    return np.concatenate([windows[is_unique], candidates[~is_duplicate]]), {
        name: candidates[name][is_duplicate] for name in SPAN_COLUMNS
    }


def pack_into_buckets(windows: np.ndarray, buckets: int) -> dict[str, pa.Array]:
    """Partition records by digest and return one row per non-empty `bucket`, with its records `packed` as bytes."""
    bucket_ids = (windows["digest"][:, 0] % np.uint64(buckets)).view(np.int64)
    order = bucket_ids.argsort()
    bounds = run_bounds(bucket_ids[order])
    packed = Texts(windows[order].view(np.uint8), bounds * WINDOW_RECORD_DTYPE.itemsize)
    return {
        "bucket": pa.array(bucket_ids[order[bounds[:-1]]]),
        "packed": packed.to_arrow(),
    }


def unpack_records(packed: pa.ChunkedArray) -> np.ndarray:
    """Deserialize the records packed by `pack_into_buckets`."""
    return np.frombuffer(b"".join(packed.to_pylist()), WINDOW_RECORD_DTYPE)
