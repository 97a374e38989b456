"""Batch small fixed-size records for an efficient shuffle.

Spark's per-row overhead exceeds the size of such a record, so each task packs all its records for
one destination (``route``) into a single row. More routes mean smaller payloads; the smallest skip
compression here to avoid per-payload overhead and rely on Spark's shuffle compression instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallychain.llm.batches import flatten_bytes, unflatten_bytes

SCHEMA = "route long, weight long, size long, payload binary"
_MIN_COMPRESSION_BYTES = 512


def pack(
    records: np.ndarray, routes: np.ndarray, weights: np.ndarray | None = None
) -> pa.Table:
    """Pack records into one row per route, with their total weight (by default their count)."""
    order = np.argsort(routes)
    unique_routes, starts = np.unique(routes[order], return_index=True)
    offsets = np.append(starts, len(order))
    cumulative_weights = (
        offsets if weights is None else np.append(0, np.cumsum(weights[order]))[offsets]
    )
    sizes = np.diff(offsets) * records.itemsize
    payloads = unflatten_bytes(
        records.take(order).view(np.uint8), offsets * records.itemsize
    )

    codec = pa.Codec("zstd", compression_level=1)
    should_compress = sizes >= _MIN_COMPRESSION_BYTES
    compressed = [
        codec.compress(payload.as_buffer(), asbytes=True)
        for payload in payloads.filter(should_compress)
    ]
    payloads = pc.replace_with_mask(
        payloads, should_compress, pa.array(compressed, payloads.type)
    )
    columns = [
        unique_routes.astype(np.int64),
        np.diff(cumulative_weights),
        sizes,
        payloads.cast(pa.binary()),
    ]
    return pa.table(columns, names=["route", "weight", "size", "payload"])


def unpack(packed: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    """Unpack all payloads into one array of records. Order is not preserved."""
    codec = pa.Codec("zstd")
    is_compressed = packed["size"].to_numpy() >= _MIN_COMPRESSION_BYTES
    uncompressed, _ = flatten_bytes(
        packed["payload"].filter(~is_compressed).combine_chunks()
    )
    compressed_columns = (
        packed[name].filter(is_compressed).to_pylist() for name in ("payload", "size")
    )
    return np.frombuffer(
        b"".join([uncompressed, *map(codec.decompress, *compressed_columns)]),
        record_dtype,
    )
