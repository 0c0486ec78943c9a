"""Batch many small records into a few rows to reduce shuffle overhead.

With one Spark row per corpus byte, row overhead would far exceed the data size. Instead, a task
serializes its records into one compressed row per `address`, which Spark uses as the grouping key.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from placekin.llm.arrays import change_mask, record_batch

PAYLOAD_SCHEMA = "address bigint, payload binary"


def compress(records: np.ndarray) -> bytes:
    """Encode records as an 8-byte record count followed by zstd-compressed byte planes.

    Plane i holds byte i of every record.
    """
    planes = records.view(np.uint8).reshape(len(records), records.itemsize).T
    return len(records).to_bytes(8) + pa.compress(planes.ravel(), "zstd", asbytes=True)


def decompress(payload: bytes, dtype: np.dtype) -> np.ndarray:
    """Decode a payload produced by `compress` into an array of records."""
    count = int.from_bytes(payload[:8])
    planes = np.frombuffer(
        pa.decompress(payload[8:], count * dtype.itemsize, "zstd"), np.uint8
    )
    return planes.reshape(dtype.itemsize, count).T.ravel().view(dtype)


def serialize_records(addresses: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Serialize records in input order into one row per address. Addresses must be non-negative."""
    sort_keys = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    group_starts = np.flatnonzero(change_mask(sort_keys[order]))
    payloads = [
        compress(records.take(rows)) for rows in np.split(order, group_starts)[1:]
    ]
    distinct_addresses = addresses[order[group_starts]].astype(np.int64)
    return record_batch(
        address=distinct_addresses, payload=pa.array(payloads, pa.binary())
    )


def deserialize_records(rows: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Decompress every row's payload and return the records as a single array."""
    return concat_records(
        (decompress(payload.as_py(), dtype) for payload in rows["payload"]), dtype
    )


def concat_records(arrays: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Concatenate record arrays as raw bytes to avoid NumPy's field-by-field copy."""
    byte_views = (array.view(np.uint8) for array in arrays)
    return np.concatenate([np.zeros(0, np.uint8), *byte_views]).view(dtype)
