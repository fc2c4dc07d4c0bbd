"""Batch small records to reduce the number of rows in a Spark shuffle.

All of a task's records for one destination address are packed into a single row, a *parcel*.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from moodtape.llm.arrays import find_runs

PACKET_SCHEMA = pa.schema(
    {
        "address": pa.int32(),
        "kind": pa.string(),
        "width": pa.int64(),
        "count": pa.int64(),
        "payload": pa.binary(),
    }
)

_ADDRESS_DTYPE = np.dtype("<i4")


class Letters(NamedTuple):
    """A batch of records of one message type, each a row of bytes with a destination address."""

    kind: str
    addresses: np.ndarray
    records: np.ndarray

    def parcels(self) -> pa.Table:
        sorted_keys = np.sort(
            self.addresses.astype(np.int64) << 32 | np.arange(len(self.addresses))
        )
        records = self.records.take(sorted_keys & 0xFFFFFFFF, axis=0)
        codec = pa.Codec("zstd")
        starts, counts = find_runs(sorted_keys >> 32)
        # Transpose to group bytes by their offset in the record, since similar bytes compress better.
        payloads = [
            codec.compress(records[start : start + count].T.ravel(), asbytes=True)
            for start, count in zip(starts.tolist(), counts.tolist())
        ]
        kinds = [self.kind] * len(starts)
        widths = [records.shape[1]] * len(starts)
        return pa.table(
            [sorted_keys[starts] >> 32, kinds, widths, counts, payloads],
            schema=PACKET_SCHEMA,
        )

    def via_relays(self, sender: int, group_size: int) -> "Letters":
        """Route the records for each group of ``group_size`` addresses via one relay in that group."""
        headers = (
            self.addresses.astype(_ADDRESS_DTYPE)
            .view(np.uint8)
            .reshape(-1, _ADDRESS_DTYPE.itemsize)
        )
        relays = self.addresses - self.addresses % group_size + sender % group_size
        return Letters(self.kind, relays, np.hstack([headers, self.records]))


def forwarded(parcels: pa.Table) -> pa.Table:
    """Repack the records received by a relay, using the destination addresses in their headers."""
    headers, records = np.hsplit(_decode_records(parcels), [_ADDRESS_DTYPE.itemsize])
    addresses = headers.copy().view(_ADDRESS_DTYPE).ravel()
    return Letters(parcels["kind"][0].as_py(), addresses, records).parcels()


class MessageType:
    """A named schema for fixed-width records, with fields declared as NumPy dtypes."""

    def __init__(self, kind: str, **fields):
        self.kind = kind
        self.dtype = np.dtype(list(fields.items()))

    def to(self, addresses: np.ndarray, **fields) -> Letters:
        records = np.empty(len(addresses), self.dtype)
        for name, values in fields.items():
            records[name] = values
        return Letters(
            self.kind, addresses, records.view(np.uint8).reshape(-1, records.itemsize)
        )

    def unpack(self, parcels: pa.Table) -> np.ndarray:
        """Decode the records of this message type from ``parcels``."""
        matching = parcels.filter(parcels["kind"].to_numpy() == self.kind)
        return (
            _decode_records(matching).ravel().view(self.dtype)
            if len(matching)
            else np.empty(0, self.dtype)
        )


def _decode_records(parcels: pa.Table) -> np.ndarray:
    codec = pa.Codec("zstd")
    width = parcels["width"][0].as_py()
    counts = parcels["count"].to_numpy()
    payloads = parcels["payload"].to_numpy()
    batches = [
        np.frombuffer(codec.decompress(payload, count * width), np.uint8)
        .reshape(width, count)
        .T
        for count, payload in zip(counts, payloads)
    ]
    return np.concatenate(batches, out=np.empty((counts.sum(), width), np.uint8))
