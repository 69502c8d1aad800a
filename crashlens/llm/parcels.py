"""Batch small records for shuffling into compressed envelope rows, one per destination group."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crashlens.llm.arrays import stable_argsort, is_run_start

ENVELOPE_SCHEMA = "address int, kind string, n_bytes long, payload binary"
_ENVELOPE_ARROW_SCHEMA = pa.schema(
    {
        "address": pa.int32(),
        "kind": pa.string(),
        "n_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class RecordCodec:
    """Serializer for one record type. Envelopes of different types can share a shuffle."""

    kind: str
    schema: pa.Schema

    def records(self, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        return pa.record_batch(columns).cast(self.schema)

    def pack(self, records: pa.RecordBatch, addresses: np.ndarray) -> pa.RecordBatch:
        """Serialize records to ``ENVELOPE_SCHEMA`` rows, preserving order within each address."""
        order = stable_argsort(addresses)
        records, addresses = records.take(order), addresses[order]
        starts = np.flatnonzero(is_run_start(addresses))
        buffers = [
            records[start:stop].serialize()
            for start, stop in pairwise([*starts, len(order)])
        ]
        codec = pa.Codec("zstd")
        columns = [
            addresses[starts].astype(np.int32),
            [self.kind] * len(buffers),
            [buffer.size for buffer in buffers],
            [codec.compress(buffer, asbytes=True) for buffer in buffers],
        ]
        return pa.record_batch(columns, schema=_ENVELOPE_ARROW_SCHEMA)

    def open_each(self, envelopes: pa.Table) -> list[pa.RecordBatch]:
        matching = envelopes.filter(pc.equal(envelopes["kind"], self.kind))
        codec = pa.Codec("zstd")
        buffers = map(
            codec.decompress,
            matching["payload"].to_pylist(),
            matching["n_bytes"].to_pylist(),
        )
        return [pa.ipc.read_record_batch(buffer, self.schema) for buffer in buffers]

    def open(self, envelopes: pa.Table) -> pa.RecordBatch:
        return self.joined(self.open_each(envelopes))

    def joined(self, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.concat_batches(
            [pa.RecordBatch.from_pylist([], self.schema), *batches]
        )
