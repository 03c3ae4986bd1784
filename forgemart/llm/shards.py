"""Shard file format: an index followed by consecutive documents encoded with Stream VByte.

All integers are little-endian.

    header   "SVB1", CRC-32 of everything after the header (uint32), document count (uint64)
    index    per document: id, token count, data size in bytes (int64 each)
    control  the control bytes of all documents
    data     the data bytes of all documents

Each document is zero-padded to a group boundary so it can be decoded independently.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgemart.llm import vbyte
from forgemart.llm.arrays import offsets, slice_by_size

MAGIC = b"SVB1"
TOKENS_PER_BATCH = 1 << 18
_HEADER = "<4sIQ"


def encode_documents(
    values: np.ndarray, counts: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Encode ``values`` as control and data bytes per document, given the lengths in ``counts``."""
    padded = np.insert(
        values, np.repeat(offsets(counts)[1:], -counts % vbyte.GROUP_SIZE), 0
    )
    control, data = vbyte.encode(padded)
    group_offsets = _group_offsets(counts)
    return _split_byte_stream(control, group_offsets), _split_byte_stream(
        data, offsets(vbyte.DATA_SIZES[control])[group_offsets]
    )


def pack_shard(documents: pa.Table) -> bytes:
    """Serialize rows of ``id``, ``n_tokens``, ``control`` and ``data`` into a shard."""
    index = [
        documents["id"],
        documents["n_tokens"],
        pc.binary_length(documents["data"]),
    ]
    streams = documents["control"].to_pylist() + documents["data"].to_pylist()
    body = b"".join([np.column_stack(index).astype("<i8").tobytes(), *streams])
    return struct.pack(_HEADER, MAGIC, zlib.crc32(body), len(documents)) + body


def unpack_shard(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Decode a shard, yielding batches of (document ids, value counts, concatenated values)."""
    magic, checksum, n_docs = struct.unpack_from(_HEADER, content)
    body = np.frombuffer(content, np.uint8, offset=struct.calcsize(_HEADER))
    if magic != MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("Not a token shard, or a damaged one")
    index = np.frombuffer(body, "<i8", 3 * n_docs).reshape(-1, 3)
    doc_ids, counts, data_sizes = index.T
    group_offsets = _group_offsets(counts)
    data_offsets = offsets(data_sizes)
    control, data = np.split(body[index.nbytes :], [group_offsets[-1]])
    for rows in slice_by_size(counts, TOKENS_PER_BATCH):
        padded = vbyte.decode(
            control[group_offsets[rows.start] : group_offsets[rows.stop]],
            data[data_offsets[rows.start] : data_offsets[rows.stop]],
        )
        starts = vbyte.GROUP_SIZE * (group_offsets[rows] - group_offsets[rows.start])
        values = [
            padded[start : start + count] for start, count in zip(starts, counts[rows])
        ]
        yield doc_ids[rows], counts[rows], np.concatenate(values)


def _group_offsets(counts: np.ndarray) -> np.ndarray:
    return offsets(-(-counts // vbyte.GROUP_SIZE))


def _split_byte_stream(stream: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(stream)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)
