"""Files of independent zstandard frames that can be read one document at a time.

Layout: one frame per document, a last frame with the documents' keys as a
JSON list, then the seek table of zstandard's seekable format, which is a
skippable frame of (compressed size, size, checksum) per frame and a footer.
Any zstandard decoder reads the file from start to end as well.
"""

from __future__ import annotations

import io
import json
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import xxhash
import zstandard

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUMS = 0x80

_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FOOTER = struct.Struct("<IBI")


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write(out: io.IOBase, documents: Iterable[tuple[object, bytes]], level: int = 3) -> int:
    """Write ``(key, content)`` pairs; returns the number of documents."""
    packer = zstandard.ZstdCompressor(level=level)
    keys, table = [], bytearray()

    def frame(data: bytes) -> None:
        packed = packer.compress(data)
        table.extend(struct.pack("<III", len(packed), len(data), _checksum(data)))
        out.write(packed)

    for key, data in documents:
        keys.append(key)
        frame(data)
    frame(json.dumps(keys).encode())
    footer = _FOOTER.pack(len(table) // _ENTRY.itemsize, CHECKSUMS, SEEKABLE_MAGIC)
    out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)))
    out.write(table)
    out.write(footer)
    return len(keys)


class Reader:
    """Documents of one file by position; only the frames asked for are read."""

    def __init__(self, file: io.IOBase):
        self.file = file
        end = file.seek(0, io.SEEK_END)
        file.seek(end - _FOOTER.size)
        n, flags, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != CHECKSUMS:
            raise ValueError("not a seekable file with checksums")
        file.seek(end - _FOOTER.size - n * _ENTRY.itemsize)
        self.table = np.frombuffer(file.read(n * _ENTRY.itemsize), dtype=_ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.table["packed"], dtype=np.int64)])
        self.sizes = self.table["size"][:-1].astype(np.int64)
        self.keys = json.loads(self._frame(n - 1))

    def __len__(self) -> int:
        return len(self.sizes)

    def _frame(self, i: int) -> bytes:
        self.file.seek(int(self.starts[i]))
        packed = self.file.read(int(self.table["packed"][i]))
        size = int(self.table["size"][i])
        data = zstandard.ZstdDecompressor().decompress(packed, max_output_size=size) if size else b""
        if _checksum(data) != self.table["checksum"][i]:
            raise ValueError(f"frame {i} does not match its checksum")
        return data

    def read(self, i: int) -> bytes:
        if not 0 <= i < len(self):
            raise IndexError(i)
        return self._frame(i)

    def __iter__(self) -> Iterator[tuple[object, bytes]]:
        return ((key, self.read(i)) for i, key in enumerate(self.keys))
