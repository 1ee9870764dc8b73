"""Read and write token files in the Zstandard seekable format, with one independent frame per document.

    frames      one per document, holding its token ids as little-endian unsigned integers
    index       a skippable frame: the bytes per token id (1 byte), then each frame's doc_id (8 bytes)
    seek table  a skippable frame: for every frame above, its compressed size, its uncompressed size, and the low
                32 bits of its content's XXH64 (4 bytes each); then the frame count, a descriptor and a magic number

Any Zstandard tool can decompress a file to the raw stream of token ids.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Zstandard seekable format constants, and the skippable-frame magic number that identifies the index.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_INDEX_MAGIC = 0x184D2A50
_SKIPPABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"

_READ_BYTES = 8 << 20


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum verification."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


class TokenFileWriter:
    """Writes documents to a stream, using ``bytes_per_token`` per token id. Add them in ascending ``doc_id`` order."""

    def __init__(self, stream: BinaryIO, bytes_per_token: int):
        self._stream = stream
        self._packer = zstandard.ZstdCompressor(level=1)
        self._index = bytearray([bytes_per_token])
        self._entries = bytearray()

    def add(self, doc_id: int, token_ids: bytes) -> None:
        """Append one document's frame."""
        self._stream.write(frame := self._packer.compress(token_ids))
        self._index += struct.pack("<q", doc_id)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(token_ids), _checksum(token_ids)
        )

    def finish(self) -> None:
        """Append the index and the seek table."""
        index = _build_skippable_frame(_INDEX_MAGIC, self._index)
        entries = self._entries + struct.pack(_ENTRY, len(index), 0, _checksum(b""))
        footer = struct.pack(
            _FOOTER,
            len(entries) // struct.calcsize(_ENTRY),
            _HAS_CHECKSUMS,
            _FOOTER_MAGIC,
        )
        self._stream.write(
            index + _build_skippable_frame(_SEEK_TABLE_MAGIC, entries + footer)
        )


class TokenFileReader:
    """Loads the index and seek table from a seekable stream once, then reads frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_start = stream.seek(0, 2) - struct.calcsize(_FOOTER)
        num_frames, descriptor, magic = struct.unpack(
            _FOOTER, self._bytes(footer_start, struct.calcsize(_FOOTER))
        )
        if (descriptor, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptTokenFileError("The file does not end in a seek table")
        table_size = num_frames * struct.calcsize(_ENTRY)
        entries = np.frombuffer(
            self._bytes(footer_start - table_size, table_size), "<u4"
        ).reshape(num_frames, -1)
        self._starts = [0, *np.cumsum(entries[:, 0]).tolist()]
        self._checksums = entries[:, 2].tolist()
        index = self._bytes(self._starts[-2], int(entries[-1, 0]))[
            struct.calcsize(_SKIPPABLE_HEADER) :
        ]
        self._id_type = f"<u{index[0]}"
        self.doc_ids = np.frombuffer(index[1:], "<i8")

    def find(self, doc_id: int) -> list[np.ndarray]:
        """Return the token ids of every frame with this ``doc_id``."""
        start_frame, end_frame = (
            np.searchsorted(self.doc_ids, doc_id, side) for side in ("left", "right")
        )
        return list(self.frames(start_frame, end_frame))

    def frames(self, start_frame: int, end_frame: int) -> Iterator[np.ndarray]:
        """Yield the checksum-verified token ids of a range of frames, coalescing adjacent reads."""
        decompressor = zstandard.ZstdDecompressor()
        buffer = b""
        buffer_offset = 0
        for frame in range(start_frame, end_frame):
            start, stop = self._starts[frame : frame + 2]
            if stop > buffer_offset + len(buffer):
                read_size = max(
                    stop - start, min(_READ_BYTES, self._starts[end_frame] - start)
                )
                buffer = self._bytes(start, read_size)
                buffer_offset = start
            try:
                token_ids = decompressor.decompress(
                    buffer[start - buffer_offset : stop - buffer_offset]
                )
            except zstandard.ZstdError as error:
                raise CorruptTokenFileError(
                    f"Document {self.doc_ids[frame]} cannot be decompressed"
                ) from error
            if _checksum(token_ids) != self._checksums[frame]:
                raise CorruptTokenFileError(
                    f"Document {self.doc_ids[frame]} differs from its checksum"
                )
            yield np.frombuffer(token_ids, self._id_type)

    def _bytes(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptTokenFileError("The file is too short for its seek table")
        self._stream.seek(offset)
        return self._stream.read(size)
