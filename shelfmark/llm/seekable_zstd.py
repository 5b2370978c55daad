"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard tool can decompress the whole file.
"""

from __future__ import annotations

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# The format's magic numbers, and the descriptor flag indicating that seek table entries end with a checksum.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_FOOTER_FORMAT = "<IBI"


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. Records are never split across frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._frame, self._entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self._frame += record
        return len(self._entries), len(self._frame) - len(record)

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack("<II", _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._file.write(compressed)
            self._entries.append(struct.pack("<II", len(compressed), len(self._frame)))
            self._frame = bytearray()


class SeekableReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = file.seek(-struct.calcsize(_FOOTER_FORMAT), os.SEEK_END)
        n_frames, descriptor, magic = struct.unpack(_FOOTER_FORMAT, file.read())
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file does not end in a seek table.")
        entry_bytes = 12 if descriptor & _CHECKSUM_FLAG else 8
        file.seek(footer_start - n_frames * entry_bytes)
        seek_table = file.read(n_frames * entry_bytes)
        compressed_sizes = (
            struct.unpack_from("<I", seek_table, i * entry_bytes)[0]
            for i in range(n_frames)
        )
        self._starts = list(accumulate(compressed_sizes, initial=0))

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        self._file.seek(self._starts[index])
        return self._decompressor.decompress(
            self._file.read(self._starts[index + 1] - self._starts[index])
        )
