"""Static range asymmetric numeral system (rANS) coder (Duda 2013) with interleaved lanes (Giesen 2014).

Token ``i`` of a block is assigned to lane ``i mod lanes``. Each lane has a 64-bit state and all lanes share one stream
of 32-bit words, so a single vectorized operation advances every lane. Block layout, with all integers little-endian::

    header       magic "rANS", CRC-32 of the frequency table, token count (64 bits), lane count, steps per segment
    checkpoints  per segment: stream offset (64 bits), CRC-32 of its ids, state of each lane
    stream       32-bit words
    trailer      CRC-32 of all preceding bytes

Each block can be decoded independently given the frequency table, and each segment given its checkpoint.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_MAGIC = b"rANS"
_HEADER = struct.Struct("<4sIQII")
_TRAILER = struct.Struct("<I")
_WORD_BITS = np.uint64(32)
_MIN_STATE = np.uint64(1 << 31)
_STEPS_PER_SEGMENT = 512
_MAX_LANES = 1024


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to integer frequencies that sum to a power of two. Every nonzero count maps to at least 1."""
    is_present = counts > 0
    n_present = int(is_present.sum())
    if not n_present:
        return np.zeros(len(counts), np.int64)
    total = 1 << max(16, n_present.bit_length() + 5)
    scaled_counts = counts / counts.sum() * (total - n_present)
    frequencies = scaled_counts.astype(np.int64) + is_present
    remainder_order = np.argsort(
        np.where(is_present, -(scaled_counts % 1), 1), kind="stable"
    )
    frequencies[remainder_order[: total - frequencies.sum()]] += 1
    return frequencies


class RansCoder:
    """Encodes and decodes blocks of token ids using a frequency table from :func:`scale_counts`."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies.astype("<u8")
        self._first_slots = np.cumsum(self._frequencies) - self._frequencies
        self._bits = np.uint64(max(int(frequencies.sum()).bit_length() - 1, 0))
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self._id_of_slot = np.repeat(ids, frequencies)
        self._table_checksum = zlib.crc32(self._frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ``ids`` as one block. They are encoded in reverse so that they decode in their original order."""
        if not self._frequencies[ids].all():
            raise ValueError("an id has no frequency")
        n_lanes = min(_MAX_LANES, len(ids) // (2 * _STEPS_PER_SEGMENT) + 1)
        segment_size = n_lanes * _STEPS_PER_SEGMENT
        checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(n_lanes))
        states = np.full(n_lanes, _MIN_STATE)
        words = []
        n_written = 0
        renorm_shift = np.uint64(63) - self._bits
        for start in reversed(range(0, len(ids), n_lanes)):
            step_ids = ids[start : start + n_lanes].astype(np.intp)
            active_states = states[: len(step_ids)]
            frequencies = self._frequencies[step_ids]
            renorm_lanes = (active_states >> renorm_shift >= frequencies).nonzero()[0]
            words.append(active_states[renorm_lanes].astype("<u4"))
            n_written += len(renorm_lanes)
            active_states[renorm_lanes] >>= _WORD_BITS
            quotients, remainders = np.divmod(active_states, frequencies)
            active_states[:] = (
                (quotients << self._bits) + remainders + self._first_slots[step_ids]
            )
            if start % segment_size == 0:
                checkpoints[start // segment_size] = (
                    n_written,
                    zlib.crc32(ids[start : start + segment_size].astype("<u4")),
                    states,
                )
        checkpoints["position"] = n_written - checkpoints["position"]
        header = _HEADER.pack(
            _MAGIC, self._table_checksum, len(ids), n_lanes, _STEPS_PER_SEGMENT
        )
        body = b"".join([header, checkpoints.tobytes(), *reversed(words)])
        return body + _TRAILER.pack(zlib.crc32(body))

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, decoding only the segments that overlap that range.

        Raises :class:`CorruptBlockError` if the block fails validation.
        """
        body = memoryview(block)[: -_TRAILER.size]
        if (
            len(body) < _HEADER.size
            or _TRAILER.pack(zlib.crc32(body)) != block[-_TRAILER.size :]
        ):
            raise CorruptBlockError("the block's checksum is wrong")
        magic, table_checksum, n_tokens, n_lanes, steps_per_segment = (
            _HEADER.unpack_from(body)
        )
        if (magic, table_checksum) != (_MAGIC, self._table_checksum):
            raise CorruptBlockError(
                "the block wasn't written with this frequency table"
            )
        segment_size = n_lanes * steps_per_segment
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(n_lanes), -(-n_tokens // segment_size), _HEADER.size
        )
        stream = np.frombuffer(body, "<u4", offset=_HEADER.size + checkpoints.nbytes)

        stop = n_tokens if stop is None else stop
        start_segment = start // segment_size
        stop_segment = -(-stop // segment_size)
        ids = np.empty(
            min(stop_segment * segment_size, n_tokens) - start_segment * segment_size,
            "<u4",
        )
        for i, checkpoint in enumerate(checkpoints[start_segment:stop_segment]):
            self._decode_segment(
                stream, checkpoint, ids[i * segment_size : (i + 1) * segment_size]
            )
        return ids[
            start - start_segment * segment_size : stop - start_segment * segment_size
        ]

    def _decode_segment(
        self, stream: np.ndarray, checkpoint: np.void, ids: np.ndarray
    ) -> None:
        states = checkpoint["states"].copy()
        position = int(checkpoint["position"])
        mask = (np.uint64(1) << self._bits) - np.uint64(1)
        for start in range(0, len(ids), len(states)):
            active_states = states[: len(ids) - start]
            slots = active_states & mask
            step_ids = self._id_of_slot[slots.view(np.int64)].astype(np.intp)
            ids[start : start + len(step_ids)] = step_ids
            active_states[:] = (
                self._frequencies[step_ids] * (active_states >> self._bits)
                + slots
                - self._first_slots[step_ids]
            )
            renorm_lanes = (active_states < _MIN_STATE).nonzero()[0]
            active_states[renorm_lanes] = (
                active_states[renorm_lanes] << _WORD_BITS
                | stream[position : position + len(renorm_lanes)]
            )
            position += len(renorm_lanes)
        if zlib.crc32(ids) != checkpoint["checksum"]:
            raise CorruptBlockError("a segment's checksum is wrong")


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<u8"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )
