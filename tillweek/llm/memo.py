"""Fixed-memory memoization cache for millions of short byte strings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillweek.llm.arrays import flatten_bytes
from tillweek.llm.words import hash_spans

# A full cache uses 64 bytes per entry, compared with about 150 for a dict.
ENTRIES = 3 * 2**19
_KEY_BYTES_PER_ENTRY = 12
_RESULT_BYTES_PER_ENTRY = 32
_SLOTS_PER_ENTRY = 3


class _StringPool:
    """Byte strings stored in one fixed-size buffer. Index 0 is reserved for the empty string."""

    def __init__(self, max_strings: int, max_bytes: int) -> None:
        self._data = np.empty(max_bytes, np.uint8)
        self._bounds = np.zeros(max_strings + 1, np.int32)
        self.count = 1

    def has_room_for(self, strings: pa.Array) -> bool:
        free_bytes = len(self._data) - self._bounds[self.count]
        return (
            self.count + len(strings) < len(self._bounds)
            and len(flatten_bytes(strings)[0]) <= free_bytes
        )

    def extend(self, strings: pa.Array) -> None:
        (data, offsets), used_bytes = flatten_bytes(strings), self._bounds[self.count]
        self._data[used_bytes : used_bytes + len(data)] = data
        self._bounds[self.count : self.count + len(offsets)] = used_bytes + offsets
        self.count += len(strings)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        strings = pa.Array.from_buffers(pa.binary(), self.count, buffers)
        return strings.take(indices).cast(pa.large_binary())


class MemoCache:
    """Cache that calls ``compute`` only on misses and evicts all entries when full.

    Each key hashes to two slots. A hit requires the full stored key to match.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], list[bytes]], entries: int = ENTRIES
    ) -> None:
        self._compute = compute
        self._keys = _StringPool(entries, entries * _KEY_BYTES_PER_ENTRY)
        self._results = _StringPool(entries, entries * _RESULT_BYTES_PER_ENTRY)
        self._slots = np.zeros(entries * _SLOTS_PER_ENTRY, np.int32)

    def apply(self, keys: pa.Array) -> pa.Array:
        """Return the cached or computed result for each key. Each key must be non-empty."""
        data, offsets = flatten_bytes(keys)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        primary, secondary = hashes.view(np.uint32).reshape(-1, 2).T % len(self._slots)
        entry_ids = np.zeros(len(keys), np.int32)
        misses = np.arange(len(keys))
        for slots in (primary, secondary):
            candidates = self._slots[slots[misses]]
            is_hit = pc.equal(self._keys.take(candidates), keys.take(misses)).to_numpy(
                zero_copy_only=False
            )
            entry_ids[misses[is_hit]], misses = candidates[is_hit], misses[~is_hit]

        new_keys = keys.take(misses)
        cached = self._results.take(entry_ids)
        computed = pa.array(self._compute(new_keys.to_pylist()), pa.large_binary())
        if self._keys.has_room_for(new_keys) and self._results.has_room_for(computed):
            target_slots = np.where(
                self._slots[primary[misses]] == 0, primary[misses], secondary[misses]
            )
            self._slots[target_slots] = self._keys.count + np.arange(len(misses))
            self._keys.extend(new_keys)
            self._results.extend(computed)
        else:
            self._slots[:], self._keys.count, self._results.count = 0, 1, 1
        result_indices = np.arange(len(keys))
        result_indices[misses] = len(keys) + np.arange(len(misses))
        return pa.concat_arrays([cached, computed]).take(result_indices)
