"""In how many sets of a corpus each 64-bit hash is, counted and handed back in compressed runs.

Sorted runs of hashes differ little from one to the next, so a run takes far less room than a row
for each hash.  Hashes are counted by their first 40 bits: two that share these count together,
which makes them look a little commoner but the same to every set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BITS = 40


def _pack(columns: list[np.ndarray]) -> bytes:
    """Numbers of equal count, compressed byte by byte: their high bytes are mostly 0."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def _unpack(packed: bytes, size: int, types: list[type]) -> list[np.ndarray]:
    widths = [np.dtype(t).itemsize for t in types]
    planes = np.frombuffer(pa.decompress(packed, size * sum(widths), codec="zstd", asbytes=True), np.uint8)
    parts = np.split(planes.reshape(-1, size), np.cumsum(widths)[:-1])
    return [np.ascontiguousarray(part.T).view(t).ravel() for part, t in zip(parts, types)]


def _places(sets: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(sets or [np.zeros(0, np.uint64)]) >> np.uint64(64 - BITS)


def pack_tallies(sets: list[np.ndarray], ranges: int) -> list[dict]:
    """How many of `sets` have each hash, as a run for each of `ranges` equal ranges of hashes."""
    places, times = np.unique(_places(sets), return_counts=True)
    if not len(places):
        return []
    of_range = (places.astype(float) * (ranges / 2.0**BITS)).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(of_range)) + 1])
    runs = []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(places)]):
        steps = np.diff(places[start:end], prepend=np.uint64(0))
        packed = _pack([steps, times[start:end].astype(np.uint32)])
        runs.append({"range": int(of_range[start]), "size": end - start, "packed": packed})
    return runs


def spread_levels(runs: pa.Table) -> pa.Table:
    """Add up the runs of one range, and tell each bundle how common its hashes are.

    Levels are eight times the binary logarithm of the count: 0 means that no other set has the hash.
    """
    sizes = runs["size"].to_pylist()
    parts = [_unpack(packed, size, [np.uint64, np.uint32]) for packed, size in zip(runs["packed"].to_pylist(), sizes)]
    own = np.unique(np.concatenate([np.cumsum(steps, dtype=np.uint64) for steps, _ in parts]), return_inverse=True)[1]
    counts = np.bincount(own, np.concatenate([times for _, times in parts]))
    levels = np.minimum(8 * np.log2(counts), 255).astype(np.uint8)[own]
    packed = [_pack([part]) for part in np.split(levels, np.cumsum(sizes)[:-1])]
    return pa.table({"bundle": runs["bundle"], "range": runs["range"], "size": runs["size"], "packed": pa.array(packed, pa.binary())})


def level_of_each(sets: list[np.ndarray], runs: pa.Table) -> list[np.ndarray]:
    """The levels of the hashes of each of `sets`, from what `spread_levels` told their bundle."""
    if not sets:
        return []
    rows = sorted(zip(*(runs[name].to_pylist() for name in ("range", "size", "packed"))))
    levels = np.concatenate([_unpack(packed, size, [np.uint8])[0] for _, size, packed in rows])
    return np.split(levels[np.unique(_places(sets), return_inverse=True)[1]], np.cumsum([*map(len, sets)])[:-1])
