"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Lower-cases A-Z and makes every white-space character a space, byte by byte.
PLAIN = bytes(32 if b in b" \t\n\x0b\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACE = 32

#: Bytes hashed together.
PORTION = 1 << 18

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """FACTOR and its inverse, each to the powers from 0 on, modulo 2**64."""
    up, down = np.full(length, FACTOR, np.uint64), np.full(length, INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(plain: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of bytes in which only spaces separate words."""
    hashes, places, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(plain):
        end = len(plain)
        if end - at > PORTION:
            end = plain.rfind(b" ", at, at + PORTION) + 1 or (plain.find(b" ", at + PORTION) + 1 or len(plain))
        data = np.frombuffer(plain, np.uint8, end - at, at)
        up, down = _powers(1 << max(len(data) - 1, 1).bit_length())
        in_word = np.concatenate([[False], data != SPACE, [False]])
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[::2], edges[1::2]
        upto = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64)])
        hashes.append(mix((upto[ends] - upto[starts]) * down[starts]))
        places.append(starts + at)
        at = end
    return np.concatenate(hashes), np.concatenate(places)


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, in ascending order of their hashes.

    A text with fewer than `words` words has its whole sequence as one; without words it has none.
    """
    for group in _groups(texts):
        yield from _sets_of_group(group, words)


def word_counts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of the distinct words of each text, ascending, and how often each comes."""
    for group in _groups(texts):
        hashes, places = word_hashes(b" ".join(group))
        ends = np.searchsorted(places, np.cumsum([len(plain) + 1 for plain in group]))
        for own in np.split(hashes, ends[:-1]):
            yield np.unique(own, return_counts=True)


def _groups(texts: list[str | None]) -> Iterator[list[bytes]]:
    """Texts as plain bytes, in groups of about PORTION bytes."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass").translate(PLAIN))
        size += len(group[-1])
        if size > PORTION:
            yield group
            group, size = [], 0
    if group:
        yield group


def _sets_of_group(group: list[bytes], words: int) -> Iterator[np.ndarray]:
    hashes, places = word_hashes(b" ".join(group))
    ends = np.searchsorted(places, np.cumsum([len(plain) + 1 for plain in group]))
    shingles = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for k in range(words):
        shingles = shingles * np.uint64(FACTOR) + hashes[k : k + len(shingles)]
    shingles = mix(shingles)
    start = 0
    for end in ends.tolist():
        if end - start >= words:
            yield np.unique(shingles[start : end - words + 1])
        elif end > start:
            short = np.array([end - start], np.uint64)
            for at in range(start, end):
                short = mix(short * np.uint64(FACTOR) + hashes[at : at + 1])
            yield short
        else:
            yield np.zeros(0, np.uint64)
        start = end
