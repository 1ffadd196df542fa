"""Simple-8b word-aligned coding of unsigned integers, vectorised in both directions.

Each 64-bit word holds a 4-bit selector and as many values as fit its 60 payload bits at the
selector's width, from sixty 1-bit values to a single 60-bit one.  A larger value is an
escape: its word points into a list of plain 64-bit values.  Values are coded in blocks of
BLOCK that share no word, so that all blocks are packed, and any run of blocks is unpacked,
side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256

#: Values per word and bits per value of selectors 1 to 14; selector 0 marks an escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
LONGEST = 60


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs (0 needs none)."""
    steps = np.array([1 << b for b in range(61)], np.uint64)
    return np.searchsorted(steps, values, side="right").astype(np.uint8)


def _selectors(bits: np.ndarray) -> np.ndarray:
    """For each place of each block, the selector that packs most values starting there."""
    rows, places = len(bits), bits.shape[1] - LONGEST
    chosen = np.zeros((rows, places), np.uint8)
    widest, span = bits, 1  # widest[i] = most bits among the `span` values from i on
    for selector in range(len(COUNTS) - 1, 0, -1):
        count = int(COUNTS[selector])
        while span < count:
            step = min(span, count - span)
            widest = np.maximum(widest[:, : widest.shape[1] - step], widest[:, step:])
            span += step
        fits = widest[:, :places] <= WIDTHS[selector]
        if not fits.any():
            break
        np.copyto(chosen, np.uint8(selector), where=fits)
    return chosen


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the place of each block's first word, and the escaped values."""
    values = np.asarray(values, np.uint64)
    rows = -(-len(values) // BLOCK)
    padded = np.zeros((rows, BLOCK + LONGEST), np.uint64)  # zeros after a block cost no bits
    whole = np.zeros(rows * BLOCK, np.uint64)
    whole[: len(values)] = values
    padded[:, :BLOCK] = whole.reshape(rows, BLOCK)
    chosen = _selectors(_bits(padded))
    lengths = np.full(rows, BLOCK)
    if rows:
        lengths[-1] = len(values) - (rows - 1) * BLOCK
    block, place, at = [], [], np.zeros(rows, np.int64)
    active = np.arange(rows)
    while len(active):
        block.append(active)
        place.append(at[active])
        at[active] += COUNTS[chosen[active, at[active]]]
        active = active[at[active] < lengths[active]]
    block = np.concatenate(block) if block else np.zeros(0, np.int64)
    place = np.concatenate(place) if place else np.zeros(0, np.int64)
    order = np.argsort(block, kind="stable")
    block, place = block[order], place[order]
    selector = chosen[block, place] if len(block) else np.zeros(0, np.uint8)
    flat, first = padded.reshape(-1), block * padded.shape[1] + place
    words = selector.astype(np.uint64) << np.uint64(60)
    escapes = np.zeros(0, np.uint64)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        if s == 0:
            escapes = flat[first[own]]
            words[own] |= np.arange(len(own), dtype=np.uint64)
            continue
        packed, at = words[own], first[own]
        for k in range(COUNTS[s]):
            packed |= flat[at + k] << np.uint64(k * WIDTHS[s])
        words[own] = packed
    starts = np.searchsorted(block, np.arange(rows)).astype(np.uint32)
    return words, starts, escapes


def decode(words: np.ndarray, starts: np.ndarray, escapes: np.ndarray, length: int) -> np.ndarray:
    """The `length` values that `encode` packed."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(COUNTS[selector])])
    per_block = np.diff(starts.astype(np.int64), append=len(words))
    block = np.repeat(np.arange(len(starts)), per_block)
    place = before[:-1] - np.repeat(before[starts.astype(np.int64)], per_block) if len(words) else before[:-1]
    out = np.zeros((len(starts), BLOCK + LONGEST), np.uint64)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        if s == 0:
            out[block[own], place[own]] = escapes[(words[own] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            out[block[own], place[own] + k] = (words[own] >> np.uint64(k * WIDTHS[s])) & mask
    return out[:, :BLOCK].reshape(-1)[:length]
