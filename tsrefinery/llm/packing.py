"""Packing documents into training sequences of a fixed length, in document order.

The ids of consecutive documents form one stream.  A dynamic programme chooses where to cut
it: at the end of a document for free, after a sentence for a small price, elsewhere for a
larger one.  It minimises padding plus these prices.  The best previous cut of every place lies
in a sliding window one sequence long, which a monotone queue keeps at a constant cost.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tsrefinery.llm.tokens import PieceEncoder, ids_crc32, piece_encoder, tokenizer_path, with_end

#: Price, in tokens of padding, of a cut after a sentence and of one inside a sentence.
SENTENCE_CUT, INNER_CUT = 4, 16
#: A sentence may be cut at every so many tokens.
INNER_STEP = 64
#: Ids whose cuts are chosen together; it bounds the memory of a task.
STREAM_IDS = 1 << 20
#: Texts encoded together.
TEXTS = 250

PIECES = """doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"""


def best_cuts(places: np.ndarray, prices: np.ndarray, length: int) -> list[int]:
    """Places where sequences end, minimising padding to `length` plus prices.

    `places` ascend from 0, with gaps of at most `length`; the last one always ends a sequence.
    """
    cost, previous = [0] * len(places), [0] * len(places)
    window: deque[tuple[int, int, int]] = deque([(0, 0, 0)])  # cost + place, ascending; place; its index
    at_list, price_list = places.tolist(), prices.tolist()
    for j in range(1, len(at_list)):
        at = at_list[j]
        while window[0][1] < at - length:
            window.popleft()
        least, _, previous[j] = window[0]
        cost[j] = least + length - at + price_list[j]
        reach = cost[j] + at
        while window and window[-1][0] >= reach:
            window.pop()
        window.append((reach, at, j))
    cuts, j = [], len(at_list) - 1
    while j:
        cuts.append(at_list[j])
        j = previous[j]
    return cuts[::-1]


@lru_cache(maxsize=2)
def sentence_ends(path: str) -> np.ndarray:
    """For each id of a tokenizer, whether its string ends a sentence or a line."""
    tokenizer = piece_encoder(path).tokenizer
    strings = [tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())]
    return np.array([s.endswith((".", "!", "?", "\n")) for s in strings])


def _cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream of ids may be cut, and the price of each place."""
    prices = np.full(len(ids) + 1, -1, np.int64)
    prices[1:][ends_sentence[ids]] = SENTENCE_CUT
    prices[doc_ends] = 0
    prices[0], prices[-1] = 0, max(prices[-1], 0)
    places = np.flatnonzero(prices >= 0)
    gaps = np.diff(places)
    extra = np.repeat(places[:-1], (gaps - 1) // INNER_STEP)
    first = np.repeat(np.cumsum((gaps - 1) // INNER_STEP) - (gaps - 1) // INNER_STEP, (gaps - 1) // INNER_STEP)
    inner = extra + (np.arange(len(extra)) - first + 1) * INNER_STEP
    prices[inner] = INNER_CUT
    places = np.flatnonzero(prices >= 0)
    return places, prices[places]


def pack_documents(
    docs: DataFrame, length: int, tokenizer: str, end_id: int, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the ids of every whole `text` of `docs`, each document followed by `end_id`, into sequences.

    Returns a row per piece of a document: doc_id, start (ids of the document before the piece),
    length, ids_crc32, doc_tokens (ids of the whole document), sequence_id and offset (of the
    piece in its sequence).  Each id lies in one piece.  A sequence is padded to `length` unless
    its own length is a power of two; the stream that a task has left over at its end becomes
    sequences of such lengths.  A NULL text counts as empty: its piece is the end id.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(
        partial(_pieces, length=length, tokenizer=tokenizer, folder=tokenizer_dir, end_id=end_id), PIECES
    )


def _pieces(
    batches: Iterator[pa.RecordBatch], length: int, tokenizer: str, folder: str | None, end_id: int
) -> Iterator[pa.RecordBatch]:
    path = tokenizer_path(tokenizer, folder)
    encoder, ends_sentence = piece_encoder(path), sentence_ends(path)
    packer = _Packer(length, ends_sentence, TaskContext.get().partitionId() << 40)
    for batch in batches:
        for doc_ids, ids, lengths in _portions(batch, encoder, end_id):
            yield packer.add(ids, doc_ids, lengths)
    yield packer.finish()


def _portions(
    batch: pa.RecordBatch, encoder: PieceEncoder, end_id: int
) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Documents of a batch with their ids, as many together as have STREAM_IDS ids, or one that has more."""
    ids, lengths, row = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    for at in range(0, len(batch), TEXTS):
        new_ids, new_lengths = with_end(*encoder.encode(batch["text"].slice(at, TEXTS).to_pylist()), end_id)
        ids, lengths = np.concatenate([ids, new_ids]), np.concatenate([lengths, new_lengths])
        while len(lengths):
            upto = np.cumsum(lengths)
            n = max(1, int(np.searchsorted(upto, STREAM_IDS, side="right")))
            if n == len(lengths) and row + n < len(batch):
                break  # the next texts may belong to it
            yield batch["doc_id"].slice(row, n).to_pylist(), ids[: upto[n - 1]], lengths[:n]
            ids, lengths, row = ids[upto[n - 1] :], lengths[n:], row + n


class _Packer:
    """Packs the stream of one task; holds back the end of what it has seen until more follows."""

    def __init__(self, length: int, ends_sentence: np.ndarray, first_sequence: int):
        self.length, self.ends_sentence, self.sequence = length, ends_sentence, first_sequence
        self.ids = np.zeros(0, np.uint32)
        self.doc_ids: list[int | None] = []
        self.doc_tokens = np.zeros(0, np.int64)
        self.done = 0  # ids of the first document held that are packed already

    def add(self, ids: np.ndarray, doc_ids: list[int | None], lengths: np.ndarray) -> pa.RecordBatch:
        self.ids = np.concatenate([self.ids, ids])
        self.doc_ids += doc_ids
        self.doc_tokens = np.concatenate([self.doc_tokens, lengths])
        ends = np.cumsum(self.doc_tokens) - self.done
        cuts = best_cuts(*_cut_places(self.ids, ends, self.ends_sentence), self.length)
        return self._take(cuts[:-2])  # the last two may change with what follows

    def finish(self) -> pa.RecordBatch:
        if not len(self.ids):
            return self._take([])
        ends = np.cumsum(self.doc_tokens) - self.done
        cuts = best_cuts(*_cut_places(self.ids, ends, self.ends_sentence), self.length)
        at, rest = (cuts[-2] if len(cuts) > 1 else 0), []
        while at < len(self.ids):
            at += 1 << ((len(self.ids) - at).bit_length() - 1)
            rest.append(at)
        return self._take(cuts[:-1] + rest)

    def _take(self, cuts: list[int]) -> pa.RecordBatch:
        """Rows of the pieces up to the last cut, which are then dropped from the stream."""
        doc_ends = np.cumsum(self.doc_tokens) - self.done
        total = cuts[-1] if cuts else 0
        bounds = np.unique(np.concatenate([[0], cuts, doc_ends[doc_ends < total]]).astype(np.int64))
        begins, ends = bounds[:-1], bounds[1:]
        doc = np.searchsorted(doc_ends, begins, side="right")
        sequence = np.searchsorted(np.array(cuts, np.int64), begins, side="right")
        starts = np.concatenate([[0], cuts]).astype(np.int64)
        doc_starts = doc_ends - self.doc_tokens
        out = pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array([self.doc_ids[d] for d in doc], pa.int64()),
                "start": pa.array(begins - doc_starts[doc], pa.int64()),
                "length": pa.array(ends - begins, pa.int64()),
                "ids_crc32": pa.array([ids_crc32(self.ids[a:b]) for a, b in zip(begins, ends)], pa.int64()),
                "doc_tokens": pa.array(self.doc_tokens[doc], pa.int64()),
                "sequence_id": pa.array(self.sequence + sequence, pa.int64()),
                "offset": pa.array(begins - starts[sequence], pa.int64()),
            }
        )
        self.sequence += len(cuts)
        kept = int(np.searchsorted(doc_ends, total, side="right"))
        self.done = total - int(doc_starts[kept]) if kept < len(doc_starts) else 0
        self.ids, self.doc_ids, self.doc_tokens = self.ids[total:], self.doc_ids[kept:], self.doc_tokens[kept:]
        return out
