"""Token counts of whole texts without encoding most of their words.

Which vocabulary strings encode alone as one token is proved once by encoding the vocabulary
itself.  A piece of text that is such a string counts as one token; only the other pieces go
through the tokenizer's merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tsrefinery.llm.tokens import PieceEncoder, tokenizer_path


class PieceCounter(PieceEncoder):
    """Counts tokens; remembers the number of tokens of a piece instead of its ids."""

    def __init__(self, path: str):
        super().__init__(path)
        strings = [self.tokenizer.decode([i]) for i in range(self.tokenizer.get_vocab_size(with_added_tokens=False))]
        self.whole = self._single_tokens([*dict.fromkeys(s for s in strings if s and "�" not in s)])

    def _single_tokens(self, strings: list[str]) -> set[str]:
        """Those of `strings` that the tokenizer encodes alone as exactly one token."""
        return {string for string, length in zip(strings, self._ids_of(strings)[1]) if length == 1}

    def _learn(self, pieces: list[str]) -> None:
        lengths = np.ones(len(pieces), np.int64)
        rest = [k for k, piece in enumerate(pieces) if piece not in self.whole]
        lengths[rest] = self._ids_of([pieces[k] for k in rest])[1]
        self.ids = np.concatenate([self.ids, lengths.astype(np.uint32)])

    def _keep_first(self, n: int) -> None:
        lengths = self.ids[:n]
        super()._keep_first(n)
        self.ids = lengths

    def _look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        which, counts = self._numbers_of(texts)
        upto = np.concatenate([[0], np.cumsum(self.ids[which], dtype=np.int64)])
        return np.zeros(0, np.uint32), np.diff(upto[np.cumsum(counts)], prepend=0)


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """One counter per process and file."""
    return PieceCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, tokenizer_dir: str | None = None) -> DataFrame:
    """UTF-8 bytes and tokens of every whole `text` of `docs`, and whether they are over `limit`.

    Returns doc_id, n_bytes, n_tokens, over_limit, one row per row of `docs`.  NULL counts as
    empty; special tokens' strings inside a text count as the tokenizer takes them by default.
    """
    count = partial(_counts, tokenizer=tokenizer, folder=tokenizer_dir, limit=limit)
    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def _counts(
    batches: Iterator[pa.RecordBatch], tokenizer: str, folder: str | None, limit: int
) -> Iterator[pa.RecordBatch]:
    counter = piece_counter(tokenizer_path(tokenizer, folder))
    for batch in batches:
        counts = counter.encode(batch["text"].to_pylist())[1]
        size = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], size, pa.array(counts, pa.int64()), pa.array(counts > limit)],
            names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
        )
