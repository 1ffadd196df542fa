"""Token ids of whole texts, exactly as a `tokenizers` file gives them, at the cost of its distinct words.

No token of a byte-pair tokenizer with a word-splitting pattern reaches from a word into the
white space after it.  A text cut before each run of white space therefore encodes piece by
piece to the same ids as in one go, and a piece seen before need not be encoded again.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import BPE

#: The characters of Unicode's White_Space property, as the tokenizers' patterns see them.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
PIECE = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
#: Also cuts before a full stop or comma, where a token ends too if a letter or digit stands before it.
FINE_PIECE = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}.,]+|[{WHITE_SPACE}]*[.,][^{WHITE_SPACE}]*|[{WHITE_SPACE}]+")
#: The same pieces without white space, for tokenizers that give it no tokens.
BARE_PIECE = re.compile(f"[^{WHITE_SPACE}]+")
FINE_BARE_PIECE = re.compile(f"[^{WHITE_SPACE}.,]+|[.,][^{WHITE_SPACE}]*")
#: İ is no such letter here: lower-cased, it ends in a combining mark.
NO_CUT = re.compile(f"[^a-zA-Z0-9À-ÖØ-öø-įı-ɏ{WHITE_SPACE}.,][.,]")

#: Remembered pieces per process; beyond them the later half is forgotten, which costs time only.
REMEMBERED_PIECES = 500_000

#: Characters looked at together, which bounds memory whatever the texts' lengths.
PORTION = 1_000_000
BEFORE_SPACE = re.compile(f"[^{WHITE_SPACE}][{WHITE_SPACE}]")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _without_cache(path: str) -> Tokenizer:
    """The file's tokenizer; its model's own cache of words only costs time where each word comes once."""
    tokenizer = Tokenizer.from_file(path)
    model = json.loads(tokenizer.to_str())["model"]
    if model.pop("type") == "BPE":
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model.pop("merges")]
        tokenizer.model = BPE(merges=merges, cache_capacity=0, **{k: v for k, v in model.items() if v is not None})
    return tokenizer


class PieceEncoder:
    """Encodes texts with one tokenizer file, remembering the ids of pieces seen before."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = _without_cache(path)
        plain = [self.tokenizer.encode(text, add_special_tokens=False).ids for text in ("a", " \t\n a", "a  ")]
        bare = plain.count(plain[0]) == len(plain)
        self.piece, self.fine_piece = (BARE_PIECE, FINE_BARE_PIECE) if bare else (PIECE, FINE_PIECE)
        #: A piece not seen before gets the next number as it is looked up.
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _keep_first(self, n: int) -> None:
        """Forget all but the first `n` pieces; common words are among the first that texts bring."""
        self.numbers = defaultdict(count(n).__next__, islice(self.numbers.items(), n))
        self.starts = self.starts[: n + 1]
        self.ids = self.ids[: self.starts[-1]]

    def _ids_of(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces one after another, and their number per piece."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _learn(self, pieces: list[str]) -> None:
        """Append the ids of pieces not seen before to the remembered ones."""
        ids, lengths = self._ids_of(pieces)
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def _numbers_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each piece of `texts`, and of how many pieces each text consists."""
        pieces = [(self.piece if NO_CUT.search(text) else self.fine_piece).findall(text) for text in texts]
        known = len(self.numbers)
        which = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(pieces)), np.int64)
        if len(self.numbers) > known:
            self._learn([*islice(reversed(self.numbers), len(self.numbers) - known)][::-1])
        return which, np.fromiter(map(len, pieces), np.int64, len(pieces))

    def _look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of `texts` one after another, and the number of ids of each."""
        which, counts = self._numbers_of(texts)
        starts = self.starts[which]
        lengths = self.starts[which + 1] - starts
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(upto[-1]) + np.repeat(starts - upto[:-1], lengths)]
        return ids, np.diff(upto[np.cumsum(counts)], prepend=0)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of `texts` one after another, and the number of ids of each text (None: 0)."""
        lengths, found = np.zeros(len(texts), np.int64), [np.zeros(0, np.uint32)]
        for rows, parts in _portions(texts):
            if len(self.numbers) > REMEMBERED_PIECES:
                self._keep_first(REMEMBERED_PIECES // 2)
            ids, counts = self._look_up(parts)
            found.append(ids)
            np.add.at(lengths, rows, counts)
        return np.concatenate(found), lengths


def _portions(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of about PORTION characters, each with its row; longer texts are cut before white space."""
    rows: list[int] = []
    parts: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        at = 0
        while text and at < len(text):
            cut = BEFORE_SPACE.search(text, at + PORTION) if len(text) - at > PORTION else None
            end = cut.start() + 1 if cut else len(text)
            rows.append(row)
            parts.append(text[at:end])
            size, at = size + end - at, end
            if size >= PORTION:
                yield rows, parts
                rows, parts, size = [], [], 0
    if parts:
        yield rows, parts


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with `end_id` after each text's."""
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per process and file."""
    return PieceEncoder(path)


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned crc32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
