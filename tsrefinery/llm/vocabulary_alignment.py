"""How the tokens of two tokenizers line up over a corpus, and which tokens of one stand for one of the other.

Both tokenizers cut a text's bytes.  Where cuts of both coincide, a group of tokens ends, and the
two tokens that end there are linked.  How often a pair of ids is linked in the whole corpus is
counted outside memory: each task sorts its links by pair and document and writes them as
compressed runs, divided by the second tokenizer's id.  Merging the runs of one division counts
its pairs; as all pairs of one id follow each other, so does the highest count.  The counts then
pass by each run once more and are added up per document.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import count, groupby, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tsrefinery.llm.tokens import WHITE_SPACE, tokenizer_path
from tsrefinery.session import run_dir

PIECE = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
BEFORE_SPACE = re.compile(f"[^{WHITE_SPACE}][{WHITE_SPACE}]")

#: Remembered pieces per process; beyond them the memory starts afresh, which costs time only.
REMEMBERED_PIECES = 500_000
#: Characters cut into pieces at once.
PORTION = 1_000_000
#: Links that a task sorts in memory before it writes them as a run.
RUN_LINKS = 4_000_000
#: Divisions of the pairs, by the second tokenizer's id.
PARTS = 64
#: Runs merged by one task.
FAN_IN = 256

ALIGNED = (
    "run long, place long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "part int, pairs binary, records binary"
)


class Aligner:
    """Groups and links of texts' tokens, remembered for pieces that start with white space.

    No token of either tokenizer reaches from other characters into white space, but for the
    characters in `glued`; texts with one of those are a single piece.
    """

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        self.bytes_a, self.bytes_b = _entry_bytes(self.a), _piece_bytes(self.b)
        names = [self.b.id_to_piece(k) for k in range(self.b.vocab_size())]
        glued = {c for name in names if len(name) > 1 for c in re.findall(f"[{WHITE_SPACE}]|(?<=[^▁])▁", name)}
        self.glued = re.compile("[" + re.escape("".join(glued - {"▁"})) + "]") if glued - {"▁"} else None
        self.whole = "▁" in glued
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.groups: list[str | None] = []  # None: the tokens don't give the piece's bytes
        self.sizes = np.zeros((0, 3), np.int64)  # tokens of a, of b, and groups
        self.links = np.zeros(0, np.uint64)
        self.starts = np.zeros(1, np.int64)

    def _pieces(self, text: str) -> Iterator[list[str]]:
        """A text, which starts with a space, in lists of pieces."""
        if self.whole or self.glued and self.glued.search(text):
            yield [text]
            return
        at = 0
        while at < len(text):
            cut = BEFORE_SPACE.search(text, at + PORTION) if len(text) - at > PORTION else None
            end = cut.start() + 1 if cut else len(text)
            yield PIECE.findall(text[at:end])
            at = end

    def _ids_b(self, piece: str) -> list[int]:
        """Ids of a piece; the tokenizer puts a space of its own before a text."""
        if piece == " ":  # without a text there is no such space
            return [self.b.piece_to_id("▁")]
        return self.b.encode(piece[1:]) if piece[0] == " " else self.b.encode(piece)[1:]

    def _learn(self, pieces: list[str]) -> None:
        ids_a = [e.ids for e in self.a.encode_batch_fast(pieces, add_special_tokens=False)]
        links, sizes = [], np.zeros((len(pieces), 3), np.int64)
        for k, (piece, own_a) in enumerate(zip(pieces, ids_a)):
            own_b, want = self._ids_b(piece), piece.encode()
            parts_a, parts_b = [self.bytes_a[i] for i in own_a], [self.bytes_b[i] for i in own_b]
            if b"".join(parts_a) != want or b"".join(parts_b) != want:
                self.groups.append(None)
                continue
            groups = [*_groups(own_a, parts_a, own_b, parts_b)]
            self.groups.append(";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups))
            sizes[k] = len(own_a), len(own_b), len(groups)
            links += [h[-1] << 32 | g[-1] for g, h in groups]
        self.links = np.concatenate([self.links, np.array(links, np.uint64)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes[:, 2])])
        self.sizes = np.concatenate([self.sizes, sizes])

    def _numbers_of(self, text: str | None) -> np.ndarray:
        """The number of each piece of a text; new pieces get theirs here and are learned later."""
        found = [np.zeros(0, np.int64)]
        for pieces in self._pieces(" " + text) if text else ():
            found.append(np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces)))
        return np.concatenate(found)

    def align(self, texts: Iterable[str | None]) -> Iterator[tuple[list[int], str, np.ndarray]]:
        """Per text: tokens of both tokenizers and groups, a digest of the groups, and the links (b << 32 | a)."""
        texts = iter(texts)
        while True:
            if len(self.numbers) > REMEMBERED_PIECES:
                self._forget()
            waiting, size = [], 0
            for text in texts:
                waiting.append(self._numbers_of(text))
                size += len(text or "")
                if size > PORTION:
                    break
            if not waiting:
                return
            new = len(self.numbers) - len(self.groups)
            self._learn([*islice(reversed(self.numbers), new)][::-1])
            yield from map(self._look_up, waiting)

    def _look_up(self, which: np.ndarray) -> tuple[list[int], str, np.ndarray]:
        digest = hashlib.sha256()
        for at in range(0, len(which), PORTION):
            groups = [self.groups[k] for k in which[at : at + PORTION].tolist()]
            if None in groups:
                which = which[:0]
                break
            digest.update(f"{';' if at else ''}{';'.join(groups)}".encode())
        starts = self.starts[which]
        lengths = self.starts[which + 1] - starts
        upto = np.cumsum(lengths) - lengths
        links = self.links[np.arange(lengths.sum()) + np.repeat(starts - upto, lengths)]
        return self.sizes[which].sum(axis=0).tolist(), digest.hexdigest() if len(which) else "", links


def _groups(ids_a: list[int], parts_a: list[bytes], ids_b: list[int], parts_b: list[bytes]) -> Iterator[tuple[list[int], list[int]]]:
    """The shortest runs of tokens of both sides that span the same bytes."""
    i = j = from_i = from_j = end_a = end_b = 0
    while i < len(ids_a) or j < len(ids_b):
        if end_a <= end_b and i < len(ids_a):
            end_a, i = end_a + len(parts_a[i]), i + 1
        else:
            end_b, j = end_b + len(parts_b[j]), j + 1
        if end_a == end_b:
            yield ids_a[from_i:i], ids_b[from_j:j]
            from_i, from_j = i, j


def _entry_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each entry of a byte-level vocabulary, in which printable bytes stand for themselves."""
    letters = sorted(ByteLevel.alphabet())
    own = {letter: ord(letter) for letter in letters if ord(letter) < 256}
    rest = [byte for byte in range(256) if byte not in own.values()]
    value = own | dict(zip((letter for letter in letters if ord(letter) > 255), rest))
    names = [tokenizer.id_to_token(k) for k in range(tokenizer.get_vocab_size())]
    return [bytes(value[c] for c in name) if name and all(c in value for c in name) else b"" for name in names]


def _piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    names = [model.id_to_piece(k) for k in range(model.vocab_size())]
    return [
        bytes([int(name[3:5], 16)]) if model.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)
    ]


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per process and pair of files."""
    return Aligner(path_a, path_b)


def pack(values: np.ndarray) -> bytes:
    """Compress numbers, all their lowest bytes first, which are the only ones that differ much."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _packed(rows: list[np.ndarray]) -> bytes:
    """Rows of numbers of equal length."""
    return pack(np.concatenate(rows))


def _unpacked(data: bytes, rows: int) -> np.ndarray:
    return unpack(data).reshape(rows, -1)


def align_vocabularies(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Line up the tokens of a byte-level tokenizer (a) and a `sentencepiece` model (b) in every text of `docs`.

    Returns one row per row of `docs` (doc_id, text): doc_id; n_a and n_b, its tokens; n_groups;
    n_links; n_best, the links whose pair of ids is linked as often in the corpus as any with the
    same b; count_sum, the sum of its links' corpus-wide counts; groups_sha256, a digest of the ids
    by group.  A text that is NULL or empty, or that either tokenizer changes, has no tokens: its
    numbers are 0 and its digest is ''.  Special tokens' strings are ordinary text.  Repeated rows
    count as often as they come.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "alignment")
    paths = [tokenizer_path(name, tokenizer_dir) for name in (tokenizer_a, tokenizer_b)]
    docs.select("doc_id", "text").mapInArrow(partial(_align, paths=paths), ALIGNED).write.parquet(f"{path}/aligned")
    aligned = spark.read.parquet(f"{path}/aligned")
    runs = aligned.where("part is not null").select("run", "part", "pairs", "records")

    shares = _shares(runs.select("run").distinct().count())
    counts = _count_pairs(runs, shares)
    counts.write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))

    shared = runs.withColumn("share", F.pmod(F.xxhash64("run"), F.lit(shares)).cast("int"))
    sums = (
        shared.groupBy("part", "share")
        .cogroup(counts.groupBy("part", "share"))
        .applyInArrow(_pass_counts, "run long, sums binary")
        .groupBy("run")
        .applyInArrow(_add_up, "run long, place long, n_best long, count_sum long")
    )
    digests = aligned.where("part is null").drop("part", "pairs", "records")
    filled = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")]
    return digests.join(sums, ["run", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *filled, "groups_sha256"
    )


def _shares(runs: int) -> int:
    return max(1, -(-runs // FAN_IN))


def _align(batches: Iterator[pa.RecordBatch], paths: list[str]) -> Iterator[pa.RecordBatch]:
    """Per document its sizes and digest; per run and division of the pairs its sorted links."""
    names = pa.schema([("run", "int64"), ("place", "int64"), ("doc_id", "int64"), *((n, "int64") for n in ("n_a", "n_b", "n_groups", "n_links")),
                       ("groups_sha256", "string"), ("part", "int32"), ("pairs", "binary"), ("records", "binary")])
    lines_up = aligner(*paths)
    run = TaskContext.get().partitionId() << 24
    links, place = [], 0
    waiting = 0
    for batch in batches:
        rows = []
        aligned = lines_up.align(text.as_py() for text in batch["text"])
        for doc_id, ((n_a, n_b, n_groups), digest, own) in zip(batch["doc_id"].to_pylist(), aligned):
            rows.append({"run": run, "place": place, "doc_id": doc_id, "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
                         "n_links": len(own), "groups_sha256": digest})
            pairs, times = np.unique(own, return_counts=True)
            links.append((pairs, np.full(len(pairs), place, np.uint32), times))
            waiting, place = waiting + len(pairs), place + 1
            if waiting > RUN_LINKS:
                rows += _run(run, links)
                run, links, place, waiting = run + 1, [], 0, 0
        yield pa.RecordBatch.from_pylist(rows, names)
    if links:
        yield pa.RecordBatch.from_pylist(_run(run, links), names)


def _run(run: int, links: list[tuple[np.ndarray, ...]]) -> list[dict]:
    """Links sorted by division, id of b, id of a and document, one row per division."""
    pairs, places, times = map(np.concatenate, zip(*links))
    parts = (pairs >> np.uint64(32)) % np.uint64(PARTS)
    order = np.lexsort([pairs, parts])
    pairs, places, times, parts = pairs[order], places[order], times[order], parts[order]
    rows = []
    cuts = np.searchsorted(parts, np.arange(PARTS + 1, dtype=np.uint64))
    for part, (start, end) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        if end > start:
            own, first, records = np.unique(pairs[start:end], return_index=True, return_counts=True)
            rows.append({
                "run": run, "part": part, "pairs": _packed([own, np.add.reduceat(times[start:end], first), records]),
                "records": _packed([places[start:end], times[start:end]]),
            })
    return rows


def _count_pairs(runs: DataFrame, shares: int) -> DataFrame:
    """Per division, all its pairs with their count and whether no pair of the same b is linked more often."""
    runs = runs.select("part", "run", "pairs")
    while shares > 1:
        runs = runs.withColumn("run", F.pmod(F.xxhash64("run"), F.lit(shares))).groupBy("part", "run").applyInArrow(
            _merge_runs, "part int, run long, pairs binary"
        )
        shares = _shares(shares)
    return runs.groupBy("part").applyInArrow(_merge_runs, "part int, run long, pairs binary").drop("run")


def _merge_runs(table: pa.Table) -> pa.Table:
    """Merge sorted pairs with their counts, and mark the highest count of each b."""
    runs = [_unpacked(data, 3)[:2].tolist() for data in table["pairs"].to_pylist()]
    merged = heapq.merge(*(zip(*run) for run in runs))
    pairs, counts, best = [], [], []
    for _, of_b in groupby(merged, lambda pair: pair[0] >> 32):
        start = len(pairs)
        for pair, found in groupby(of_b, lambda pair: pair[0]):
            pairs.append(pair)
            counts.append(sum(times for _, times in found))
        highest = max(counts[start:])
        best += [times == highest for times in counts[start:]]
    packed = _packed([np.array(pairs, np.uint64), np.array(counts, np.uint64), np.array(best, np.uint64)])
    return pa.table({"part": table["part"][:1], "run": table["run"][:1].cast(pa.int64()), "pairs": [packed]})


def _pass_counts(runs: pa.Table, counted: pa.Table) -> pa.Table:
    """Add up, per document of each run, the counts of its links in one division of the pairs."""
    pairs, counts, best = _unpacked(counted["pairs"][0].as_py(), 3).astype(np.int64)
    found = []
    for own, records in zip(runs["pairs"], runs["records"]):
        own, _, times_found = _unpacked(own.as_py(), 3).astype(np.int64)
        places, times = _unpacked(records.as_py(), 2).astype(np.int64)
        at = np.repeat(np.searchsorted(pairs, own), times_found)
        sums = np.zeros((2, places.max() + 1), np.int64)
        np.add.at(sums[0], places, best[at] * times)
        np.add.at(sums[1], places, counts[at] * times)
        found.append(pack(sums.ravel()))
    return pa.table({"run": runs["run"], "sums": pa.array(found, pa.binary())})


def _add_up(table: pa.Table) -> pa.Table:
    """Add the sums of all divisions for each document of a run."""
    parts = [_unpacked(data, 2).astype(np.int64) for data in table["sums"].to_pylist()]
    sums = np.zeros((2, max(part.shape[1] for part in parts)), np.int64)
    for part in parts:
        sums[:, : part.shape[1]] += part
    run = pa.array(np.full(sums.shape[1], table["run"][0].as_py()))
    return pa.table({"run": run, "place": np.arange(sums.shape[1]), "n_best": sums[0], "count_sum": sums[1]})
