"""Toxicity of documents by their nearest labelled examples.

Examples and documents are TF-IDF vectors over the words and word beginnings that tell the two
labels apart.  The nearest examples by exact cosine vote with their closeness; the share of toxic
votes, pulled to the share among examples without any such word, is the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsrefinery.llm.blockmax import BlockMaxIndex

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that count as terms besides whole words.
BEGINNINGS = (4, 5, 6)
#: A term that comes so many times or more in a text counts as a term of its own.
TIMES = (1, 2, 3, 5, 8)


@dataclass
class ToxicityModel:
    """Examples as an index over `terms`, with what each says about its document."""

    terms: dict[tuple[str, int], int]
    rarity: np.ndarray
    index: BlockMaxIndex
    toxic: np.ndarray
    stands_for: np.ndarray  # labelled documents per example, 1 for the label that more were taken of
    example_ids: np.ndarray
    prior: float  # share of toxic documents among those without any term
    neighbours: int
    known: dict[str, tuple[str, ...]] = field(default_factory=dict)
    stems: frozenset[str] = frozenset()

    def __post_init__(self):
        self.stems = frozenset(stem for stem, _ in self.terms)

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """A text's terms and their weights, of length 1 together."""
        return unit_vector(terms_of(text, self.terms, self.stems, self.known), self.rarity)

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Score from 0 to 1, and doc_ids of the nearest examples, which are its evidence."""
        terms, weights = self.vector(text)
        if not len(terms):
            return self.prior, []
        found, closeness = self.index.search(terms, weights, self.neighbours)
        votes = np.clip(closeness, 0, 1) ** 2 * self.stands_for[found]
        score = (votes @ self.toxic[found] + 0.5 * self.prior) / (votes.sum() + 0.5)
        return float(score), self.example_ids[found].tolist()


def word_terms(word: str) -> list[str]:
    """A word as a term, and its beginnings, marked by a hyphen."""
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)]


def terms_of(text: str | None, terms: dict[tuple[str, int], int], stems: frozenset[str], known: dict) -> list[int]:
    """Which of `terms` are in the text.  `known` remembers which `stems` a word has."""
    counts: Counter = Counter()
    if len(known) > 200_000:
        known.clear()
    for word, times in Counter(WORD.findall((text or "").lower())).items():
        own = known.get(word)
        if own is None:
            own = known[word] = tuple(t for t in word_terms(word) if t in stems)
        for stem in own:
            counts[stem] += times
    return sorted(terms[stem, n] for stem, count in counts.items() for n in TIMES if n <= count and (stem, n) in terms)


def unit_vector(terms: list[int], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms weighed by their rarity, with length 1 together."""
    terms = np.array(terms, np.int64)
    weights = rarity[terms]
    return terms, weights / max(float(np.sqrt(weights @ weights)), 1e-12)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, examples: int = 4_000, max_terms: int = 4_000, neighbours: int = 15
) -> ToxicityModel:
    """Learn from the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic 0 or 1) marks.

    Labels that are NULL are left out; of repeated labels of a document the greatest counts, of
    repeated documents the first text in order.  At most about `examples` documents of each label are
    used, chosen by a hash of doc_id; their votes and terms count for all of the label, so that both
    labels keep their true shares.  Only the chosen texts leave the task that reads them.  Terms are
    those so much commoner in toxic rows that about one of all terms would be so by chance, and of
    these the `max_terms` with the largest likelihood ratios.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    sizes = dict(labels.groupBy("toxic").count().collect())
    share = (F.xxhash64("doc_id", F.lit(7)) / 2.0**64) + 0.5
    kept = {label: min(1.0, examples / max(sizes.get(label, 0), 1)) for label in (0, 1)}
    chosen = labels.where(share < F.when(F.col("toxic") == 1, kept[1]).otherwise(kept[0]))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # about 2 * examples rows
    rows = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))

    counted = rows.mapInArrow(_terms_of_rows, "term string, times int, toxic int, n long")
    per_term = counted.groupBy("term", "times").agg(
        (F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)) / kept[1]).alias("a"),
        (F.sum(F.when(F.col("toxic") == 1, 0).otherwise(F.col("n"))) / kept[0]).alias("b"),
    )
    n_toxic, n_clean = (sizes.get(label, 0) for label in (1, 0))
    total, both = n_toxic + n_clean, F.col("a") + F.col("b")
    expected = both * (n_toxic / max(total, 1))
    of = lambda seen, due: F.when(seen > 0, seen * F.log(seen / due)).otherwise(0.0)
    ratio = 2 * (of(F.col("a"), expected) + of(F.col("b"), both - expected))
    per_term = per_term.where(F.col("a") > expected).withColumn("ratio", ratio).cache()
    least = 2 * np.log(max(per_term.count(), 2))
    chosen = per_term.where(F.col("ratio") >= float(least)).orderBy(F.desc("ratio"), "term", "times").limit(max_terms).collect()
    per_term.unpersist()
    terms = {(row["term"], row["times"]): k for k, row in enumerate(chosen)}
    rarity = np.array([np.log(1 + total / (row["a"] + row["b"])) for row in chosen])

    vectors = rows.mapInArrow(partial(_vectors, terms=terms), "doc_id long, toxic int, terms array<long>")
    vectors = sorted(vectors.collect(), key=lambda row: (row["doc_id"] is None, row["doc_id"], row["toxic"]))
    with_terms = [row for row in vectors if row["terms"]]
    parts = [unit_vector(row["terms"], rarity) for row in with_terms]
    index = BlockMaxIndex(
        np.concatenate([t for t, _ in parts] or [np.zeros(0, np.int64)]),
        np.repeat(np.arange(len(parts)), [len(t) for t, _ in parts]),
        np.concatenate([w for _, w in parts] or [np.zeros(0)]),
        len(terms),
        len(parts),
    )
    # Rows without terms, weighed back to how common their label is among all labelled rows.
    bare = Counter(row["toxic"] for row in vectors if not row["terms"])
    weighed = {label: n / kept[label] for label, n in bare.items()}
    prior = (weighed.get(1, 0) + 0.05) / (sum(weighed.values()) + 1)
    return ToxicityModel(
        terms, rarity, index, np.array([row["toxic"] for row in with_terms], float),
        np.array([max(kept.values()) / kept[row["toxic"]] for row in with_terms]),
        np.array([-1 if row["doc_id"] is None else row["doc_id"] for row in with_terms], np.int64), prior, neighbours,
    )


def _terms_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a batch each term is, by label."""
    for batch in batches:
        seen: Counter = Counter()
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts = Counter(t for word in WORD.findall((text or "").lower()) for t in word_terms(word))
            seen.update((term, n, toxic) for term, count in counts.items() for n in TIMES if n <= count)
        term, times, toxic = zip(*seen) if seen else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(term, pa.string()), pa.array(times, pa.int32()), pa.array(toxic, pa.int32()), pa.array(seen.values(), pa.int64())],
            names=["term", "times", "toxic", "n"],
        )


def _vectors(batches: Iterator[pa.RecordBatch], terms: dict[tuple[str, int], int]) -> Iterator[pa.RecordBatch]:
    known, stems = {}, frozenset(stem for stem, _ in terms)
    for batch in batches:
        found = [terms_of(text, terms, stems, known) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["toxic"], pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "toxic", "terms"]
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole `text` of `docs`: doc_id, score, evidence (doc_ids of the examples that voted).

    A text without any known term, an empty one and NULL get the share of toxic documents among
    examples without terms, and no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(partial(_scores, shared=shared), "doc_id long, score double, evidence array<long>")


def _scores(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    model = shared.value
    for batch in batches:
        found = [model.score(text) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))],
            names=["doc_id", "score", "evidence"],
        )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text scores below `threshold`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_clean_rows, shared=shared, threshold=threshold), docs.schema)


def _clean_rows(batches: Iterator[pa.RecordBatch], shared, threshold: float) -> Iterator[pa.RecordBatch]:
    model = shared.value
    for batch in batches:
        yield batch.filter(pa.array([model.score(text)[0] < threshold for text in batch["text"].to_pylist()], pa.bool_()))
