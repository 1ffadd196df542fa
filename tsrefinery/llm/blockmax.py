"""Exact top-k search in an inverted index whose blocks know their largest weight.

Documents are numbered, and blocks are runs of numbers shared by all terms.  A query adds up the
postings of its rarer terms first.  Its common terms can add no more to a document than their
largest weights in the document's block; they are added, the rarest first, to those documents only
that this could still lift among the k best.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64

#: A term that more than one of so many documents have is common: it has a row of weights.
COMMON = 6

#: Common terms added before the documents out of reach are left out again.
STEP = 16


class BlockMaxIndex:
    """Postings (term, document, weight > 0) of documents numbered from 0."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, weights: np.ndarray, n_terms: int, n_documents: int):
        order = np.lexsort((documents, terms))
        self.documents, self.weights = documents[order].astype(np.int32), weights[order].astype(np.float32)
        counts = np.bincount(terms, minlength=n_terms)
        self.starts = np.concatenate([[0], np.cumsum(counts)])
        self.n_documents, n_blocks = n_documents, -(-n_documents // BLOCK)
        common = np.flatnonzero(counts * COMMON > n_documents)
        common = common[np.argsort(counts[common], kind="stable")]
        self.rows = np.full(n_terms, -1)
        self.rows[common] = np.arange(len(common))
        self.table = np.zeros((len(common), n_blocks * BLOCK), np.float32)
        for row, term in enumerate(common.tolist()):
            own = slice(self.starts[term], self.starts[term + 1])
            self.table[row, self.documents[own]] = self.weights[own]
        self.largest = self.table.reshape(len(common), n_blocks, BLOCK).max(axis=2)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the k documents with the largest sums of products above 0, best first.

        Of equal scores the smaller number comes first.  Documents below the score `least` are left out.
        """
        terms, weights = np.asarray(terms, np.int64), np.asarray(weights, float)
        rows = self.rows[terms]
        rare = rows < 0
        firsts = self.starts[terms[rare]]
        lengths = self.starts[terms[rare] + 1] - firsts
        postings = _runs(firsts, lengths)
        added = self.weights[postings] * np.repeat(weights[rare], lengths)
        scores = np.bincount(self.documents[postings], added, self.n_documents).astype(float)
        order = np.argsort(rows, kind="stable")[np.count_nonzero(rare) :]
        found, scores = self._add_common(rows[order], weights[order], scores, k, least)
        enough = (scores > 0) & (scores >= least)
        found, scores = found[enough], scores[enough]
        best = np.lexsort((found, -scores))[:k]
        return found[best], scores[best]

    def _add_common(
        self, rows: np.ndarray, weights: np.ndarray, scores: np.ndarray, k: int, least: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and full scores of all documents that can be among the k best and reach `least`."""
        found = np.arange(self.n_documents)
        if not len(rows):
            return found, scores
        if k < len(scores):
            likely = np.argpartition(-scores, k - 1)[:k]
            least = max(least, (scores[likely] + weights @ self.table[np.ix_(rows, likely)]).min() * (1 - 1e-9))
        steps = np.arange(0, len(rows), STEP)
        most = np.add.reduceat(self.largest[rows] * weights[:, None], steps, axis=0)[::-1].cumsum(axis=0)[::-1]
        for step, rest in zip(steps.tolist(), most * (1 + 1e-9)):
            within = scores + rest[found // BLOCK] >= least
            found, scores = found[within], scores[within]
            # NumPy's own numbers keep the products in double precision; Python's would not.
            for row, weight in zip(rows[step : step + STEP].tolist(), weights[step : step + STEP]):
                scores += self.table[row].take(found) * weight
        return found, scores


def _runs(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each of `firsts` on, as many as its length, one run after another."""
    upto = np.cumsum(lengths)
    return np.arange(upto[-1] if len(upto) else 0) + np.repeat(firsts - upto + lengths, lengths)
