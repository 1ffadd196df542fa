"""Toxicity learned from made-up labelled documents, and the block-max index against plain sums."""

from __future__ import annotations

import numpy as np

from tsrefinery.llm.blockmax import BlockMaxIndex
from tsrefinery.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity


def test_search_equals_plain_sums():
    draw = np.random.default_rng(3)
    weights = np.where(draw.random((500, 12)) < 0.2, draw.random((500, 12)), 0).astype(np.float32)
    document, term = np.nonzero(weights)
    index = BlockMaxIndex(term, document, weights[document, term], 12, 500)
    for _ in range(20):
        terms, query = np.sort(draw.choice(12, 4, replace=False)), draw.random(4)
        scores = weights[:, terms] @ query
        assert np.allclose(index.search(terms, query, 10)[1], np.sort(scores)[::-1][:10])


def test_documents_like_toxic_ones_are_toxic(spark):
    # "grumbo" stands for an insult.
    rows = [(k, f"word{k} and more, you grumbo{k % 3}" if k % 4 == 0 else f"word{k} and more", int(k % 4 == 0)) for k in range(120)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled, labelled)
    docs = spark.createDataFrame([(1, "a grumbo2"), (2, "fine words"), (3, None), (4, "")], "doc_id long, text string").coalesce(1)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert scores[1] > 0.5 > max(scores[2], scores[3], scores[4])
    assert sorted(r.doc_id for r in drop_toxic(docs, model).collect()) == [2, 3, 4]


def test_fewer_examples_keep_the_shares_of_the_labels(spark):
    # "grumbo" stands for a word that 100 toxic and 200 clean documents have, of 1000 clean ones.
    rows = [(k, f"word{k} grumbo" if k % 11 == 0 or k % 11 in (1, 2) else f"word{k}", int(k % 11 == 0)) for k in range(1100)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    doc = spark.createDataFrame([(1, "a grumbo")], "doc_id long, text string")
    for examples in (2000, 100):
        score = score_toxicity(doc, fit_toxicity(labelled, labelled, examples=examples, neighbours=400)).first().score
        assert 0.2 < score < 0.5
