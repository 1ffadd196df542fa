"""Language labels: cheapest paths against all paths, spans of mixed texts, accuracy on held-out documents."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from tsrefinery.llm import language_spans as ls
from tsrefinery.llm import queries

# Made-up sentences to learn from.
ENGLISH = "the weather was bright this morning and they walked through the old town with their friends"
GERMAN = "das wetter war heute morgen schön und sie gingen mit ihren freunden durch die alte stadt"
RUSSIAN = "погода была хорошая и они гуляли по старому городу"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, ENGLISH, "en"), (2, GERMAN, "de"), (None, RUSSIAN, "ru"), (3, None, "en"), (3, "text", None)]
    return ls.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_paths_are_the_cheapest():
    pick = np.random.default_rng(5)
    lengths = np.array([4, 0, 6, 1, 5])
    costs = pick.integers(0, 9, (lengths.sum(), 3)).astype(float)
    chosen = ls.best_languages(costs, lengths, penalty=2.5)

    def price(path, own):
        return sum(own[k, lang] for k, lang in enumerate(path)) + 2.5 * sum(a != b for a, b in zip(path, path[1:]))

    for own, path in zip(np.split(costs, np.cumsum(lengths)[:-1]), np.split(chosen, np.cumsum(lengths)[:-1])):
        assert price(path.tolist(), own) == min(price(p, own) for p in product(range(3), repeat=len(own)))


def test_parts_of_words_stay_within_them():
    words = ls.split_words(["", "a bc", "Déjà-vu 12", "x\ud800"])
    assert words.text.tolist() == [1, 1, 2, 2, 3] and words.start.tolist() == [0, 2, 0, 5, 0] and words.end.tolist() == [1, 4, 4, 7, 1]
    # Between its two ends a word of n letters has n + 1 parts of two, n of three and n - 1 of four letters.
    assert np.diff([*words.first, len(words.parts)]).tolist() == [3, 6, 12, 6, 3]


def test_spans_of_mixed_text(spark, model):
    mixed = f"{ENGLISH}. {GERMAN}! {RUSSIAN}"
    texts = [mixed, None, "", "12 + 3 !", ENGLISH.upper(), f"{ENGLISH} Stadt {ENGLISH}", mixed * 2]
    docs = spark.createDataFrame([(k, text, "zz") for k, text in enumerate(texts)], "doc_id long, text string, lang string")
    found = {row.doc_id: row for row in ls.label_languages(docs, model).collect()}
    assert [(mixed[s.start : s.end], s.lang) for s in found[0].spans] == [(ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru")]
    assert all((found[k].lang_pred, found[k].score, found[k].spans) == ("und", 0.0, []) for k in (1, 2, 3))
    assert found[4].lang_pred == "en" and found[4].score == 1.0
    assert [s.lang for s in found[5].spans] == ["en"]
    assert found[6].lang_pred == found[0].lang_pred


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    row = ls.label_languages(docs, ls.learn_languages(docs)).first()
    assert (row.lang_pred, row.score, row.spans) == ("und", 0.0, [])


def test_held_out_documents(spark, data_root):
    found = queries.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null")
    right = found.join(docs, "doc_id").selectExpr("avg(int(lang = lang_pred)) as right").first().right
    assert right >= 0.97
