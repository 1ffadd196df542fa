"""Quality rules learned from made-up labels, and the corpus pipeline from documents to sequences."""

from __future__ import annotations

import corpus_pipeline
from tsrefinery.llm.quality_rules import fit_quality_rules, score_quality

ODD = [(1001, None), (1002, ""), (1003, " \n\t "), (1004, "word " * 40_000)]


def test_quality_rules_tell_prose_from_symbols(spark):
    # Made-up texts: sentences of growing length are good, rows of symbols are bad.
    texts = [f"Plain words, number {k}. " * (k % 7 + 2) if k % 2 else "#@$ %^& *!~ " * (k % 7 + 2) for k in range(200)]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts)] + ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(150)] + [(160, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality_rules(docs.join(labels, "doc_id"))).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] > 0.7) == (k % 2 == 1) for k in range(150, 200))
    assert scores[1001] == scores[1002]


def test_quality_rules_without_two_labels_give_one_score(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    for label, low, high in ((1, 0.9, 1), (0, 0, 0.1), (None, 0.5, 0.5)):
        rows = [(k, "text", label) for k in range(5)]
        model = fit_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
        assert all(low <= r.score <= high for r in score_quality(docs, model).collect())


def test_pipeline_drops_toxic_documents_and_copies_only(spark, tmp_path):
    # Made-up documents; "grumbo" stands for an insult.
    def prose(k):
        return " ".join(f"w{(k * 7919 + n * n) % 99991}" for n in range(120))

    texts = {k: prose(k) + (" you grumbo" * 5 if k % 4 == 0 else "") for k in range(80)}
    texts |= {101: prose(1).replace(" ", "\n"), 102: prose(2) + " tail", 103: None, 104: "", 105: prose(3) + "".join(f" more{n}" for n in range(20))}
    rows = [(k, text, "en", f"s{k % 2}", len(text or "")) for k, text in texts.items()]
    folder = str(tmp_path)
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k % 4 == 0)) for k in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs, kept = documents, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents.columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = {k for k in texts if k >= 100 or k % 4}
    assert kept[0] == clean
    assert len(kept[1]) == len(clean) - 2 and len(kept[1] & {1, 101}) == 1 and len(kept[1] & {103, 104}) == 1
    assert len(kept[2]) == len(kept[1]) - 2 and len(kept[2] & {2, 102}) == len(kept[2] & {3, 105}) == 1

    packed = corpus_pipeline.run(spark, folder)
    sizes = {r.sequence_id: r["sum(length)"] for r in packed.groupBy("sequence_id").sum("length").collect()}
    assert max(sizes.values()) <= 2048 and {r.doc_id for r in packed.select("doc_id").collect()} <= kept[2]
