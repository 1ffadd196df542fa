"""Token alignment against a plain version that encodes whole texts."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tsrefinery.llm import vocabulary_alignment as va
from tsrefinery.llm.tokens import tokenizer_path

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"

# Made-up documents: NULL, empty, blank, repeated, marks, carriage returns, the pieces' own space sign, special strings.
TEXTS = [None, "", " ", "  two  spaces ", "The cat, it's here.\n A  dog!\n\nEnd", "The cat, it's here.\n A  dog!\n\nEnd", "a▁b", "x();\r\ny {\r\n",
         "<|endoftext|> <s> </s> <0x41> <unk>", "Élan　名前 😀é \x85   \x0c tab\t\t", "\n\n start", "unbelievable " * 300, "z" * 3000]


def plain_alignment(texts):
    """Rows of counts and digests, by the rules alone."""
    a, b = Tokenizer.from_file(tokenizer_path(A)), SentencePieceProcessor(model_file=tokenizer_path(B))
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(k): k for k in printable} | {chr(256 + n): k for n, k in enumerate(k for k in range(256) if k not in printable)}
    documents, links = [], Counter()
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(letter[c] for c in a.id_to_token(k)) for k in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in ids_b]
        if text and not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            ids_a, ids_b, bytes_a, bytes_b = [], [], [], []
        ends_a = {len(b"".join(bytes_a[: k + 1])): k for k in range(len(ids_a))}
        ends_b = {len(b"".join(bytes_b[: k + 1])): k for k in range(len(ids_b))}
        shared = sorted(ends_a.keys() & ends_b.keys())
        own = [(ids_a[ends_a[end]], ids_b[ends_b[end]]) for end in shared]
        groups, i, j = [], 0, 0
        for end in shared:
            groups.append(",".join(map(str, ids_a[i : ends_a[end] + 1])) + "|" + ",".join(map(str, ids_b[j : ends_b[end] + 1])))
            i, j = ends_a[end] + 1, ends_b[end] + 1
        documents.append((ids_a, ids_b, groups, own))
        links.update(own)
    highest = {}
    for (_, of_b), times in links.items():
        highest[of_b] = max(times, highest.get(of_b, 0))
    return [
        (len(ids_a), len(ids_b), len(groups), len(own), sum(links[pair] == highest[pair[1]] for pair in own),
         sum(links[pair] for pair in own), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for ids_a, ids_b, groups, own in documents
    ]


@pytest.mark.parametrize("limits", [{}, {"RUN_LINKS": 20, "FAN_IN": 2, "PARTS": 3, "PORTION": 5}])
def test_alignment_equals_the_plain_version(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(va, name, value)
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(TEXTS)], "doc_id long, text string, run string")
    found = {row[0]: tuple(row)[1:] for row in va.align_vocabularies(docs.coalesce(2), A, B).collect()}
    assert [found[k] for k in range(len(TEXTS))] == plain_alignment(TEXTS)


def test_alignment_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert va.align_vocabularies(docs, A, B).collect() == []
    assert len(va.align_vocabularies(spark.createDataFrame([(1, None)], docs.schema), A, B).collect()) == 1
