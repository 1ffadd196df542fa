"""Training data operators on small, odd documents against plain versions of the same rules."""

from __future__ import annotations

import tracemalloc
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tsrefinery.llm import exact_dedup, jaccard_join, mixing, packing, simple8b, tallies, token_counts, token_files, tokens
from tsrefinery.llm.main_text import main_text
from tsrefinery.llm.tokens import PieceEncoder, tokenizer_path

# Made-up documents: NULL, empty, blank, repeated, long, and special strings.
TEXTS = [None, "", " \n ", "The cat, it's here.  A dog!", "The cat, it's here. A dog!", "x" * 5000, "a b c " * 900,
         "<|endoftext|> end", "Élan vital　ÅÄÖ 12 345", "a b c " * 900 + "d"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, f"s{k % 3}" if k % 4 else None, "extra") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, digest string")


def ids_of(name, text):
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


def test_simple8b_round_trip():
    for values in ([], [0], [1] * 1000, [2**60, 5, 2**63], list(range(70000)), [0, 2**59] * 300):
        assert simple8b.decode(*simple8b.encode(np.array(values, np.uint64)), len(values)).tolist() == values


def test_token_files_round_trip(spark, docs, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), "word_bpe_49k.json", end_id=2)
    at = 0
    for row in token_files.read_token_files(spark, str(tmp_path / "ids"), with_ids=True).orderBy("doc_id").collect():
        want = [*ids_of("word_bpe_49k.json", TEXTS[row.doc_id]), 2]
        assert (row.start, row.ids, row.ids_crc32) == (at, want, zlib.crc32(np.array(want, "<u4").tobytes()))
        at += len(want)


def test_token_counts(docs):
    for row in token_counts.count_tokens(docs, "byte_bpe_50k.json", limit=512).collect():
        assert row.n_tokens == len(ids_of("byte_bpe_50k.json", TEXTS[row.doc_id]))


# Made-up pieces of text that are hard to cut: white space before stops, marks, special strings.
HARD_PARTS = ["yes", "No", "it's", "'ll", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u3000", ".", ",", "...", "!", "?", "-", "_", "12",
              "é", "İ", "ǅ", "e\u0301", "\u0301", "\u200d", "ß", "名", "😀", "<|endoftext|>", "<|startoftext|>", "²", "\x00", "ʼ"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_random_texts(name):
    pick = np.random.default_rng(7)
    texts = ["".join(pick.choice(HARD_PARTS, pick.integers(1, 9))) for _ in range(20_000)]
    want = [e.ids for e in Tokenizer.from_file(tokenizer_path(name)).encode_batch(texts, add_special_tokens=False)]
    ids, lengths = PieceEncoder(tokenizer_path(name)).encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == want
    assert token_counts.PieceCounter(tokenizer_path(name)).encode(texts)[1].tolist() == [len(w) for w in want]


def test_packing_places_every_id_once(docs):
    rows = packing.pack_documents(docs, 2048, "byte_bpe_50k.json", end_id=1).collect()
    for k, text in enumerate(TEXTS):
        at = 0
        for row in sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start):
            assert row.start == at
            at += row.length
        assert at == len(ids_of("byte_bpe_50k.json", text)) + 1


def test_exact_copies_ignore_white_space(docs):
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.find_copies(docs).collect()}
    assert found[0] == found[1] == found[2] == (2, 3) and found[3] == found[4] == (3, 2) and found[5] == (5, 1)


def test_near_copies(docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_near_copies(docs).collect()}
    assert found[0] == (0, 0) and found[2] == (0, 2) and found[4] == (4, 3) and found[5] == (1, 5)


@pytest.mark.parametrize("similarity", [Fraction(9, 10), Fraction(4, 5)])
def test_region_links_connect_what_all_pairs_connect(similarity):
    draw = np.random.default_rng(1)
    sets = [np.arange(200, dtype=np.uint64)]
    for _ in range(60):  # a chain of small changes
        own = sets[draw.integers(len(sets))].copy()
        own[draw.integers(0, 200, 9)] = draw.integers(1000, 10**9, 9)
        sets.append(np.unique(own))

    def groups(links):
        group = [*range(len(sets))]
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(k for k, g in enumerate(group) if g == x) for x in group}

    near = lambda a, b: len(np.intersect1d(a, b)) >= similarity * len(np.union1d(a, b))
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if near(sets[i], sets[j])]
    assert groups(jaccard_join.region_links(sets, similarity)) == groups(pairs)


@pytest.mark.parametrize("similarity", [Fraction(9, 10), Fraction(4, 5), Fraction(7, 10)])
def test_linked_sets_share_a_rare_shingle(similarity):
    draw = np.random.default_rng(5)
    keys = lambda own: jaccard_join.rarest(np.unique(own), (1 + np.unique(own) % 5).astype(np.uint8), similarity)
    for size in [*range(1, 60), 500, 20_000, 100_000]:
        own = draw.integers(0, 2**63, size, dtype=np.uint64)
        same = -int(-2 * size * similarity // (1 + similarity))  # of two sets of one size that just link
        for other in (own[: -int(-size * similarity // 1)], np.append(own[:same], draw.integers(0, 2**63, size - same, dtype=np.uint64))):
            assert len(np.intersect1d(keys(own), keys(other)))


def test_levels_of_hashes_come_back_to_each_bundle():
    draw = np.random.default_rng(6)
    bundles = [[np.unique(draw.integers(0, 500, draw.integers(1, 300), dtype=np.uint64) << np.uint64(55)) for _ in range(5)] for _ in range(4)]
    runs = [{"bundle": k, **run} for k, sets in enumerate(bundles) for run in tallies.pack_tallies(sets, 7)]
    told = [row for r in range(7) if (own := [x for x in runs if x["range"] == r]) for row in tallies.spread_levels(pa.Table.from_pylist(own)).to_pylist()]
    counts = Counter(int(x) for sets in bundles for own in sets for x in own)
    for k, sets in enumerate(bundles):
        levels = tallies.level_of_each(sets, pa.Table.from_pylist([row for row in told if row["bundle"] == k]))
        for own, found in zip(sets, levels):
            assert found.tolist() == [int(8 * np.log2(counts[int(x)])) for x in own]


@pytest.mark.parametrize("words, similarity", [(3, 0.9), (5, 0.8), (2, 0.5)])
def test_near_copies_equal_a_comparison_of_all_pairs(spark, words, similarity):
    # Made-up documents: chains of small changes behind a line that all of them share.
    draw = np.random.default_rng(2)
    texts = [None, "", "one", "one two", "One  two"]
    for k in range(150):
        if k % 10 and len(texts) > 5:
            own = texts[-1].split()
            for at in draw.integers(0, len(own), draw.integers(1, 4)):
                own[at] = f"x{draw.integers(1000)}"
        else:
            own = [*"all documents begin with this very line".split(), *(f"w{n}" for n in draw.integers(0, 300, draw.integers(20, 120)))]
        texts.append(" ".join(own))
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[k : k + words]) for k in range(len(own) - words + 1)} or ({tuple(own)} if own else set()))
    group = [*range(len(texts))]
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) * 10 >= len(sets[i] | sets[j]) * round(similarity * 10):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_near_copies(docs, words, similarity).collect()}
    assert found == {k: (len(own), group[k]) for k, own in enumerate(sets)}


def test_mix_takes_no_document_too_often(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r.taken <= 3 * r.size for r in rows)


def test_main_text_leaves_the_frame_out():
    # A made-up page.
    page = "<nav><a>x</a></nav><article><h1>A &amp; b</h1><p>One,  two.<p>Three</article><div class=comments>No</div>"
    assert main_text(page) == "A & b\nOne, two.\nThree" and main_text(None) == ""


@pytest.mark.parametrize("odd", ["<![foo[bar]]>", "<![ >", "<![CDATA[x]]>", "<![if !IE]>", "<!doctype x>", "<!x>", "<!>", "<!-->", "<!--->",
                                 "<!-- <p>no</p> -->", "<!-- no --!>", "<?php no ?>", "<!-- a -- b -->"])
def test_main_text_skips_odd_markup(odd):
    assert main_text(f"<p>One{odd} two.</p>") in ("One two.", "One ]> two.") and main_text(f"<p>One</p>{odd[:-1]}") == "One"


def test_main_text_takes_any_markup():
    # Made-up markup of random pieces; none may fail.
    parts = ["<", ">", "<!", "<![", "<!--", "-->", "]]>", "</", "<p", "<p>", "</p>", "<a href='", "'", '"', "&", "&#", "&#x110000;", "&#0;", ";", "=",
             "<script>", "</script>", "<td>", "</table>", "<?", "/>", " ", "text", "\x00", "<svg>", "<br/>", "--!>", "<title>"]
    pick = np.random.default_rng(3)
    for _ in range(20_000):
        assert "\n\n" not in main_text("".join(pick.choice(parts, pick.integers(1, 12))))


def test_common_pieces_stay_remembered(monkeypatch):
    # Made-up words: a few common ones, and new ones in every text.
    monkeypatch.setattr(tokens, "REMEMBERED_PIECES", 100)
    path = tokenizer_path("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    for encoder in (PieceEncoder(path), token_counts.PieceCounter(path)):
        for start in range(0, 600, 60):
            texts = [f" the and of word{n}" for n in range(start, start + 60)]
            assert encoder.encode(texts)[1].tolist() == [len(whole.encode(text, add_special_tokens=False).ids) for text in texts]
            assert len(encoder.numbers) <= 200 and encoder.numbers[" the"] == 0


def test_packing_encodes_few_texts_at_a_time():
    encoder = PieceEncoder(tokenizer_path("byte_bpe_50k.json"))
    asked = []

    class Watched:
        def encode(self, texts):
            asked.append(len(texts))
            return encoder.encode(texts)

    texts = [None, "", *(f"text {n}" for n in range(1998))]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(2000), pa.int64()), "text": texts})
    [(doc_ids, ids, lengths)] = packing._portions(batch, Watched(), 1)
    want, want_lengths = encoder.encode(texts)
    assert max(asked) <= 250 and doc_ids == [*range(2000)]
    assert lengths.tolist() == (want_lengths + 1).tolist() and ids[ids != 1].tolist() == want[want != 1].tolist()
