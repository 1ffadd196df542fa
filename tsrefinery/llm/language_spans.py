"""The languages of a text, word by word.

The script of a word's letters narrows the languages that it can be in.  Each of those is scored
by how common the word's parts of two to four letters are in texts of that language.  The words
of a text then get the languages with the best total score, where each change of language from
one word to the next costs a penalty (Viterbi), so that a name does not break a sentence apart
but a quoted passage does.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: First and last code point of the letters of each script.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x250, 0x2AF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFE)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9D)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
#: Lengths of the parts of words that are counted; a word's two ends count as a letter each.
LENGTHS = (2, 3, 4)
#: Hash buckets that the parts are counted in.
BUCKETS = 1 << 17
#: A language is no candidate for a word in a script that holds a smaller share of its letters.
SCRIPT_SHARE = 0.001
#: Cost of a word in a language that is no candidate for its script.
OTHER_SCRIPT = 50.0
#: Characters looked at together.
PORTION = 1_000_000
#: Scores (words times languages) kept together.
SCORES = 16_000_000


@dataclass
class LanguageModel:
    """Log shares of the parts of words (bucket, language), and which scripts a language uses (script, language)."""

    languages: list[str]
    shares: np.ndarray
    scripts: np.ndarray


@lru_cache(maxsize=1)
def letters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point its lower-case letter, 0 for all that is no letter, and its script's number."""
    folded, script = np.zeros(0x110000, np.uint32), np.full(0x110000, len(SCRIPTS), np.uint8)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()
            folded[code] = ord(lower) if len(lower) == 1 else code
    for number, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            script[first : last + 1] = number
    return folded, script


@dataclass
class Words:
    """The words of several texts: which text, place in the text, script and the parts they consist of."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    parts: np.ndarray  # bucket of each part, word after word
    first: np.ndarray  # where a word's parts start


def split_words(texts: list[str]) -> Words:
    """Runs of letters with their parts."""
    fold, script_of = letters()
    codes = np.frombuffer("\0".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    folded = fold[codes]
    inside = folded != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    text = np.searchsorted(text_starts, start, "right") - 1

    # A part may begin or end at the place beside a word, but not go past it.
    found, owner = [], []
    word = np.cumsum(np.bincount(start, minlength=len(codes) + 1))[: len(codes)] - 1
    for length in LENGTHS:
        at = np.arange(len(codes) - length + 1)
        if length > 2:
            within = inside[1 : len(codes) - length + 2].copy()
            for step in range(2, length - 1):
                within &= inside[step : len(codes) - length + 1 + step]
        else:
            within = inside[:-1] | inside[1:]
        at = at[within]
        hashed = np.full(len(at), length, np.uint64)
        for step in range(length):
            hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + folded[at + step]
            hashed ^= hashed >> np.uint64(29)
        found.append((hashed % np.uint64(BUCKETS)).astype(np.int32))
        owner.append(np.where(inside[at], word[at], word[at] + 1).astype(np.int32))
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    first = np.searchsorted(owner[order], np.arange(len(start)))
    return Words(text, start - text_starts[text], end - text_starts[text], script_of[codes[start]], np.concatenate(found)[order], first)


def _portions(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Texts in groups of about PORTION characters, with the number of the first."""
    first, group, size = 0, [], 0
    for row, text in enumerate(texts):
        group.append(text or "")
        size += len(group[-1])
        if size >= PORTION or row == len(texts) - 1:
            yield first, group
            first, group, size = row + 1, [], 0


def learn_languages(docs: DataFrame, examples: int = 10_000) -> LanguageModel:
    """Learn the languages of `docs` (doc_id, text, lang) from about `examples` texts of each.

    Rows without text or lang teach nothing.  A language with more texts is thinned by a hash of
    doc_id, so that repeated runs learn the same.
    """
    docs = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    texts = {row["lang"]: row["n"] for row in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not texts:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), bool))
    languages = sorted(texts)
    share = F.lit(0.0)
    for lang, n in texts.items():
        share = F.when(F.col("lang") == lang, min(1.0, examples / n)).otherwise(share)
    taken = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    counted = taken.drop("doc_id").repartition(16).mapInArrow(_count_parts, "lang string, counts binary").collect()

    counts = np.zeros((len(languages), BUCKETS + len(SCRIPTS) + 1))
    for row in counted:
        counts[languages.index(row["lang"])] += np.frombuffer(zlib.decompress(row["counts"]), np.int64)
    parts, scripts = counts[:, :BUCKETS] + 0.1, counts[:, BUCKETS:]
    shares = np.log(parts / parts.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, np.ascontiguousarray(shares.T), (scripts >= SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True)).T)


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, how often each bucket and script comes in a task's texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for lang in set(langs.tolist()):
            own = counts.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64))
            for _, texts in _portions(batch["text"].filter(pa.array(langs == lang)).to_pylist()):
                words = split_words(texts)
                own[:BUCKETS] += np.bincount(words.parts, minlength=BUCKETS)
                own[BUCKETS:] += np.bincount(words.script, words.end - words.start, len(SCRIPTS) + 1).astype(np.int64)
    packed = [zlib.compress(own.tobytes(), 1) for own in counts.values()]
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(packed, pa.binary())], names=["lang", "counts"])


def word_costs(words: Words, model: LanguageModel) -> np.ndarray:
    """Minus the log probability of each language for each word by itself."""
    if not len(words.first) or not model.languages:
        return np.zeros((len(words.first), len(model.languages)), np.float32)
    scores = np.add.reduceat(model.shares[words.parts], words.first, axis=0) / len(LENGTHS)
    possible = model.scripts[words.script]
    scores -= OTHER_SCRIPT * (~possible & possible.any(axis=1, keepdims=True))
    scores -= scores.max(axis=1, keepdims=True)
    return np.log(np.exp(scores).sum(axis=1, keepdims=True)) - scores


def best_languages(costs: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """For texts of `lengths` words, the number of each word's language on the cheapest path.

    All texts advance together, a word at a time.  Ties go to the language of the word before.
    """
    starts = np.cumsum(lengths) - lengths
    longest = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[longest], -np.arange(lengths.max(initial=0)), "left")
    before = np.zeros(costs.shape, np.int16)
    own = np.arange(costs.shape[1], dtype=np.int16)
    total = np.zeros((len(lengths), costs.shape[1]))
    for step, texts in enumerate(active.tolist()):
        rows, now = starts[longest[:texts]] + step, total[:texts]
        cheapest = now.argmin(axis=1)[:, None]
        switched = np.take_along_axis(now, cheapest, 1) + penalty
        before[rows] = np.where(switched < now, cheapest, own)
        total[:texts] = np.minimum(now, switched) + costs[rows]
    chosen = np.zeros(len(costs), np.int16)
    state = total.argmin(axis=1).astype(np.int16)
    for step in range(len(active) - 1, -1, -1):
        texts = active[step]
        rows = starts[longest[:texts]] + step
        chosen[rows] = state[:texts]
        state[:texts] = before[rows, state[:texts]]
    return chosen


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = 6.0) -> DataFrame:
    """The languages of every whole text of `docs` (doc_id, text).

    Returns doc_id; lang_pred, the language of most of its letters; score, their share of all
    letters; and spans (start, end in characters, lang), one for each run of words in a language.
    A text that is NULL or has no letter is `und` with score 0 and no spans.  One row per row.
    """
    schema = "doc_id long, lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(partial(_label, sent=sent, penalty=penalty), schema)


def _label(batches: Iterator[pa.RecordBatch], sent: Broadcast, penalty: float) -> Iterator[pa.RecordBatch]:
    model: LanguageModel = sent.value
    for batch in batches:
        found, costs, first, rows = [], [], 0, 0
        texts = batch["text"].to_pylist()
        for start, group in _portions(texts):
            words = split_words(group)
            costs.append(word_costs(words, model))
            found.append((words.text + start, words.start, words.end))
            rows += costs[-1].size
            if rows > SCORES or start + len(group) == len(texts):
                yield _labelled(batch["doc_id"][first : start + len(group)], first, found, np.concatenate(costs), model, penalty)
                found, costs, first, rows = [], [], start + len(group), 0


def _labelled(
    doc_ids: pa.Array, first: int, found: list[tuple[np.ndarray, ...]], costs: np.ndarray, model: LanguageModel, penalty: float
) -> pa.RecordBatch:
    text, start, end = map(np.concatenate, zip(*found))
    text = text - first
    if not model.languages:
        text, start, end = text[:0], start[:0], end[:0]
    chosen = best_languages(costs, np.bincount(text, minlength=len(doc_ids)), penalty) if len(text) else np.zeros(0, np.int16)
    languages = len(model.languages)
    held = np.bincount(text * languages + chosen, end - start, len(doc_ids) * languages).reshape(len(doc_ids), -1)
    known = held.sum(axis=1) > 0
    most = held.argmax(axis=1) if languages else np.zeros(len(doc_ids), np.int64)
    score = np.divide(held.max(axis=1, initial=0), held.sum(axis=1), out=np.zeros(len(doc_ids)), where=known)

    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (chosen[1:] != chosen[:-1])
    opens = np.flatnonzero(new)
    closes = np.append(opens[1:], len(text))[: len(opens)] - 1
    names = np.array([*model.languages, "und"], object)
    spans = pa.StructArray.from_arrays(
        [pa.array(start[opens], pa.int64()), pa.array(end[closes], pa.int64()), pa.array(names[chosen[opens]], pa.string())],
        names=["start", "end", "lang"],
    )
    upto = np.searchsorted(text[opens], np.arange(len(doc_ids) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(names[np.where(known, most, languages)], pa.string()), pa.array(score), pa.ListArray.from_arrays(pa.array(upto), spans)],
        names=["doc_id", "lang_pred", "score", "spans"],
    )
