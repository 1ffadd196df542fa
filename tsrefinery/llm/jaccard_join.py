"""Exact similarity join of documents whose shingle sets have a given Jaccard similarity or more.

Jaccard distance is a metric, but unrelated documents all lie at distance 1 of each other, so
pivots cannot divide a whole corpus.  The first division is therefore by rare shingles: sets that
link have so much in common that they also share one of each other's rarest, while passages that
many documents repeat never bring two together.  Documents that share such a shingle, directly or
through others, form a region.  Inside a region distances do tell documents apart: pivots take the
documents within reach, and the triangle inequality shows which others near a border still have to
be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsrefinery.llm.components import connected_components
from tsrefinery.llm.shingles import mix, shingle_sets
from tsrefinery.llm.tallies import level_of_each, pack_tallies, spread_levels
from tsrefinery.session import run_dir

#: Larger regions are compared in pairs of blocks of so many documents and shingles.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 1_500_000

#: Bytes of text whose shingles are counted together, and for which one task adds up the counts.
BUNDLE_BYTES, RANGE_BYTES = 4 << 20, 8 << 20


def rarest(shingles: np.ndarray, levels: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Of a set, the rarest shingles, of which any linked set has one among its own rarest.

    `levels` say how common each shingle is in the corpus; those of level 0 no other set has.
    Linked sets of n shingles or more share at least `similarity` * n, so of the n - that + 1
    first ones, in an order that is the same for all sets, one is shared.
    """
    n_keys = len(shingles) + int(-similarity * len(shingles) // 1) + 1
    first = np.argsort(levels, kind="stable")[:n_keys]
    return shingles[first[levels[first] > 0]]


def _digest(shingles: np.ndarray) -> tuple[int, int]:
    return int(shingles.sum(dtype=np.uint64)), int(mix(shingles ^ np.uint64(0xA5A5)).sum(dtype=np.uint64))


def _different(sets: list[np.ndarray], digests: list[tuple[int, int]], doc_ids: pa.Array) -> list[int]:
    """Places of one of each group of equal sets that have shingles and a doc_id."""
    known = doc_ids.is_valid().to_pylist()
    return [*{digest: k for k, digest in enumerate(digests) if known[k] and len(sets[k])}.values()]


def _bundled_sets(batches: Iterator[pa.RecordBatch], words: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Each document with its set's size and digest, in bundles that carry the counts of their shingles."""
    bundle = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        full = np.cumsum(sizes, dtype=np.int64) // BUNDLE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(full)) + 1).tolist(), len(full)]
        for start, end in zip(edges[:-1], edges[1:]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            sets = [*shingle_sets(part["text"].to_pylist(), words)]
            digests = [_digest(own) for own in sets]
            tallies = pack_tallies([sets[k] for k in _different(sets, digests, part["doc_id"])], ranges)
            first, second = np.array(digests, np.uint64).view(np.int64).T
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text"], pa.array([*map(len, sets)], pa.int64()), pa.array(first), pa.array(second)]
                + [pa.array([bundle] * len(sets), pa.int64())]
                + [pa.array([tallies] + [None] * (len(sets) - 1), pa.list_(TALLY))],
                names=["doc_id", "text", "n_shingles", "first", "second", "bundle", "tallies"],
            )
            bundle += 1


TALLY = pa.struct([("range", pa.int64()), ("size", pa.int64()), ("packed", pa.binary())])
SETS = """doc_id long, text string, n_shingles long, first long, second long, bundle long,
          tallies array<struct<range: long, size: long, packed: binary>>"""


def _keys_of_bundle(documents: pa.Table, levels: pa.Table, words: int, similarity: Fraction) -> pa.Table:
    """The rarest shingles of each different set of a bundle."""
    sets = [*shingle_sets(documents["text"].to_pylist(), words)]
    places = _different(sets, [_digest(own) for own in sets], documents["doc_id"])
    different = [sets[k] for k in places]
    keys = [rarest(own, level, similarity) for own, level in zip(different, level_of_each(different, levels))]
    owners = documents["doc_id"].to_numpy()[places] if places else np.zeros(0, np.int64)
    keys_of = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
    return pa.table({"doc_id": np.repeat(owners, [*map(len, keys)]).astype(np.int64), "key": keys_of})


def region_links(sets: list[np.ndarray], similarity: Fraction) -> list[tuple[int, int]]:
    """Links that connect exactly the sets which links among all of `sets` connect.

    Sets within reach of a pivot are linked to it and need no pivot of their own.  Two that link
    across two pivots lie within twice the reach of the other's pivot; only such sets, while they
    are not yet connected to that pivot, are compared with all others in turn.
    """
    sizes = np.array([*map(len, sets)])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    common = np.add.reduceat(np.bincount(codes)[codes], starts[:-1]) / sizes
    group, links = np.arange(len(sets)), []
    present = np.zeros(codes.max() + 1, bool)
    reach = float(1 - similarity)

    def shared_with(pivot: int) -> tuple[np.ndarray, np.ndarray]:
        """Shingles that each set shares with the pivot, and has together with it."""
        own = codes[starts[pivot] : starts[pivot + 1]]
        present[own] = True
        both = np.add.reduceat(present[codes], starts[:-1], dtype=np.int64)
        present[own] = False
        return both, sizes + sizes[pivot] - both

    def link(pivot: int, both: np.ndarray, either: np.ndarray) -> np.ndarray:
        near = np.flatnonzero(similarity.denominator * both >= similarity.numerator * either)
        for other in near.tolist():
            if group[other] != group[pivot]:
                links.append((pivot, other))
                group[group == group[other]] = group[pivot]
        return near

    pivots, near_border = [], np.zeros(len(sets), bool)
    left = np.ones(len(sets), bool)
    borders = []
    for pivot in np.argsort(-common, kind="stable").tolist():
        if left[pivot]:
            both, either = shared_with(pivot)
            left[link(pivot, both, either)] = False
            borders.append(np.flatnonzero(both >= (1 - 2 * reach - 1e-9) * either))
            pivots.append(pivot)
    if len(pivots) > 1:
        for pivot, border in zip(pivots, borders):
            near_border[border[group[border] != group[pivot]]] = True
        near_border[pivots] = False
        for member in np.flatnonzero(near_border).tolist():
            link(member, *shared_with(member))
    return links


def _comparison(words: int, similarity: Fraction) -> Callable[[pa.Table], pa.Table]:
    """A function that gives the links among the texts of one region."""

    def compare(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        links = region_links([*shingle_sets(table["text"].to_pylist(), words)], similarity)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": nodes[a], "b": nodes[b]})

    return compare


def link_near_copies(docs: DataFrame, words: int = 3, similarity: float = 0.9) -> DataFrame:
    """Groups of `docs` (doc_id, text) that links between similar texts connect.

    Texts are compared as sets of their distinct shingles of `words` words, and link at a Jaccard
    similarity of `similarity` or more.  Returns one row per row of `docs`: doc_id, n_shingles and component_id, the
    smallest doc_id it reaches.  Texts without words and NULL have no shingles and link with nothing.  Rows that share a doc_id are
    one node; a row without doc_id gets no component.
    """
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and 1 at most, not {similarity}")
    share = Fraction(similarity).limit_denominator(1000)
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "near_copies")
    ranges = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    docs.select("doc_id", "text").mapInArrow(partial(_bundled_sets, words=words, ranges=ranges), SETS).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")

    full = sets.where("n_shingles > 0 and doc_id is not null")
    same = ["first", "second", "n_shingles"]
    # Joined by another expression than grouped by, both sides are shuffled, and a set that very many
    # documents have can be split over tasks.
    key = F.struct(*same).alias("set")
    classes = full.groupBy(*same).agg(F.min("doc_id").alias("node")).select(key, "node")
    full.select("doc_id", "n_shingles", key).join(classes, "set").drop("set").write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")

    tallies = sets.where("tallies is not null").select("bundle", F.inline("tallies"))
    levels = tallies.groupBy("range").applyInArrow(spread_levels, "bundle long, range long, size long, packed binary")
    bundles = full.select("bundle", "doc_id", "text").groupBy("bundle").cogroup(levels.groupBy("bundle"))
    keyed = bundles.applyInArrow(partial(_keys_of_bundle, words=words, similarity=share), "doc_id long, key long")
    first = F.first("doc_id").over(Window.partitionBy("key").orderBy("doc_id"))
    sharing = keyed.withColumn("leader", first).where("doc_id <> leader").select("doc_id", "leader").distinct()
    copies = members.where("doc_id <> node")
    for column in ("doc_id", "leader"):
        node = copies.select(F.col("doc_id").alias(column), "node")
        sharing = sharing.join(node, column, "left").withColumn(column, F.coalesce("node", column)).drop("node")
    regions = connected_components(sharing.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")), f"{path}/regions")

    inside = regions.join(members.where("doc_id = node").select("node", "n_shingles").dropDuplicates(["node"]), "node")
    extent = inside.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != own))
    placed = inside.join(extent, "component").select("component", "node", own.alias("own"), F.explode(others).alias("other"))
    placed = placed.select("component", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    texts = full.select(F.col("doc_id").alias("node"), "text").join(placed, "node")
    links = texts.groupBy("component", "i", "j").applyInArrow(_comparison(words, share), "a long, b long")
    groups = connected_components(links, f"{path}/groups")

    found = members.join(groups, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    bare = sets.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(bare)


def drop_near_copies(docs: DataFrame, words: int = 3, similarity: float = 0.9) -> DataFrame:
    """The rows of `docs`, with all their columns, but of each group of near copies only the smallest doc_id."""
    groups = link_near_copies(docs, words, similarity)
    dropped = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
