"""Token files: the ids of all documents, in ascending document order, packed into 64-bit words.

A token file is a Parquet folder whose rows are segments: consecutive documents with their
ids in Simple-8b blocks.  Parquet gives it Spark's commit protocol (a task that is run again
after a lost executor leaves no second copy) and any storage that Spark can write to; the
payload columns are plain little-endian words that a loader decodes without Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsrefinery.llm import simple8b
from tsrefinery.llm.tokens import ids_crc32, piece_encoder, tokenizer_path, with_end

#: Ids per segment, unless one document alone has more.
SEGMENT_IDS = 1 << 20

SEGMENT_SCHEMA = """shard int, shard_ids_before long, n_ids long, doc_ids array<long>, lengths array<long>,
    words binary, block_starts binary, escapes binary"""


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, tokenizer_dir: str | None = None
) -> None:
    """Write the ids of every whole `text` of `docs` (doc_id, text), each followed by `end_id`, to `path`.

    A NULL text counts as empty and leaves only its end id.  Rows without doc_id come first; rows
    that share a doc_id stay side by side, ordered by text.  Other columns are ignored.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encode = partial(_segments, tokenizer=tokenizer, folder=tokenizer_dir, end_id=end_id)
    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(path)


def _segments(
    batches: Iterator[pa.RecordBatch], tokenizer: str, folder: str | None, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Pack the documents of one task, in their order, into segments."""
    encoder = piece_encoder(tokenizer_path(tokenizer, folder))
    shard, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        ids, lengths = with_end(*encoder.encode(batch["text"].to_pylist()), end_id)
        ends = np.cumsum(lengths)
        doc_ids, row = batch["doc_id"].to_pylist(), 0
        while row < len(lengths):
            first = ends[row] - lengths[row]
            upto = max(row + 1, int(np.searchsorted(ends, first + SEGMENT_IDS, side="right")))
            own = ids[first : ends[upto - 1]]
            words, block_starts, escapes = simple8b.encode(own)
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([shard], pa.int32()),
                    "shard_ids_before": pa.array([before], pa.int64()),
                    "n_ids": pa.array([len(own)], pa.int64()),
                    "doc_ids": pa.array([doc_ids[row:upto]], pa.list_(pa.int64())),
                    "lengths": pa.array([lengths[row:upto]], pa.list_(pa.int64())),
                    "words": pa.array([words.astype("<u8").tobytes()], pa.binary()),
                    "block_starts": pa.array([block_starts.astype("<u4").tobytes()], pa.binary()),
                    "escapes": pa.array([escapes.astype("<u8").tobytes()], pa.binary()),
                }
            )
            row, before = upto, before + len(own)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of the token files at `path`.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers) and, on request, the ids themselves.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ids_before")
    )
    # One row for each task that wrote the files, whatever the number of documents.
    placed = segments.join(F.broadcast(shards), "shard").withColumn(
        "start", F.col("ids_before") + F.col("shard_ids_before")
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    payload = placed.select("start", "n_ids", "doc_ids", "lengths", "words", "block_starts", "escapes")
    return payload.mapInArrow(partial(_documents, with_ids=with_ids), schema)


def _documents(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Unpack segments into a row per document."""
    for batch in batches:
        for segment in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
            ids = simple8b.decode(
                np.frombuffer(segment["words"], "<u8"),
                np.frombuffer(segment["block_starts"], "<u4"),
                np.frombuffer(segment["escapes"], "<u8"),
                segment["n_ids"],
            )
            lengths = np.array(segment["lengths"], np.int64)
            ends = np.cumsum(lengths)
            own = [ids[end - length : end] for end, length in zip(ends, lengths)]
            columns = {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": pa.array(segment["start"] + ends - lengths, pa.int64()),
                "n_tokens": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array([ids_crc32(x) for x in own], pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array([x.astype(np.int64) for x in own], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)
