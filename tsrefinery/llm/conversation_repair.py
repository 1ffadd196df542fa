"""Repair of conversations so that user and assistant take turns, at the least cost of edits.

A repaired conversation is empty, or consists of pairs of a user's and an assistant's turn, after
at most one turn of the system.  Which edits are cheapest depends only on a conversation's
signature: the roles and faults of its turns.  Signatures are read from their ends and those that
end alike share one automaton: the cost to the end and the best edits are computed once for each
distinct ending and state of the grammar, whatever number of conversations end so.

| Edit | Letter | Cost |
| --- | --- | --- |
| Keep a turn | K | 0, and 1 if it is truncated |
| Give a turn the role user or assistant | R | 2, and 1 if it is truncated |
| Delete a turn, as must be done with blank and repeated ones | D | 3 |
| Insert a turn without text | I | 2 |
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsrefinery.session import run_dir

WHITE_SPACE = " \t\n\x0b\f\r"

#: States of the grammar: nothing yet, after the system's turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow in each state, and the state after it; at the start the system's may, too.
FOLLOWS = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
NEVER = (1 << 60, None)

#: Signs of a signature: s, u, a or x (another role), in upper case if truncated; - for turns to delete.
DELETED = "-"
REPORT = "conv_id long, signature string, gaps long, blank long, duplicate long, truncated long, illegal long"
TURNS = "conv_id long, place long, role string, text string"


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and repair them: a report and the repaired turns.

    `turns` has conv_id, turn, role and text.  Turns are taken in the order of turn (NULL first), and
    by role and text where it repeats; NULL roles and texts count as one space.  A turn's first fault counts: blank;
    duplicate, if its role and text came before; truncated, if it does not end in `.`, `!` or `?`.

    The report has one row per conv_id (NULL is one conversation): gaps, the missing numbers
    between its first and last turn; blank, duplicate, truncated; illegal, neighbours that may not follow
    each other; cost; and audit, the letters of the cheapest edits (of equal ones, the least in ASCII).
    The repaired turns have conv_id, place (from 0), role and text; those of one conversation
    follow each other in one task, in order.  Tasks hold a few turns at a time and one letter for
    each turn of a conversation, however long its texts are.
    """
    path = run_dir(turns.sparkSession, "conversations")
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))
    _find_faults(turns).write.parquet(f"{path}/faults")
    faults = turns.sparkSession.read.parquet(f"{path}/faults")

    signatures = faults.select("signature").distinct().withColumn("ending", F.reverse("signature"))
    plans = signatures.repartitionByRange("ending").sortWithinPartitions("ending").drop("ending")
    plans = plans.mapInArrow(_plan, "signature string, cost long, audit string")
    plans.write.parquet(f"{path}/plans")
    report = faults.join(turns.sparkSession.read.parquet(f"{path}/plans"), "signature").drop("signature")

    # A conversation's edits go ahead of its turns.
    edits = report.select("conv_id", F.col("audit").alias("edits"))
    sent = turns.unionByName(edits, allowMissingColumns=True).repartition("conv_id")
    order = [F.col("conv_id"), F.col("edits").isNull(), F.col("turn"), F.col("role"), F.col("digest")]
    repaired = sent.sortWithinPartitions(*order).select("conv_id", "edits", "role", "text").mapInArrow(_repair, TURNS)
    return report, repaired


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation in `repair_conversations`' turns: `role:text`, joined by line ends.

    Returns conv_id and repaired_sha256; conversations without a turn have no row.
    """
    return repaired.mapInArrow(_digest, "conv_id long, repaired_sha256 string")


def _find_faults(turns: DataFrame) -> DataFrame:
    stripped = F.rtrim("text", F.lit(WHITE_SPACE))
    seen = F.expr("row_number() over (partition by conv_id, role, digest order by turn)")
    initial = F.left("role", F.lit(1))
    sign = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    marked = turns.select(
        "conv_id", "turn", "role", "digest", sign.alias("sign"), (stripped == "").alias("blank"),
        (~F.right(stripped, F.lit(1)).isin(".", "!", "?")).alias("cut"), seen.alias("seen"),
    )
    order = ["conv_id", "turn", "role", "digest", "seen"]
    return marked.repartition("conv_id").sortWithinPartitions(*order).select(
        "conv_id", "turn", "sign", "blank", "cut", (F.col("seen") > 1).alias("again")
    ).mapInArrow(_report, REPORT)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature and faults of each conversation, from its turns in order."""
    names = pa.schema([("conv_id", "int64"), ("signature", "string"), *((n, "int64") for n in ("gaps", "blank", "duplicate", "truncated", "illegal"))])
    done: list[dict] = []
    now, signs, last_turn, last_sign = None, [], None, None

    def finish() -> None:
        if now:
            now["signature"] = "".join(signs)
            done.append(now)

    for batch in batches:
        for conv_id, turn, sign, blank, cut, again in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or conv_id != now["conv_id"]:
                finish()
                now = dict.fromkeys(names.names, 0) | {"conv_id": conv_id}
                signs, last_turn, last_sign = [], None, None
            if turn is not None and turn != last_turn:
                now["gaps"] += turn - last_turn - 1 if last_turn is not None else 0
                last_turn = turn
            now["illegal"] += last_sign is not None and last_sign + sign not in ("su", "ua", "au")
            last_sign = sign
            if blank or again:
                now["blank" if blank else "duplicate"] += 1
                signs.append(DELETED)
            else:
                now["truncated"] += cut
                signs.append(sign.upper() if cut else sign)
        yield pa.RecordBatch.from_pylist(done, names)
        done.clear()
    finish()
    yield pa.RecordBatch.from_pylist(done, names)


def _less(one: tuple, other: tuple) -> bool:
    """Whether a cost with its edits (a letter and the edits after it) comes before another."""
    if one[0] != other[0]:
        return one[0] < other[0]
    a, b = one[1], other[1]
    while a is not b and a and b and a[0] == b[0]:
        a, b = a[1], b[1]
    return a is not b and (a is None or b is not None and a[0] < b[0])


def _with_inserts(best: list[tuple]) -> list[tuple]:
    """Let turns be inserted before an ending; `best` has the cheapest edits of each state without that."""
    def inserted(state: int, after: list[tuple]) -> tuple:
        cost, edits = after[FOLLOWS[state][1]]
        return min_of(best[state], (cost + 2, ("I", edits)))

    def min_of(one: tuple, other: tuple) -> tuple:
        return other if _less(other, one) else one

    # Inserting both a user's and an assistant's turn leads back to the same state and only costs.
    paired = [*best]
    paired[USER], paired[ASSISTANT] = inserted(USER, best), inserted(ASSISTANT, best)
    return [inserted(START, paired), inserted(SYSTEM, paired), paired[USER], paired[ASSISTANT]]


def _before(sign: str, after: list[tuple]) -> list[tuple]:
    """The cheapest edits of each state for an ending that starts with `sign`, from those of the rest."""
    best = []
    for state in range(4):
        options = [(after[state][0] + 3, ("D", after[state][1]))]
        if sign != DELETED:
            role, following = FOLLOWS[state]
            extra = sign.isupper()
            kept = SYSTEM if state == START and sign in "sS" else following if sign.lower() == role[0] else None
            if kept is not None:
                options.append((after[kept][0] + extra, ("K", after[kept][1])))
            options.append((after[following][0] + 2 + extra, ("R", after[following][1])))
        least = options[0]
        for option in options[1:]:
            least = option if _less(option, least) else least
        best.append(least)
    return _with_inserts(best)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and letters of the cheapest edits of signatures, which come sorted from their ends."""
    # endings[k]: the cheapest edits of each state for the last k signs of the signature at hand.
    endings, last = [_with_inserts([(0, None), NEVER, NEVER, (0, None)])], ""
    for batch in batches:
        costs, audits = [], []
        for signature in batch["signature"].to_pylist():
            backwards = signature[::-1]
            del endings[len(commonprefix([backwards, last])) + 1 :]
            for sign in backwards[len(endings) - 1 :]:
                endings.append(_before(sign, endings[-1]))
            last = backwards
            cost, edits = endings[-1][START]
            letters = []
            while edits:
                letters.append(edits[0])
                edits = edits[1]
            costs.append(cost)
            audits.append("".join(letters))
        yield pa.RecordBatch.from_arrays([batch["signature"], pa.array(costs, pa.int64()), pa.array(audits, pa.string())], names=["signature", "cost", "audit"])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out edits, which come ahead of each conversation's turns."""
    names = pa.schema([("conv_id", "int64"), ("place", "int64"), ("role", "string"), ("text", "string")])
    out: list[tuple] = []
    conv_id, edits, at, place, state = None, "", 0, 0, START

    def put(role: str, text: str, following: int) -> None:
        nonlocal place, state
        out.append((conv_id, place, role, text))
        place, state = place + 1, following

    def insert() -> None:
        nonlocal at
        while edits[at : at + 1] == "I":
            put(FOLLOWS[state][0], "", FOLLOWS[state][1])
            at += 1

    for batch in batches:
        for next_id, next_edits, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if next_edits is not None:
                insert()
                conv_id, edits, at, place, state = next_id, next_edits, 0, 0, START
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit == "K":
                put(role, text, SYSTEM if role[0] == "s" else FOLLOWS[state][1])
            elif edit == "R":
                put(FOLLOWS[state][0], text, FOLLOWS[state][1])
        yield _rows(out, names)
        out.clear()
    insert()
    yield _rows(out, names)


def _rows(rows: list[tuple], names: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(names), names)], schema=names)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = pa.schema([("conv_id", "int64"), ("repaired_sha256", "string")])
    done: list[tuple] = []
    now, digest = None, None
    for batch in batches:
        for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if place == 0:
                if digest:
                    done.append((now, digest.hexdigest()))
                now, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        yield _rows(done, names)
        done.clear()
    if digest:
        yield _rows([(now, digest.hexdigest())], names)
