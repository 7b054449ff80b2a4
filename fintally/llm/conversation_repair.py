"""Repairs the order of speakers in conversations at the lowest cost.

A sound conversation is empty, or an optional system turn followed by user and assistant turns
in alternation, the assistant last.  Turns may be kept, given another role, deleted or inserted.

Each turn is a symbol: its role and its fault.  What a run of turns costs depends only on the
speaker before it and the one wanted after it, so a run is a small min-plus matrix, and the
matrices of neighbouring runs multiply.  Runs that recur in many conversations are found by
Re-Pair, which replaces the most frequent pair of neighbours by a rule; each rule's matrix is
multiplied once and serves every conversation.  An entry keeps its edits as a rope, so that long
conversations do not copy them at every level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fintally.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
TRUNCATED = 3
SPACE = " \t\n\x0b\x0c\r"

#: Before the first turn, after a system, after a user and after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The fewest inserted turns that lead from one speaker to another.
_INSERTS = {(START, USER): 1, (START, ASSISTANT): 2, (SYSTEM, USER): 1, (SYSTEM, ASSISTANT): 2, (USER, ASSISTANT): 1, (ASSISTANT, USER): 1} | {(s, s): 0 for s in range(4)}

#: Turns as symbols: lower case for whole texts, upper case for truncated ones, "x" for turns that must go.
SYMBOLS = "xsuaoSUAO"
#: A rule costs as much as some four steps through a conversation, so it must save more.
LEAST_USES = 5
MAX_RULES = 500
#: Conversations that are repaired with one set of rules, and their turns.
GROUP, GROUP_TURNS = 8192, 1 << 20

Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def _pieces(rope: Rope) -> Iterator[str]:
    stack = [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            yield top
        else:
            stack += (top[1], top[0])


def _cheaper(a: tuple[int, Rope], b: tuple[int, Rope] | None) -> bool:
    """Whether ``a`` costs less than ``b``, or as much with edits that come first in ASCII order.

    Edits of equal cost for the same turns never begin with one another, since they would differ
    by insertions alone; so the order of two runs stays that of the conversations they stand in.
    """
    if b is None or a[0] != b[0]:
        return b is None or a[0] < b[0]
    letters = zip((c for p in _pieces(a[1]) for c in p), (c for p in _pieces(b[1]) for c in p), strict=False)
    return next((x < y for x, y in letters if x != y), False)


def _turn_matrix(symbol: str) -> Matrix:
    """The cheapest way past one turn, with insertions before it, from each speaker to each other."""
    out: Matrix = {}
    extra = TRUNCATED if symbol.isupper() else 0
    for (before, at), n in _INSERTS.items():
        edits = [(DELETE, "D", at)]
        if symbol != "x":
            edits += [(KEEP + extra, "K", _FOLLOWS.get((at, symbol.lower())))]
            edits += [(REROLE + extra, "R", _FOLLOWS.get((at, role))) for role in "ua"]
        for cost, letter, after in edits:
            found = (INSERT * n + cost, "I" * n + letter)
            if after is not None and _cheaper(found, out.get((before, after))):
                out[before, after] = found
    return out


def _product(left: Matrix, right: Matrix) -> Matrix:
    out: Matrix = {}
    for ((a, mid), (cost, edits)), ((start, b), (more, rest)) in product(left.items(), right.items()):
        if mid == start:
            found = (cost + more, (edits, rest))
            if _cheaper(found, out.get((a, b))):
                out[a, b] = found
    return out


#: What closes a conversation after each speaker: nothing, or the turns that it lacks.
_END: Matrix = {(s, START): (INSERT * n, "I" * n) for s, n in ((START, 0), (SYSTEM, 2), (USER, 1), (ASSISTANT, 0))}


def _repair_pairs(codes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Re-Pair over sequences that are separated by -1: the shortened sequences, and the rules."""
    rules: list[tuple[int, int]] = []
    while len(rules) < MAX_RULES:
        size = len(SYMBOLS) + len(rules)
        pairs = np.where((codes[:-1] >= 0) & (codes[1:] >= 0), codes[:-1] * size + codes[1:], -1)
        counts = np.bincount(pairs[pairs >= 0], minlength=1)
        best = int(counts.argmax())
        if counts[best] < LEAST_USES:
            break
        at = np.flatnonzero(pairs == best)
        if best // size == best % size:  # in a run of one symbol, pairs overlap
            first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))) % 2 == 0]
        codes[at] = size
        codes = np.delete(codes, at + 1)
        rules.append(divmod(best, size))
    return codes, rules


def repairs(conversations: Iterable[str]) -> dict[str, tuple[int, str]]:
    """The lowest cost and its edits (initials in order) for each distinct sequence of symbols."""
    known = list(dict.fromkeys(conversations))
    codes = np.array([SYMBOLS.find(c) for c in "|".join(known) + "|"], np.int64)
    codes, rules = _repair_pairs(codes)
    matrices = [_turn_matrix(s) for s in SYMBOLS]
    for left, right in rules:
        matrices.append(_product(matrices[left], matrices[right]))
    found, at = {}, iter(codes.tolist())
    for symbols in known:
        path: Matrix = {(START, START): (0, "")}
        for code in iter(lambda: next(at), -1):
            path = _product(path, matrices[code])
        cost, edits = _product(path, _END)[START, START]
        found[symbols] = cost, "".join(_pieces(edits))
    return found


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _turns(rows: DataFrame) -> DataFrame:
    """The columns that count, null roles and texts as one space, and what orders turns of one number."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    return rows.select("conv_id", "turn", role, text).withColumn("tie", F.md5("text"))


_PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _summary(conv_id: int | None, turns: Iterable[tuple]) -> tuple[str, dict]:
    """The symbols of one conversation, and its counts of faults."""
    counts, illegal, before = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
    first = last = None
    distinct, symbols = 0, []
    for _, turn, initial, fault in turns:
        if turn is not None and turn != last:
            distinct, last = distinct + 1, turn
            first = turn if first is None else first
        if fault:
            counts[fault] += 1
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        role = initial if initial in ("s", "u", "a") else "o"
        symbols.append("x" if fault in ("blank", "duplicate") else role.upper() if fault else role)
    gaps = 0 if first is None else last - first + 1 - distinct
    return "".join(symbols), {"conv_id": conv_id, "gaps": gaps, **counts, "illegal": illegal}


def repair_plans(rows: DataFrame) -> DataFrame:
    """How to repair each conversation of ``rows`` (conv_id, turn, role, text), one row for each.

    * gaps: turn numbers that are missing between the first and the last;
    * blank, duplicate, truncated: turns by their first fault: no text, role and text seen before
      in the conversation, no closing ``.``, ``!`` or ``?``;
    * illegal: neighbouring turns whose roles do not follow one another;
    * cost and audit: the cheapest repair and its edits in order, K(eep), R(erole), D(elete) and
      I(nsert); of equal ones the first in ASCII order.

    Turns stand by number, nulls first; turns of one number by role and a checksum of their text.
    A null role or text is one space, rows without a conv_id are one conversation, and no rows give
    no plans.  A conversation passes through one task turn by turn, which keeps a byte for each.
    """
    seen = Window.partitionBy("conv_id", "role", "tie").orderBy("turn")
    end = F.rtrim("text", F.lit(SPACE))
    faults = (
        _turns(rows).select("conv_id", "turn", "role", "tie", F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))
        .repartition("conv_id").withColumn("fault", F.when((F.row_number().over(seen) > 1) & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault")))
        .sortWithinPartitions("conv_id", "turn", "role", "tie").select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    )

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple[str, dict]] = []
        size = 0

        def done() -> pa.RecordBatch:
            best = repairs(symbols for symbols, _ in group)
            return pa.RecordBatch.from_pylist([{**counts, "cost": best[s][0], "audit": best[s][1]} for s, counts in group], schema)

        for conv_id, turns in groupby(_rows(batches), itemgetter(0)):
            group.append(_summary(conv_id, turns))
            size += len(group[-1][0])
            if len(group) >= GROUP or size >= GROUP_TURNS:
                yield done()
                group, size = [], 0
        if group:
            yield done()

    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in _PLAN.split(", ")])
    return faults.mapInArrow(planned, _PLAN)


def _edited(turns: Iterable[tuple], edits: Iterator[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that the edits leave or insert."""
    last = ""
    following = lambda: "assistant" if last == "u" else "user"
    for *_, role, text, _ in turns:
        for edit in edits:
            if edit == "D":
                break
            new = role if edit == "K" else following()
            last = new[:1]
            yield new, "" if edit == "I" else text
            if edit != "I":
                break
    for _ in edits:
        new = following()
        last = new[:1]
        yield new, ""


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """conv_id, position (from 0), role and text of the conversations after their repair.

    A conversation's turns are neighbours in one partition, in order.  ``plans`` are those of
    ``repair_plans`` for the same rows; they travel ahead of the turns in the same shuffle.
    """
    turns = _turns(rows).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select("conv_id", *(F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"), ("tie", "string"))), "audit")
    both = heads.unionByName(turns).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "tie").drop("tie", "turn")

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        size = 0
        for conv_id, turns in groupby(_rows(batches), itemgetter(0)):
            for position, (role, text) in enumerate(_edited(turns, iter(next(turns)[3]))):
                out.append((conv_id, position, role, text))
                size += len(text) + 50
                if size > 1 << 21:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    types, names = (pa.int64(), pa.int64(), pa.string(), pa.string()), ["conv_id", "position", "role", "text"]
    return both.mapInArrow(applied, "conv_id long, position long, role string, text string")


def repair_report(rows: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The plan of each conversation, and the SHA-256 of its repaired ``role:text`` lines.

    ``conv_ids`` names every conversation to report on, also those that have no rows left; these
    have no faults, cost nothing and are empty.
    """
    plans = stored(repair_plans(rows), "repair_plans")

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, turns in groupby(_rows(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for _, position, role, text in turns:
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            out.append({"conv_id": conv_id, "repaired_sha256": digest.hexdigest()})
        yield pa.RecordBatch.from_pylist(out, pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))

    digests = repaired_turns(rows, plans).mapInArrow(digested, "conv_id long, repaired_sha256 string")
    found = conv_ids.select("conv_id").distinct()
    for part in (plans, digests):
        found = found.unionByName(part, allowMissingColumns=True)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.groupBy("conv_id").agg(
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counts), F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
