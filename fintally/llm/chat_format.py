"""Formats conversations as token ids with a loss mask over what the assistant says.

A conversation is rendered whole, ``<|turn|>role<|text|>text<|end|>`` for each turn, and encoded
once.  The vocabulary spells bytes, so the lengths of the tokens give their offsets; the mask
comes from looking up each token among the sorted spans of the assistant's texts.  The three
markers are tokens of their own, so no token straddles the edge of a text.

Control strings within texts get a backslash after their first character, one more than they may
have already, which reading takes away again.  That covers the markers here and the usual ones of
other templates: ``<|...|>``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKERS = (TURN, TEXT, END)
#: How the vocabulary's authors split text before merging pairs.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CONTROL = r"(?=\|\w+\|>|/?s>|/?INST\])"
_BARE = re.compile(r"([<\[]\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[]\\*)\\" + _CONTROL)
#: A conversation longer than this is stored in several rows, cut between turns.
PART_BYTES = 1 << 20

SCHEMA = "conv_id long, part int, more boolean, ids array<int>, loss array<boolean>"
_ARROW = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("more", pa.bool_()), ("ids", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_()))])


def escape(text: str) -> str:
    return _BARE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class Vocabulary:
    """A byte-level vocabulary of ranks with the template's markers behind its last id."""

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.first_marker = max(ranks.values()) + 1
        self.encoding = tiktoken.Encoding("chats", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={m: self.first_marker + i for i, m in enumerate(MARKERS)})
        self.lengths = np.zeros(self.first_marker + len(MARKERS), np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.lengths[self.first_marker :] = [len(m) for m in MARKERS]

    def text(self, ids: np.ndarray) -> str:
        return unescape(self.encoding.decode_bytes(ids.tolist()).decode())

    def encode(self, turns: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of the rendered turns, and which of them the model learns to say."""
        pieces, begins, ends, size = [], [], [], 0
        for role, text in turns:
            head, said = f"{TURN}{escape(role)}{TEXT}", escape(text)
            pieces += (head, said, END)
            begin = size + len(head.encode())
            end = begin + len(said.encode())
            size = end + len(END)
            if role == "assistant":
                begins.append(begin)
                ends.append(end)
        ids = np.array(self.encoding.encode("".join(pieces), allowed_special="all"), np.int64)
        stops = np.cumsum(self.lengths[ids])
        span = np.searchsorted(begins, stops - self.lengths[ids], "right")
        return ids, stops <= np.r_[-1, ends][span]

    def turns(self, ids: np.ndarray, loss: np.ndarray) -> Iterator[tuple[str, str, str, int]]:
        """Role, text, the text under the loss mask and the length as formatted, of each turn."""
        marks = np.flatnonzero(ids >= self.first_marker).reshape(-1, len(MARKERS))
        for turn, text, end in marks.tolist():
            said, learned = ids[text + 1 : end], loss[text + 1 : end]
            role = self.text(ids[turn + 1 : text])
            whole = self.text(said)
            yield role, whole, whole if learned.all() else self.text(said[learned]), len(escape(role) + escape(whole)) + sum(map(len, MARKERS))


@lru_cache(maxsize=1)
def _vocabulary(ranks_file: bytes) -> Vocabulary:
    return Vocabulary(ranks_file)


def _read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _parts(turns: Iterable[tuple]) -> Iterator[tuple[bool, list[tuple[str, str]]]]:
    """The turns of one conversation in parts, each with whether another one follows."""
    part: list[tuple[str, str]] = []
    size = 0
    for _, role, text in turns:
        if size >= PART_BYTES:
            yield True, part
            part, size = [], 0
        part.append((role, text))
        size += len(text)
    yield False, part


def write_chats(rows: DataFrame, ranks_file: str, path: str) -> None:
    """Store the conversations of ``rows`` (conv_id, turn, role, text) at ``path`` as tokens.

    One row for each conversation: ``ids`` and, for each id, whether it counts in the ``loss``;
    a conversation of more than a megabyte takes several rows, numbered by ``part``, and all but
    the last say that there is ``more``.  ``ranks_file`` is a byte-level vocabulary of lines with
    a base64 token and its rank, read by the driver and sent along.

    Turns stand by number, nulls first, then by role and text.  Null roles and texts are empty;
    rows without a conv_id are one conversation; no rows give no conversations.
    """
    ranks = _read_ranks(ranks_file)

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        out: list[tuple] = []
        size = 0
        for conv_id, turns in groupby((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True)), itemgetter(0)):
            for number, (more, part) in enumerate(_parts(turns)):
                ids, loss = vocabulary.encode(part)
                out.append((conv_id, number, more, ids, loss))
                size += len(ids)
                if size > 1 << 19:
                    yield _batch(out)
                    out, size = [], 0
        if out:
            yield _batch(out)

    whole = rows.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ordered = whole.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    ordered.mapInArrow(formatted, SCHEMA).write.option("compression", "zstd").parquet(path)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    conv_ids, parts, more, ids, loss = zip(*rows, strict=True)
    edges = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
    lists = (pa.ListArray.from_arrays(edges, pa.array(np.concatenate(v), t)) for v, t in ((ids, pa.int32()), (loss, pa.bool_())))
    return pa.RecordBatch.from_arrays([pa.array(conv_ids, pa.int64()), pa.array(parts, pa.int32()), pa.array(more, pa.bool_()), *lists], schema=_ARROW)


def _stored_turns(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[tuple]:
    for batch in batches:
        ids, loss = batch.column("ids"), batch.column("loss")
        for row, conv_id in enumerate(batch.column("conv_id").to_pylist()):
            for turn in vocabulary.turns(ids[row].values.to_numpy(), loss[row].values.to_numpy(zero_copy_only=False)):
                yield conv_id, *turn


def _by_conversation(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with the parts of each conversation side by side; only long ones are moved."""
    chats = spark.read.schema(SCHEMA).parquet(path)
    long = chats.filter("part > 0 or more").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return chats.filter("part = 0 and not more").unionByName(long)


def read_turns(spark: SparkSession, ranks_file: str, path: str) -> DataFrame:
    """conv_id, position (from 0), role, text and learned (the text under the loss mask) of each stored turn."""
    ranks = _read_ranks(ranks_file)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, turns in groupby(_stored_turns(batches, _vocabulary(ranks)), itemgetter(0)):
            for position, (_, role, text, learned, _) in enumerate(turns):
                yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "position": position, "role": role, "text": text, "learned": learned}], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("learned", pa.string())])
    return _by_conversation(spark, path).mapInArrow(decoded, "conv_id long, position long, role string, text string, learned string")


def chat_report(spark: SparkSession, ranks_file: str, path: str) -> DataFrame:
    """What the stored tokens of each conversation say, as counts and checksums.

    n_turns; turns_sha256 of each turn's role and text, a line break after both; loss_chars and
    loss_sha256 of all text under the loss mask; formatted_chars, markers and escapes included.
    """
    ranks = _read_ranks(ranks_file)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, turns in groupby(_stored_turns(batches, _vocabulary(ranks)), itemgetter(0)):
            said, learned = hashlib.sha256(), hashlib.sha256()
            n = chars = formatted = 0
            for _, role, text, loss, length in turns:
                said.update(f"{role}\n{text}\n".encode())
                learned.update(loss.encode())
                n, chars, formatted = n + 1, chars + len(loss), formatted + length
            out.append((conv_id, n, said.hexdigest(), chars, learned.hexdigest(), formatted))
            if len(out) == 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], schema)
                out = []
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], schema)

    columns = {"conv_id": "long", "n_turns": "long", "turns_sha256": "string", "loss_chars": "long", "loss_sha256": "string", "formatted_chars": "long"}
    schema = pa.schema([(c, pa.int64() if t == "long" else pa.string()) for c, t in columns.items()])
    return _by_conversation(spark, path).mapInArrow(summed, ", ".join(f"{c} {t}" for c, t in columns.items()))
