"""Token ids as binary blocks, coded with a static range asymmetric numeral system (rANS).

``write_tokens`` puts documents in ascending doc_id order, encodes them and stores segments of
about two million ids.  A segment has one frequency table that its blocks share; each block is
coded on its own by 1,024 interleaved coders, so that numpy works on all of them at once.  A
block has a checksum, and checkpoints (the coders' states and the place in the payload) from
which parts of it can be decoded side by side.

A segment is a row of a Parquet table: Spark commits and reads it like any other table.

=============  ========================================================================
part, begin    place in the order: the number of the range of doc_ids, and the ids before in it
doc_ids        int64 little-endian, one for each document (``no_id`` counts leading null ids)
lengths        uint32, ids of each document, with the end id
table          zlib: uint32 count, ids and frequencies (they add up to 2**table_bits)
blocks         n ids, payload (uint32 words), checkpoints (each uint64 place, 1,024 states), crc32
=============  ========================================================================
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm.storage import lean, small_batches

LANES = 1024
BLOCK_IDS = 1 << 18
SEGMENT_IDS = 1 << 21
CHECKPOINT_STEPS = 128
END_ID = 2
SCHEMA = (
    "part int, begin long, n_ids long, no_id int, doc_ids binary, lengths binary, table_bits int, table binary, "
    "blocks array<struct<n:int,payload:binary,checkpoints:binary,crc:long>>"
)
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_END = END_ID.to_bytes(4, "little")
_MAX_KEPT_WORDS = 200_000


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """The ids of each distinct blank-free word, as little-endian uint32, encoded once while in use.

    Joined, they are the ids of the whole text, for a tokenizer that drops white space.  Words go
    through the tokenizer's own normalizer, splitter and model.  Most words are Latin letters,
    digits and ASCII marks, whose parts and spelling for the model follow from their characters,
    so they need only the last.

    Words last used before the latest ``_MAX_KEPT_WORDS`` new ones are forgotten.
    """

    _LATIN = "a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
    _MARKS = "!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"  # no apostrophe, which may join letters, and no start of a special token
    _PLAIN = re.compile(f"[{_LATIN}0-9{re.escape(_MARKS)}]+")
    _PARTS = re.compile(f"[{_LATIN}]+|[0-9]|[{re.escape(_MARKS)}]+")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenize = self.tokenizer.model.tokenize
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.older: dict[bytes, bytes] = {}
        self.by_word = self._whole("ab\n c. ") == self._whole("ab") + self._whole("c.")
        letters = "".join(chr(c) for c in range(0x100) if re.match(f"[{self._LATIN}]", chr(c)))
        self.spelling = str.maketrans({c: "".join(self._cut(c)) for c in letters})
        self.folds = self.spelling[ord("Q")] == "q"
        probe = self._cut(f"{letters}{self._MARKS}12{letters}") == [letters.translate(self.spelling), self._MARKS, "1", "2", letters.translate(self.spelling)]
        self.plain = self.by_word and probe and all("<" in s for s in self.special)

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _cut(self, text: str) -> list[str]:
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def _ids(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if self.plain and word.isalpha():
            parts = [text.translate(self.spelling)]
        elif self.plain and self._PLAIN.fullmatch(text):
            parts = self._PARTS.findall(text)
            if len(parts) > 1:  # each is a word of its own, and mostly known
                return b"".join([self[p.encode()] for p in parts])
            parts = [text.translate(self.spelling)]
        elif any(s in text for s in self.special):
            return self._whole(text)
        else:
            parts = self._cut(text)
        return _packed([t.id for p in parts for t in self.tokenize(p)])

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.pop(word, None)
        if ids is None:
            ids = self._ids(word)
        self[word] = ids
        return ids

    def age(self) -> None:
        """Forget the words not used since the last call."""
        self.older = dict(self)
        self.clear()

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text and the end id; a null text is an empty one."""
        if not text:
            return _END
        if not self.by_word:
            return self._whole(text) + _END
        if len(self) > _MAX_KEPT_WORDS:
            self.age()
        raw = text.encode("utf-8", "replace")
        if self.folds and b"<" not in raw:  # upper-case spellings of special tokens are no special tokens
            raw = raw.lower()
        return b"".join(map(self.__getitem__, raw.split())) + _END


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for each worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(definition)


class Frequencies:
    """A table of id frequencies that add up to ``2**bits``."""

    def __init__(self, ids: np.ndarray, freqs: np.ndarray, bits: int):
        self.ids, self.bits = ids, bits
        self.freqs = freqs.astype(np.uint64)
        self.begins = np.cumsum(self.freqs) - self.freqs

    @classmethod
    def of(cls, values: np.ndarray) -> Frequencies:
        counts = np.bincount(values)
        ids = np.flatnonzero(counts)
        counts = counts[ids]
        bits = max(16, (4 * len(ids)).bit_length())
        freqs = 1 + counts * ((1 << bits) - len(ids)) // counts.sum()
        freqs[freqs.argmax()] += (1 << bits) - freqs.sum()
        return cls(ids.astype(np.uint32), freqs, bits)

    def dump(self) -> bytes:
        return zlib.compress(np.concatenate([[len(self.ids)], self.ids, self.freqs]).astype("<u4").tobytes(), 1)

    @classmethod
    def load(cls, raw: bytes, bits: int) -> Frequencies:
        values = np.frombuffer(zlib.decompress(raw), "<u4")
        n = int(values[0])
        return cls(values[1 : n + 1], values[n + 1 :], bits)


def encode_block(values: np.ndarray, table: Frequencies, rank: np.ndarray) -> tuple[int, bytes, bytes, int]:
    """``rank`` maps an id to its row in ``table``.  Id ``i`` belongs to coder ``i % LANES``."""
    at = rank[values]
    freqs, begins, bits = table.freqs[at], table.begins[at], np.uint64(table.bits)
    limits = freqs << (np.uint64(63) - bits)
    states = np.full(LANES, _LOW, np.uint64)
    words, saved = [], []
    steps = -(-len(values) // LANES)
    for step in range(steps - 1, -1, -1):
        here = slice(step * LANES, (step + 1) * LANES)
        f = freqs[here]
        x = states[: len(f)]
        full = x >= limits[here]
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        whole = x // f
        states[: len(f)] = (whole << bits) + (x - whole * f) + begins[here]
        if step % CHECKPOINT_STEPS == 0:
            saved.append((step, states.copy()))
    words.reverse()
    places = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    checkpoints = b"".join(np.concatenate([[np.uint64(places[step])], s]).astype("<u8").tobytes() for step, s in reversed(saved))
    return len(values), b"".join(w.tobytes() for w in words), checkpoints, zlib.crc32(values.astype("<u4").tobytes())


def decode_block(n: int, payload: bytes, checkpoints: bytes, table: Frequencies, slots: np.ndarray, only: int | None = None) -> np.ndarray:
    """All ids of a block, or those from checkpoint ``only`` to the next one.

    ``slots`` has the row in ``table`` for each of the ``2**bits`` values.
    """
    saved = np.frombuffer(checkpoints, "<u8").reshape(-1, LANES + 1)
    words, bits = np.frombuffer(payload, "<u4").astype(np.uint64), np.uint64(table.bits)
    first, last = (0, -(-n // LANES)) if only is None else (only * CHECKPOINT_STEPS, min((only + 1) * CHECKPOINT_STEPS, -(-n // LANES)))
    place, states = int(saved[only or 0][0]), saved[only or 0][1:].copy()
    out, mask = [], np.uint64((1 << table.bits) - 1)
    for step in range(first, last):
        x = states[: min(LANES, n - step * LANES)]
        slot = x & mask
        at = slots[slot]
        out.append(at)
        x = table.freqs[at] * (x >> bits) + slot - table.begins[at]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | words[place : place + len(low)]
        place += len(low)
        states[: len(x)] = x
    return table.ids[np.concatenate(out)] if out else np.empty(0, np.uint32)


def _segment(part: int, begin: int, doc_ids: list, texts: list[bytes]) -> dict:
    values = np.frombuffer(b"".join(texts), "<u4")
    table = Frequencies.of(values)
    rank = np.zeros(int(table.ids[-1]) + 1, np.int32)
    rank[table.ids] = np.arange(len(table.ids))
    return {
        "part": part, "begin": begin, "n_ids": len(values), "no_id": sum(pd.isna(i) for i in doc_ids),
        "doc_ids": np.array([0 if pd.isna(i) else i for i in doc_ids], "<i8").tobytes(), "lengths": np.array([len(t) // 4 for t in texts], "<u4").tobytes(),
        "table_bits": table.bits, "table": table.dump(),
        "blocks": [dict(zip(("n", "payload", "checkpoints", "crc"), encode_block(values[i : i + BLOCK_IDS], table, rank), strict=True)) for i in range(0, len(values), BLOCK_IDS)],
    }


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and store the segments at ``path``.

    The driver reads the tokenizer's file and sends it along.  Rows with a null id come first;
    rows with the same id follow each other.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    @lean
    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, begin = _encoder(definition), TaskContext.get().partitionId(), 0
        ids, texts, size = [], [], 0
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"].array, rows["text"], strict=True):
                ids.append(doc_id)
                texts.append(encoder.encode(text))
                size += len(texts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield pd.DataFrame([_segment(part, begin, ids, texts)])
                    ids, texts, size, begin = [], [], 0, begin + size
        if texts:
            yield pd.DataFrame([_segment(part, begin, ids, texts)])
        encoder.age()  # the worker lives on, and may do other work next

    small_batches(docs.sparkSession)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(encoded, SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, ids (little-endian uint32) of every document.

    Segments are decoded in parallel; a block whose ids do not match its checksum is an error.
    """
    stored = spark.read.schema(SCHEMA).parquet(path)
    # One number for each range of doc_ids, so as few as there were tasks.
    totals = dict(stored.groupBy("part").agg(F.sum("n_ids")).collect())
    before, total = {}, 0
    for part in sorted(totals):
        before[part] = total
        total += totals[part]

    @lean
    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for r in rows.itertuples():
                table = Frequencies.load(r.table, r.table_bits)
                slots = np.repeat(np.arange(len(table.ids), dtype=np.int32), table.freqs.astype(np.int64))
                values = []
                for b in r.blocks:
                    ids = decode_block(b["n"], b["payload"], b["checkpoints"], table, slots)
                    if zlib.crc32(ids.astype("<u4").tobytes()) != b["crc"]:
                        raise ValueError(f"damaged block in part {r.part}, from {r.begin} of {path}")
                    values.append(ids)
                raw = np.concatenate(values).astype("<u4").tobytes()
                lengths = np.frombuffer(r.lengths, "<u4").astype(np.int64)
                ends = np.cumsum(lengths)
                doc_ids = pd.array(np.frombuffer(r.doc_ids, "<i8"), dtype="Int64")
                doc_ids[: r.no_id] = pd.NA
                yield pd.DataFrame({"doc_id": doc_ids, "start": before[r.part] + r.begin + ends - lengths, "n_tokens": lengths, "ids": [raw[4 * (e - n) : 4 * e] for e, n in zip(ends, lengths, strict=True)]})

    return stored.mapInPandas(decoded, "doc_id long, start long, n_tokens long, ids binary")

