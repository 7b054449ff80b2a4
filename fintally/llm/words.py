"""Words of a text and 64-bit hashes of word windows, vectorised with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_GROUP_BYTES = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_IN_WORD = np.array([c not in b" \t\n\r\x0b\x0c" for c in range(256)])
_CODE = np.array([(c + 1) * 0xBF58476D1CE4E5B9 ** 3 % (1 << 64) ^ (c + 1) * 0x94D049BB133111EB % (1 << 64) for c in range(256)], np.uint64)


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """The runs of characters other than ASCII white space, as UTF-8; ``lower`` folds A-Z only."""
    raw = (text or "").encode("utf-8", "replace")
    return (raw.lower() if lower else raw).split()


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base and of its inverse, kept for the next text."""
    global _kept
    if len(_kept[0]) < n:
        size = 1 << n.bit_length()
        _kept = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)]) for base in (_STEP, _INVERSE))
    return _kept[0][:n], _kept[1][:n]


_kept = (np.empty(0, np.uint64), np.empty(0, np.uint64))


def _hash_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the start of each word.

    A word's hash is a polynomial in its bytes, read off the running sum over the whole text.
    """
    inside = _IN_WORD.take(codes)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_CODE.take(codes) * power[:-1], out=total[1:])
    return _mixed((total[ends] - total[starts]) * inverse[starts]), starts


def hashed(texts: Iterable[str | None], *sizes: int, lower: bool = False) -> Iterator[tuple[np.ndarray, ...]]:
    """For each whole text: the hash of each of its words, then its window hashes of each size.

    The words are those of ``words_of``.  Short texts are hashed together, 256 KB at a time,
    which saves most of numpy's cost for each call; its arrays take some forty times that.
    """
    group: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "replace")
        group.append(raw.lower() if lower else raw)
        size += len(raw) + 1
        if size >= _GROUP_BYTES:
            yield from _hash_group(group, sizes)
            group, size = [], 0
    if group:
        yield from _hash_group(group, sizes)


def _hash_group(group: list[bytes], sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, ...]]:
    hashes, starts = _hash_words(np.frombuffer(b"\n".join(group), np.uint8))
    ends = np.searchsorted(starts, np.cumsum([len(g) + 1 for g in group])).tolist()
    windows = [window_hashes(hashes, k) for k in sizes]
    begin = 0
    for end in ends:
        yield hashes[begin:end], *(w[begin : max(begin, end - k + 1)] for w, k in zip(windows, sizes, strict=True))
        begin = end


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(32))
    values *= _MIX
    return values ^ (values >> np.uint64(29))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; quicker than numpy's own function for a text's few hundred."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def occurring(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values that occur at least so often, and how often; sorts ``values`` in place."""
    values.sort()
    often = distinct(values[least - 1 :][values[least - 1 :] == values[: len(values) - least + 1]])
    return often, np.searchsorted(values, often, "right") - np.searchsorted(values, often, "left")


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` consecutive words; none if there are fewer words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for i in range(1, size):
        total *= _STEP
        total += hashes[i : i + count]
    return _mixed(total)


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``size`` words beginning at one of ``starts``."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + size, n_words), -1)
    return np.cumsum(edges[:-1]) > 0
