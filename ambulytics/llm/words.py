"""Hashes of words and word shingles for whole batches of texts, computed in numpy.

Words are runs of characters other than the six ASCII white space characters, with A-Z
lower-cased. A word's hash is a 64-bit polynomial over its UTF-8 bytes, so all words of a
slice of text come out of one running sum. Texts of any length are read in slices of about
a megabyte; only the hashes of one text are held together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_WHITE = b" \t\n\x0b\x0c\r"
_IS_WHITE = np.isin(np.arange(256), list(_WHITE))
_BASE = 0x9E3779B97F4A7C15
_FACTORS = np.array([pow(0xD1342543DE82EF95, k + 1, 1 << 64) for k in range(64)], np.uint64)
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the polynomial's base and of its inverse, for at least n bytes."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers.append(np.cumprod(table))
    return _powers


def _slice_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in lower-cased bytes."""
    codes = np.frombuffer(data, np.uint8)
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    edges = np.diff(np.pad(_IS_WHITE[codes].view(np.int8), 1, constant_values=1))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    power, inverse = _power_tables(len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[: len(codes)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverse[starts])


def _long_text_hashes(data: bytes) -> np.ndarray:
    parts, at = [], 0
    while at < len(data):
        end = at + SLICE_BYTES
        while end < len(data) and data[end] not in _WHITE:
            end += 1
        parts.append(_slice_hashes(data[at:end])[1])
        at = end
    return np.concatenate(parts)


def word_hashes(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of consecutive texts: index of the first, words in each, hashes of all words.

    Nulls count as empty texts. A run holds about a megabyte of text, or one longer text.
    """
    run: list[bytes] = []
    first = size = 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if run and size + len(data) > SLICE_BYTES:
            yield first, *_run_hashes(run)
            run, first, size = [], i, 0
        if len(data) > SLICE_BYTES:
            hashes = _long_text_hashes(data)
            yield i, np.array([len(hashes)]), hashes
            first = i + 1
            continue
        run.append(data)
        size += len(data)
    if run:
        yield first, *_run_hashes(run)


def _run_hashes(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    starts, hashes = _slice_hashes(b"\n".join(run))
    begins = np.cumsum([0] + [len(x) + 1 for x in run])
    return np.diff(np.searchsorted(starts, begins)), hashes


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n words of one text; a shorter text gives none."""
    count = len(hashes) - n + 1
    if count <= 0:
        return hashes[:0]
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total += hashes[k : k + count] * _FACTORS[k]
    return mix(total)


def shingle_sets(texts: Iterable[str | None], n: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct n-word shingles of each text.

    A text of fewer words has one shingle, its whole word sequence; one without words has none.
    """
    for _, counts, hashes in word_hashes(texts):
        whole, at = ngram_hashes(hashes, n), 0
        for count in counts.tolist():
            if count >= n:
                found = np.sort(whole[at : at + count - n + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield ngram_hashes(hashes[at : at + count], count) if count else hashes[:0]
            at += count


def word_prefixes(data: bytes, lengths: Sequence[int]) -> np.ndarray:
    """Hashes of each word of lower-cased bytes and of its beginnings of these lengths in bytes, a column each.

    The beginning of a longer word has another hash than the same letters as a word; a shorter word stands for itself.
    """
    parts, at = [], 0
    while at < len(data):
        end = at + SLICE_BYTES
        while end < len(data) and data[end] not in _WHITE:
            end += 1
        parts.append(_prefix_hashes(data[at:end], lengths))
        at = end
    return np.concatenate(parts) if parts else np.zeros((0, 1 + len(lengths)), np.uint64)


def _prefix_hashes(data: bytes, lengths: Sequence[int]) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    edges = np.diff(np.pad(_IS_WHITE[codes].view(np.int8), 1, constant_values=1))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    power, inverse = _power_tables(len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[: len(codes)], out=sums[1:])
    columns = [mix((sums[ends] - sums[starts]) * inverse[starts])]
    for n in lengths:
        cut = np.minimum(starts + n, ends)
        columns.append(np.where(cut < ends, mix((sums[cut] - sums[starts]) * inverse[starts] + np.uint64(1)), columns[0]))
    return np.stack(columns, 1)
