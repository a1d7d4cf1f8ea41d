"""Restoring words that were disguised by look-alike characters, spacing or repetition.

The disguise is a noisy channel: a character may have been replaced by a look-alike (1d10t), set apart
by blanks or marks (i d i o t), or repeated (idiooot). Each suspicious span of a text becomes a lattice of the
characters it may stand for, and the path that a character model of the corpus finds likeliest replaces it.
All other text stays as it is, apart from A-Z in lower case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np

#: Characters and the letters they are used for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Codes of the character model: a-z, then any other letter, a digit, and anything else.
OTHER_LETTER, DIGIT, GAP = 26, 27, 28
SYMBOLS = 29
ORDER = 4
REPLACED, SPACED, REPEATED = -1.5, -0.5, -1.0
PATHS = 64
CACHED_SPANS = 100_000

_CODES = np.full(256, GAP, np.uint8)
_CODES[97:123] = np.arange(26)
_CODES[65:91] = np.arange(26)
_CODES[48:58] = DIGIT
_CODES[192:] = OTHER_LETTER  # the first byte of a longer UTF-8 sequence; those that follow it are skipped

_LIKE = re.escape("".join(LOOK_ALIKES))
_SPANS = re.compile(
    rf"(?<![a-z{_LIKE}])(?=[a-z{_LIKE}]*[{_LIKE}][a-z])[a-z{_LIKE}]+"  # a look-alike before a letter
    rf"|(?<![^\W_])[a-z{_LIKE}](?:[ .\-_*][a-z{_LIKE}]){{2,}}(?![^\W_])"  # characters set apart
    r"|(?<![a-z])(?=[a-z]*([a-z])\1\1)[a-z]+"  # a letter three times or more
)


def character_counts(texts: Iterable[str | None], size: int = 1 << 20) -> Iterator[np.ndarray]:
    """Counts of the runs of ORDER characters, about a megabyte of text at a time; texts are kept apart by gaps."""
    run: list[bytes] = []
    length = 0

    def counted() -> np.ndarray:
        data = np.frombuffer(b"   ".join([b"", *run, b""]), np.uint8)
        codes = _CODES[data[(data & 0xC0) != 0x80]].astype(np.int64)
        codes = codes[np.concatenate(([True], (codes[1:] != GAP) | (codes[:-1] != GAP)))]
        codes = np.concatenate(([GAP] * (ORDER - 1), codes))
        cells = codes[ORDER - 1 :].copy()
        for k in range(1, ORDER):
            cells += codes[ORDER - 1 - k : len(codes) - k] * SYMBOLS**k
        return np.bincount(cells, minlength=SYMBOLS**ORDER)

    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        for at in range(0, len(data), size):
            run.append(data[at : at + size])
            length += len(run[-1])
            if length >= size:
                yield counted()
                run, length = [], 0
    if run:
        yield counted()


class CharacterModel:
    """Log-probability of a character after the ORDER - 1 before it, from counts; shorter contexts fill in for rare ones."""

    def __init__(self, counts: np.ndarray):
        table = counts.reshape([SYMBOLS] * ORDER).astype(np.float64)
        share = np.full(SYMBOLS, 1 / SYMBOLS)
        for order in range(1, ORDER + 1):
            own = table.sum(axis=tuple(range(ORDER - order))) if order < ORDER else table
            share = (own + 5 * share) / (own.sum(-1, keepdims=True) + 5)
        self.logs = np.log(share).reshape(-1, SYMBOLS).astype(np.float32)


def _code(character: str) -> int:
    if character.isascii():
        return int(_CODES[ord(character)])
    return OTHER_LETTER if character.isalpha() else GAP


def readings(span: str) -> Iterator[list[tuple[str, float]]]:
    """What each run of equal characters of a disguised span may stand for, with the log-odds of such a change.

    In a span of single characters set apart, a separator may stand for nothing.
    """
    apart = len(span) > 2 and all(c in " .-_*" for c in span[1::2])
    for character, group in groupby(enumerate(span), lambda x: x[1]):
        places = [k for k, _ in group]
        times = len(places)
        if apart and places[0] % 2:
            yield [("", SPACED), (character, SPACED * 4)]
            continue
        options = []
        for letter, cost in [(character, 0.0), *((c, REPLACED) for c in LOOK_ALIKES.get(character, ""))]:
            if times > 1 and letter.isalpha():
                options += [(letter, cost + REPEATED), (letter * 2, cost + (REPEATED if times > 2 else 0.0))]
            else:
                options.append((letter * times, cost * times))
        yield options


def restored_span(span: str, model: CharacterModel) -> str:
    """The likeliest reading of a span by Viterbi's algorithm, over the last characters read as states.

    Readings of different length are compared by the model's probability, with the average cost of a
    character given back for each, so that short readings have no advantage.
    """
    logs, base = model.logs, float(np.log(12))
    size = SYMBOLS ** (ORDER - 1)
    # Per state: score, and the reading as a linked list. The first state is a run of gaps.
    paths: dict[int, tuple[float, tuple | None]] = {size - 1: (0.0, None)}
    for options in readings(span):
        reached: dict[int, tuple[float, tuple | None]] = {}
        for state, (score, text) in paths.items():
            for letters, cost in options:
                at, total = state, score + cost
                for letter in letters:
                    code = _code(letter)
                    total += float(logs[at, code]) + base
                    at = (at * SYMBOLS + code) % size
                if at not in reached or total > reached[at][0]:
                    reached[at] = total, (text, letters) if letters else text
        if len(reached) > PATHS:
            reached = dict(sorted(reached.items(), key=lambda x: -x[1][0])[:PATHS])
        paths = reached
    ends = {state: score + float(logs[state, GAP]) for state, (score, _) in paths.items()}
    text = paths[max(ends, key=ends.get)][1]
    parts = []
    while text:
        text, letters = text
        parts.append(letters)
    return "".join(reversed(parts))


def restorer(model: CharacterModel):
    """A function that gives a text in lower case with its disguised spans restored; common spans are remembered."""

    @lru_cache(CACHED_SPANS)
    def short(span: str) -> str:
        return restored_span(span, model)

    def replaced(match: re.Match) -> str:
        span = match.group()
        return short(span) if len(span) <= 64 else restored_span(span, model)

    return lambda text: _SPANS.sub(replaced, text.lower())
