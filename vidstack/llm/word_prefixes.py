"""Class-conditional Kneser-Ney models of words, letter by letter, for every script."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# A prefix is known by so many bits of its hash.
PREFIX_BITS = 23
# A word is read from its start; a longer run of letters is read as several words.
MOST_LETTERS = 12
DISCOUNT = 0.75
LETTERS_AT_ONCE = 200_000
# Words of a passage that is judged by itself.
PASSAGE = 12
# A word tells something if it is so many times likelier (natural logarithm).
TELLING = 1.5
MULTIPLIER = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which code points belong to words, and powers of an odd number and of its inverse (modulo 2 ** 64).

    Lower case can have up to three times the letters of a text.
    """
    inside = np.fromiter((unicodedata.category(chr(code))[0] in "LMN" for code in range(0x20000)), bool, 0x20000)
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    powers = []
    for base in (MULTIPLIER, inverse):
        with np.errstate(over="ignore"):
            powers.append(np.cumprod(np.r_[np.uint64(1), np.full(3 * LETTERS_AT_ONCE, base, np.uint64)]))
    return inside, *powers


def parts(text: str) -> Iterator[str]:
    """A text in parts of bounded size, cut between words where there is a blank nearby."""
    start = 0
    while start < len(text):
        end = start + LETTERS_AT_ONCE
        if end < len(text):
            end = max(text.rfind(" ", end - 1000, end), end - 1000) + 1
        yield text[start:end]
        start = end


def prefixes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every letter of a text's words: the word up to it, the word before it, and whether it starts one.

    Words are in lower case and known by hashes; 0 stands for the empty start.
    """
    known, powers, inverses = tables()
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    inside = known[np.minimum(codes, len(known) - 1)]
    places = np.arange(len(codes))
    first = inside & ~np.r_[False, inside[:-1]]
    start = np.maximum.accumulate(np.where(first, places, 0))
    start += (places - start) // MOST_LETTERS * MOST_LETTERS
    with np.errstate(over="ignore"):
        sums = np.r_[np.uint64(0), np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * inverses[:len(codes)])]
        hashes = (sums[1:] - sums[start]) * powers[start]
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(MULTIPLIER)
    found = (hashes >> np.uint64(64 - PREFIX_BITS)).astype(np.int32)
    before = np.where(start == places, 0, np.r_[0, found[:-1]]).astype(np.int32)
    return found[inside], before[inside], (start == places)[inside]


class Ratios:
    """How much likelier a word is in texts of one class than of the other, letter by letter.

    ``seen`` holds it for every known prefix's last letter given those before
    (NaN: never seen), ``unseen`` for a letter that never followed the prefix.
    """

    def __init__(self, prefix: np.ndarray, before: np.ndarray, counts: tuple[np.ndarray, np.ndarray]):
        """Interpolated Kneser-Ney: each class discounts its own counts, and shares what that leaves by the counts of
        both classes together.  So an expression too rare to judge is about as likely in either."""
        size = 1 << PREFIX_BITS
        total = [np.bincount(before, own, size).astype(np.float32) for own in counts]
        left = [np.where(all_ > 0, np.float32(DISCOUNT) * np.bincount(before[own > 0], minlength=size).astype(np.float32)
                         / np.maximum(all_, 1), np.float32(1)) for own, all_ in zip(counts, total)]
        shared = (counts[0] + counts[1]) / np.maximum(total[0] + total[1], 1)[before]
        chances = [np.maximum(own - DISCOUNT, 0) / np.maximum(all_[before], 1) + rest[before] * shared
                   for own, all_, rest in zip(counts, total, left)]
        self.seen = np.full(size, np.nan, np.float16)
        self.seen[prefix] = np.log(chances[1] / chances[0])
        self.unseen = np.log(np.maximum(left[1], 1e-3) / np.maximum(left[0], 1e-3)).astype(np.float16)

    def words(self, text: str) -> np.ndarray:
        """The logarithm of the ratio for every word of a text."""
        found, before, first = prefixes(text)
        if not len(found):
            return np.empty(0)
        letters = self.seen[found].astype(np.float64)
        new = np.isnan(letters)
        # After the first unseen letter nothing is known of the word.
        letters[new] = np.where(np.isnan(self.seen[before[new]]) & (before[new] != 0), 0, self.unseen[before[new]])
        return np.add.reduceat(letters, np.flatnonzero(first))


def evidence(text: str | None, ratios: Ratios) -> tuple[float, float, float]:
    """A text's log-likelihood difference per word: of all, of the telling words alone, and in its worst passage.

    A text without words gives no evidence: 0 for all three.
    """
    words = np.concatenate([np.empty(0), *map(ratios.words, parts(text or ""))])
    if not len(words):
        return 0.0, 0.0, 0.0
    size = min(PASSAGE, len(words))
    sums = np.r_[0, np.cumsum(words)]
    return words.mean(), np.maximum(words - TELLING, 0).mean(), (sums[size:] - sums[:-size]).max() / size
