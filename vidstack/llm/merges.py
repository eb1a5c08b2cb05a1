"""Byte-pair merge tables read from a tokenizer file, and merging over ragged arrays."""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import regex

NEVER = np.iinfo(np.int64).max


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves; the others take the letters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


@lru_cache(maxsize=1)
def unsettled() -> frozenset[str]:
    """Letters and numbers that are newer than this Python's Unicode tables.

    Libraries with other Unicode versions disagree on them.
    """
    unassigned = "".join(chr(code) for code in range(0x80, 0x110000) if unicodedata.category(chr(code)) == "Cn")
    return frozenset(regex.findall(r"[\p{L}\p{N}]", unassigned))


def digits(ids: np.ndarray, after: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All ids in decimal, each followed by its sign in ``after``, and where each one's text ends."""
    places = 10 ** np.arange(len(str(ids.max(initial=0))))[::-1]
    signs = np.c_[(ids[:, None] // places % 10 + ord("0")).astype(np.uint8), after]
    shown = np.c_[ids[:, None] >= np.where(places == 1, 0, places), np.ones(len(ids), bool)]
    return signs[shown].tobytes(), np.cumsum(shown.sum(axis=1))


class Merges:
    """The merges of a byte-level vocabulary: which token two neighbours become, and how early."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.specials: dict[str, int] = {token["content"]: token["id"] for token in content["added_tokens"]}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.size = max(self.vocab.values()) + 1
        left = np.array([self.vocab[a] for a, _ in pairs], np.int64)
        right = np.array([self.vocab[b] for _, b in pairs], np.int64)
        merged = np.array([self.vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(left * self.size + right, kind="stable")
        self.keys, self.ranks, self.merged = (left * self.size + right)[order], order, merged
        self.parts = left, right

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair of neighbours merges; NEVER for those that don't."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NEVER)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many sequences at once: the symbols that survive, and how many each sequence has.

        ``symbols`` holds all sequences one after another and ``lengths`` (each
        at least 1) how long they are.  In each step every sequence applies its
        own lowest-rank pair at all places where it occurs, from the left where
        they overlap; sequences without a mergeable pair leave the work arrays.
        """
        owner = np.repeat(np.arange(len(lengths)), lengths)
        symbols = symbols.astype(np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            ranks = np.full(len(symbols), NEVER)
            ranks[:-1] = np.where(owner[:-1] == owner[1:], self.rank(symbols[:-1], symbols[1:]), NEVER)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(symbols)])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            ended = lowest == NEVER
            done.append((owner[ended], symbols[ended]))
            here = (ranks == lowest) & ~ended
            places = np.arange(len(here))
            first = here & ~np.r_[False, here[:-1]]
            here &= (places - np.maximum.accumulate(np.where(first, places, 0))) % 2 == 0
            symbols[here] = self.merged[ranks[here]]
            stay = ~ended & ~np.r_[False, here[:-1]]
            owner, symbols = owner[stay], symbols[stay]
        owners = np.concatenate([part for part, _ in done]) if done else owner
        order = np.argsort(owners, kind="stable")
        merged = np.concatenate([part for _, part in done])[order] if done else symbols
        return merged, np.bincount(owners, minlength=len(lengths))
