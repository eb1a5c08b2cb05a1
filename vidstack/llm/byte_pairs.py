"""Byte-pair encoding by speculation and verification, and decoding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vidstack.llm.merges import NEVER, Merges, byte_letters, digits, tokenizer_path, unsettled
from vidstack.llm.tables import read

# Remembered words per Python worker (some 200 bytes each); beyond it the memory starts anew.
REMEMBERED = 800_000
WORDS_AT_ONCE = 500_000
TEXTS_AT_ONCE = 1_000
# The split of byte-level vocabularies: contractions, words, numbers and signs with the blank before them, blanks.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class ByteEncoder:
    """Encodes and decodes with a byte-level vocabulary.

    A word's tokens are proposed by greedy longest match.  They are what merging
    gives exactly if no merge ever crosses a boundary between two of them, which
    depends on each pair of neighbours alone.  So one vectorised test of all
    pairs settles most words, and only those that fail it are merged.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.merges = Merges(path)
        letters = byte_letters()
        to_byte = {letter: byte for byte, letter in enumerate(letters)}
        self.text = [b""] * (max([*self.merges.vocab.values(), *self.merges.specials.values()]) + 1)
        for token, at in self.merges.vocab.items():
            if token not in self.merges.specials:
                self.text[at] = bytes(to_byte[letter] for letter in token)
        for token, at in self.merges.specials.items():
            self.text[at] = token.encode()
        self.rules = Tokenizer.from_file(path).pre_tokenizer
        self.to_text = {ord(letter): byte for letter, byte in to_byte.items()}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.merges.specials)) + ")")
        self.single = np.array([self.merges.vocab[letter] for letter in letters], np.int64)
        self.spines()
        self.proposals = {self.text[at]: at for at in np.flatnonzero(self.whole).tolist()}
        # How long tokens with the same first three bytes can be.
        self.longest: dict[bytes, int] = {}
        for token in self.proposals:
            self.longest[token[:3]] = max(len(token), self.longest.get(token[:3], 0))
        self.forget()

    def forget(self) -> None:
        """Known words and their ids, as 32-bit numbers; at first only the special tokens."""
        self.known = {special: np.int32(at).tobytes() for special, at in self.merges.specials.items()}

    def spines(self) -> None:
        """What stands at each token's edges while it is being merged, and until which rank.

        ``right[d][t]`` is the token at the right edge of t after undoing d
        merges there (-1: none left) and ``right_until[d][t]`` the rank of the
        merge that takes it away; ``left`` likewise.  ``whole`` marks tokens that
        merging their own bytes gives back.
        """
        size = len(self.text)
        part, made = self.merges.parts, self.merges.merged
        first, second, rank = (np.full(size, -1) for _ in range(3))
        first[made[::-1]], second[made[::-1]] = part[0][::-1], part[1][::-1]
        rank[made[::-1]] = np.arange(len(made))[::-1]

        def spine(edge: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
            now, until = np.arange(size), np.full(size, NEVER)
            tokens, limits = [], []
            while (now >= 0).any():
                tokens.append(now)
                limits.append(until)
                until = np.where(now >= 0, rank[now], -1)
                now = np.where(now >= 0, edge[now], -1)
            return tokens, limits

        self.right, self.right_until = spine(second)
        self.left, self.left_until = spine(first)
        composed = np.flatnonzero(rank >= 0)
        sound = np.zeros(size, bool)
        sound[self.single] = True
        good = self.compatible(first[composed], second[composed], rank[composed])
        for token, ok in sorted(zip(composed.tolist(), good.tolist()), key=lambda item: rank[item[0]]):
            sound[token] = ok and sound[first[token]] and sound[second[token]]
        self.whole = sound

    def compatible(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge of rank under ``before`` crosses from each left token to the right one beside it.

        Tokens at the two edges merge if they still stand there at that rank.
        Equal pairs merge from the left: inside the left token first, but across
        the boundary before inside the right token.
        """
        before = np.broadcast_to(before, left.shape)
        good = np.ones(len(left), bool)
        for tokens, until in zip(self.right, self.right_until):
            some = np.flatnonzero(tokens[left] >= 0)
            for others, others_until in zip(self.left, self.left_until):
                at = some[others[right[some]] >= 0]
                if not len(at):
                    break
                rank = self.merges.rank(tokens[left[at]], others[right[at]])
                good[at[(rank < until[left[at]]) & (rank <= others_until[right[at]]) & (rank < before[at])]] = False
        return good

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match."""
        tokens, at, end = [], 0, len(word)
        while at < end:
            size = min(self.longest.get(word[at:at + 3], 2), end - at)
            while (token := self.proposals.get(word[at:at + size])) is None:
                size -= 1
            tokens.append(token)
            at += size
        return tokens

    def learn(self, words: list[str]) -> None:
        """Encode new words together."""
        raw = [word.encode() for word in words]
        proposed = [self.propose(word) for word in raw]
        lengths = np.array([len(tokens) for tokens in proposed])
        flat = np.fromiter(chain.from_iterable(proposed), np.int64, lengths.sum())
        owner = np.repeat(np.arange(len(words)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(flat[inside] * len(self.text) + flat[inside + 1], return_inverse=True)
        good = self.compatible(pairs // len(self.text), pairs % len(self.text))[back]
        failed = np.unique(owner[inside[~good]])
        if len(failed):
            again = [raw[i] for i in failed.tolist()]
            symbols, counts = self.merges.merge(self.single[np.frombuffer(b"".join(again), np.uint8)],
                                                np.array([len(word) for word in again]))
            ends = np.cumsum(counts)
            for i, start, end in zip(failed.tolist(), (ends - counts).tolist(), ends.tolist()):
                proposed[i] = symbols[start:end].tolist()
        ids = np.fromiter(chain.from_iterable(proposed), np.int32).tobytes()
        ends = (4 * np.cumsum([len(tokens) for tokens in proposed])).tolist()
        self.known.update(zip(words, map(ids.__getitem__, map(slice, [0, *ends], ends))))

    def split(self, text: str) -> list[str]:
        """A text's words.  A text with letters of very new Unicode versions is left to the tokenizer's own rules."""
        if text.isascii() or unsettled().isdisjoint(text):
            return SPLIT.findall(text)
        return [text[start:end] for _, (start, end) in self.rules.pre_tokenize_str(text)]

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Each text's token ids; special tokens written in a text become those tokens."""
        block: list[list[str]] = []
        held = 0
        for text in texts:
            parts = self.special.split(text) if text and "<|" in text else [text or ""]
            block.append([word for part in parts for word in
                          ([part] if part in self.merges.specials else self.split(part))])
            held += len(block[-1])
            if held > WORDS_AT_ONCE:
                yield from self.settle(block)
                block, held = [], 0
        yield from self.settle(block)

    def settle(self, block: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self.known) > REMEMBERED:
            self.forget()
        unseen = set(chain.from_iterable(block)).difference(self.known)
        if unseen:
            self.learn(list(unseen))
        for words in block:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decode(self, tokens: list[int] | None) -> str:
        """The text of token ids, special tokens written out; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.text.__getitem__, tokens or ())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def encoded(text: Column, path: str) -> Column:
    """The token ids of a text column, without begin and end tokens; NULL and empty texts have none."""

    @F.arrow_udf("array<int>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder(path).encode
        for texts in batches:
            ids = list(encode(texts.to_pylist()))
            ends = np.r_[0, np.cumsum([len(part) for part in ids])].astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

    return of(text)


def decoded(ids: Column, path: str) -> Column:
    """The text of a column of token ids, special tokens written out; NULL gives an empty text."""

    @F.arrow_udf("string")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = encoder(path).decode
        for tokens in batches:
            yield pa.array([decode(part) for part in tokens.to_pylist()], pa.string())

    return of(ids)


def round_trip(text: Column, path: str) -> Column:
    """A text column encoded and decoded again: ``n_tokens``, and SHA-256 digests of the decimal ids joined by commas
    (``ids_sha256``) and of the decoded text (``decoded_sha256``).

    One pass does it all, so ids don't leave the task.  NULL counts as empty.
    """

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = encoder(path)
        for texts in batches:
            counts, named, read_again = [], [], []
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                for ids in known.encode(texts.slice(start, TEXTS_AT_ONCE).to_pylist()):
                    shown, _ = digits(ids, np.full(len(ids), ord(","), np.uint8))
                    counts.append(len(ids))
                    named.append(sha256(shown[:-1]).hexdigest())
                    read_again.append(sha256(known.decode(ids.tolist()).encode()).hexdigest())
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(named, pa.string()), pa.array(
                read_again, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return of(text)


def document_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: how many tokens, and digests of the ids and of the text."""
    again = round_trip(F.col("text"), tokenizer_path("byte_bpe_50k.json", tokenizers))
    return read(spark, root, "documents").select("doc_id", again.alias("again")).select("doc_id", "again.*")
