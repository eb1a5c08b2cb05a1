"""Token counts of whole texts by rank-synchronous merging of word arrays."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vidstack.llm.merges import Merges, byte_letters, tokenizer_path, unsettled
from vidstack.llm.tables import read

# Words of lower-case text; NFC, white-space folding and lower-casing come first.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# The same for ASCII, with line ends as words.
WORDS_AND_ENDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t-\ra-z0-9]+|\n")
# Remembered runs per Python worker (some 200 bytes each); beyond it the memory starts anew.
REMEMBERED = 1_000_000
RUNS_AT_ONCE = 500_000
# Separators that str.split() takes for white space and the tokenizer doesn't.
NOT_SPACE = "\x1c\x1d\x1e\x1f"


def runs_of(text: str) -> list[str]:
    """The parts of a text between white space."""
    if any(sign in text for sign in NOT_SPACE):
        return [run for run in regex.split(r"\s+", text) if run]
    return text.split()


class WordTokenizer:
    """Token ids of a lower-casing byte-pair vocabulary whose words end in a mark of their own.

    No word spans white space, so the ids of each run between white space are
    remembered, as little-endian 32-bit numbers.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.merges = Merges(path)
        letters, end = byte_letters(), self.merges.word_end
        self.inner = np.array([self.merges.vocab[letter] for letter in letters], np.int64)
        self.final = np.array([self.merges.vocab[letter + end] for letter in letters], np.int64)
        self.to_byte = {ord(letter): byte for byte, letter in enumerate(letters)}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.merges.specials)) + ")")
        self.rules = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.runs = {token: np.int32(at).tobytes() for token, at in self.merges.specials.items()}

    def split(self, run: str) -> list[str]:
        """The words of one run with letters outside ASCII."""
        if unsettled().isdisjoint(run):
            # Lower-casing letter by letter, as the tokenizer does, has no word-final sigma.
            return WORDS.findall(unicodedata.normalize("NFC", run).replace("\u03a3", "\u03c3").lower())
        words = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(run))
        return [word.translate(self.to_byte).encode("latin-1").decode() for word, _ in words]

    def learn(self, runs: list[str]) -> None:
        """Tokenise new runs: all their new words are merged together."""
        runs.sort(key=str.isascii)
        plain = bisect_left(runs, True, key=str.isascii)
        # Every run's words, then a line end, which no run has inside.
        words = [*chain.from_iterable([*self.split(run), "\n"] for run in runs[:plain]),
                 *WORDS_AND_ENDS.findall("\n".join([*runs[plain:], ""]).lower())]
        codes = {word: code for code, word in enumerate(set(words).difference("\n"))}
        if not codes:
            self.runs.update(dict.fromkeys(runs, b""))
            return
        raw = list(map(str.encode, codes))
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        letters = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[letters]
        last = np.cumsum(lengths) - 1
        symbols[last] = self.final[letters[last]]
        merged, counts = self.merges.merge(symbols, lengths)
        # The words' ids side by side, and where each run ends.
        codes["\n"] = len(raw)
        code = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
        counts = np.r_[counts, 0]
        sizes, starts = counts[code], (np.cumsum(counts) - counts)[code]
        ends = np.cumsum(sizes)
        ids = merged[np.arange(ends[-1]) - np.repeat(ends - sizes - starts, sizes)].astype("<i4").tobytes()
        stops = (4 * ends[code == len(raw)]).tolist()
        self.runs.update(zip(runs, map(ids.__getitem__, map(slice, [0, *stops], stops))))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's ids; NULL has none.  Special tokens written in a text become those tokens."""
        block: list[list[str]] = []
        held = 0
        for text in texts:
            parts = self.special.split(text) if text and "<|" in text else [text or ""]
            block.append([run for part in parts for run in
                          ([part] if part in self.merges.specials else
                           runs_of(part))])
            held += len(block[-1])
            if held > RUNS_AT_ONCE:
                yield from self.settle(block)
                block, held = [], 0
        yield from self.settle(block)

    def settle(self, block: list[list[str]]) -> Iterator[bytes]:
        if len(self.runs) > REMEMBERED:
            self.forget()
        found, later = [], []
        for runs in block:
            try:
                found.append(b"".join(map(self.runs.__getitem__, runs)))
            except KeyError:
                later.append(len(found))
                found.append(b"")
        if later:
            self.learn(list(set(chain.from_iterable(map(block.__getitem__, later))).difference(self.runs)))
            for at in later:
                found[at] = b"".join(map(self.runs.__getitem__, block[at]))
        yield from found


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_count(text: Column, path: str) -> Column:
    """The number of tokens of a text column, without begin and end tokens; NULL counts as empty."""

    @F.arrow_udf("bigint")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokenizer(path).encode
        for texts in batches:
            yield pa.array([len(ids) // 4 for ids in encode(texts.to_pylist())], pa.int64())

    return of(text)


def with_token_counts(df: DataFrame, path: str, limit: int, text_column: str = "text") -> DataFrame:
    """Adds ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``; columns of ``df`` by those names are replaced."""
    text = F.coalesce(df[text_column], F.lit(""))
    return (df.withColumns({"n_bytes": F.octet_length(text).cast("bigint"), "n_tokens": token_count(text, path)})
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds the context length."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    return with_token_counts(documents, tokenizer_path("word_bpe_49k.json", tokenizers), limit).drop("text")
