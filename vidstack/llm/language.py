"""Language identification by compression with a dictionary of each language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from vidstack.llm.tables import free_name, held_out, read

UNKNOWN = "und"
LEVEL = 3
# Long texts are compressed in parts, so that the dictionary and not the text's own repeats decides.
PART = 2048
LETTER = regex.compile(r"\p{L}")
NO_WORD = regex.compile(r"[^\p{L}\p{M}]+")


def samples(documents: DataFrame, passages: int = 400, length: int = 800) -> dict[str, str]:
    """Text of every language, from documents that aren't held out: about ``passages`` passages of ``length`` characters.

    Documents are chosen by a hash of their id, and so is the passage's place in each.
    """
    known = documents.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    totals = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not totals:
        return {}
    most = F.create_map(*(F.lit(x) for lang, count in totals.items() for x in (lang, passages / count)))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - length, F.lit(1))).cast("int") + 1
    rows = (known.where(chance < most[F.col("lang")])
            .select("lang", "doc_id", F.substring("text", start, F.lit(length)).alias("passage")).toArrow().to_pylist())
    texts: dict[str, list[str]] = {lang: [] for lang in totals}
    for row in sorted(rows, key=lambda row: (row["lang"], row["doc_id"] or 0, row["passage"])):
        texts[row["lang"]].append(row["passage"])
    return {lang: " ".join(parts) for lang, parts in texts.items() if parts}


def plain(text: str) -> bytes:
    """Only words, in lower case: digits, marks and lay-out say little about a language."""
    return NO_WORD.sub(" ", text).lower().encode()


class LanguageClassifier:
    """Chooses the language whose dictionary compresses a text to the fewest bytes."""

    def __init__(self, texts: dict[str, str]):
        self.languages = sorted(texts)
        self.compressors = []
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(plain(texts[lang]), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the margin: the share of bytes it saves against the second best, 0 to 1."""
        if not self.languages or not text or not LETTER.search(text):
            return UNKNOWN, 0.0
        letters = plain(text)
        sizes = np.zeros(len(self.languages))
        for start in range(0, len(letters), PART):
            part = letters[start:start + PART]
            sizes += [len(compressor.compress(part)) for compressor in self.compressors]
        order = np.argsort(sizes, kind="stable")
        if len(order) == 1:
            return self.languages[0], 1.0
        return self.languages[order[0]], float(1 - sizes[order[0]] / sizes[order[1]])


def with_language(df: DataFrame, texts: dict[str, str], least_margin: float = 0.02) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (the margin, 0 to 1) and ``accepted`` (a margin of at least ``least_margin``).

    A text that is NULL or has no letter is ``und`` with score 0.  A narrow
    margin rejects the prediction: it is returned, but not accepted.  Columns of
    ``df`` with one of the three names are replaced.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(texts)

    @F.arrow_udf("struct<lang: string, score: double>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = LanguageClassifier(shared.value)
        for column in batches:
            found = [classifier.predict(text) for text in column.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()),
                                              pa.array([score for _, score in found], pa.float64())],
                                             ["lang", "score"])

    found = free_name(df, "predicted")
    return (df.withColumn(found, of("text"))
            .withColumns({"lang_pred": F.col(f"{found}.lang"), "score": F.col(f"{found}.score"),
                          "accepted": F.col(f"{found}.score") >= least_margin}).drop(found))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those that state one."""
    documents = read(spark, root, "documents")
    rows = documents.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    return with_language(rows, samples(documents)).drop("text")
