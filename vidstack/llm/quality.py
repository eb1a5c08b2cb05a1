"""Quality rules as a short-circuit cascade, cheapest rejections first."""

from __future__ import annotations

import math
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vidstack.llm.tables import about, column, read, written

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_words(text: Column) -> Column:
    """Words that lie in a run of WINDOW words which the text has twice or more, the first included."""

    def covered(places: Column) -> Column:
        """Words under the windows that start at ``places``, which ascend; the last has no later one, which least() skips."""
        steps = F.zip_with(F.slice(places, F.lit(2), F.size(places)), places,
                           lambda later, place: F.least(later - place, F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return let(placed, lambda run: let(F.array_sort(F.array_distinct(F.flatten(F.filter(F.zip_with(
            F.slice(run, F.lit(2), F.size(run)), run, lambda later, one: F.when(
                later["hash"] == one["hash"], F.array(one["place"], later["place"]))), lambda two: two.isNotNull())))),
            covered))

    def count(found: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(found) - (WINDOW - 1)),
                             lambda at: F.xxhash64(F.slice(found, at, F.lit(WINDOW))))
        return F.when(F.size(found) <= WINDOW, 0).otherwise(let(hashes, lambda windows: F.when(
            F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(repeats(windows))))

    return let(words(text), count).cast("bigint")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("bigint")


def measures(text: Column) -> dict[str, Column]:
    """What the rules look at, each on its own computable from the text; NULL is an empty text."""
    return {
        "n_words": F.size(words(text)).cast("bigint"),
        "word_chars": F.length(F.array_join(words(text), "")).cast("bigint"),
        "n_symbols": F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[#*$%&|<>]")).cast("bigint"),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": repeated_words(text),
        # A match runs from a line's first word to its end.
        "n_lines": F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D][^\n]*")).cast("bigint"),
        "n_letters": F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{M}]+", "")).cast("bigint"),
    }


# Counts that only the cascade asks for, and only of documents that the rules before let through.
ON_DEMAND = ("n_lines", "n_letters")


def rules(measured: dict[str, Column]) -> dict[str, Column]:
    """Whether each rule rejects a document."""
    count = measured["n_words"]
    return {
        "few_words": count < 20,
        "repeated_passages": 100 * measured["n_repeat_words"] > 30 * count,
        "repeated_lines": 100 * measured["n_dup_lines"] > 30 * measured["n_lines"],
        "many_symbols": 2 * measured["n_symbols"] > count,
        "odd_word_length": ~measured["word_chars"].between(2 * count, 20 * count),
        "few_letters": 2 * measured["n_letters"] < measured["word_chars"],
    }


def cascade_order(df: DataFrame, text_column: str = "text", sample_rows: int = 2000) -> list[str]:
    """The rules by rejections per second, best first, as measured on a sample of about ``sample_rows`` documents.

    The order decides how much work a document costs, never whether it is kept.
    """
    texts = df.select(column(df, text_column).alias("text"))
    sample = written(about(texts, sample_rows, F.col("text"), texts.count()), "sample")

    def measured(rejects: Column) -> tuple[int, float]:
        """Rejected documents and the seconds of a second run; the first compiles the rule."""
        counted = sample.agg(F.sum(rejects.cast("int")))
        rejected = counted.first()[0] or 0
        began = time.perf_counter()
        counted.first()
        return rejected, time.perf_counter() - began

    _, idle = measured(F.col("text").isNull())  # what any job takes
    worth = {}
    for name, rejects in rules(measures(F.col("text"))).items():
        rejected, seconds = measured(rejects)
        # Costs in steps of two, so that small differences between runs rarely change the order.
        worth[name] = (rejected + 1) / 2 ** round(math.log2(max(seconds - idle, 0.01)))
    return sorted(worth, key=worth.get, reverse=True)


def good_documents(df: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows that no rule rejects, with all their columns.

    Each rule looks only at what the rules before it let through.
    """
    rejects = rules(measures(column(df, text_column)))
    passed = F.lit(True)
    for name in cascade_order(df, text_column):
        passed &= ~rejects[name]
    return df.where(passed)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """What the rules measure in every document, and whether it passes the cascade."""
    documents = read(spark, root, "documents")
    order = cascade_order(documents)
    measured = measures(F.col("text"))
    counts = {name: value for name, value in measured.items() if name not in ON_DEMAND}
    rows = documents.select("doc_id", "text", *(value.alias(name) for name, value in counts.items()))
    rejects = rules(measured | {name: F.col(name) for name in counts})
    rejected = F.coalesce(*(F.when(rejects[name], F.lit(name)) for name in order))
    return rows.withColumns({"base_failed": rejects["few_words"] | rejects["repeated_passages"],
                             "kept": rejected.isNull()}).drop("text")
