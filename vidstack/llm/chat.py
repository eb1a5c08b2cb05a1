"""Training dialogues from the perspective of every speaker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from vidstack.llm.tables import read, written

SYSTEM = "system"
# Only dialogues longer than this are cut; their later parts repeat so many turns of the part before.
PART_BYTES = 16 << 20
TURNS_BEFORE = 8


def header(role: Column, name: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.coalesce(F.concat(F.lit(" "), name), F.lit("")), F.lit("|>\n"))


END = "<|end|>\n"
ORDER = ["turn", "role", "text"]


def named(role: Column) -> Column:
    return ~role.isin(SYSTEM, "")


def in_parts(said: DataFrame, part_bytes: int, turns_before: int) -> DataFrame:
    """The turns of long dialogues with each ``part`` that has them, and whether they are ``new`` there.

    A range of turns is one task's work, however long its dialogue is: bytes and
    turns are summed inside ranges, and a small table has the sums of earlier ranges.
    """
    spark = said.sparkSession
    ranged = written(said.distinct().repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "dialogue", "turn", "role", F.left("text", F.lit(64)))
        .withColumn("range", F.spark_partition_id()), "turns")
    here = Window.partitionBy("dialogue", "range").orderBy(*ORDER)
    earlier = Window.partitionBy("dialogue").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("dialogue", "range").agg(F.sum("bytes").alias("size"), F.count("*").alias("turns"))
    sums = sums.select("dialogue", "range", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before")
                                              for name in ("size", "turns")))
    placed = (ranged.withColumns({
        "byte": F.sum("bytes").over(here.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("bytes"),
        "place": F.row_number().over(here)}).join(sums, ["dialogue", "range"])
        .withColumns({"place": F.col("place") + F.col("turns_before"),
                      "stretch": F.floor((F.col("byte") + F.col("size_before")) / part_bytes)}))
    # A turn longer than a part skips stretches, but no part.
    in_order = Window.partitionBy("dialogue").orderBy("stretch")
    parts = placed.groupBy("dialogue", "stretch").agg(F.min("place").alias("start")).select(
        "dialogue", "stretch", (F.row_number().over(in_order) - 1).cast("bigint").alias("own_part"),
        (F.count("*").over(Window.partitionBy("dialogue")) - 1).alias("last_part"),
        F.collect_list("start").over(in_order.rowsBetween(1, turns_before)).alias("next_starts"))
    repeated = F.size(F.filter("next_starts", lambda start: start <= F.col("place") + turns_before))
    until = F.when(F.col("role") == SYSTEM, F.col("last_part")).otherwise(F.col("own_part") + repeated)
    return (placed.join(parts, ["dialogue", "stretch"]).withColumn("part", F.explode(F.sequence("own_part", until)))
            .select(*said.columns, "part", (F.col("part") == F.col("own_part")).alias("new")))


def gathered(turns: DataFrame) -> DataFrame:
    """The turns of each ``part`` in order, each once, with the character ``at`` which it starts if no one is the assistant."""
    in_order = Window.partitionBy("dialogue", "part").orderBy(*ORDER)
    turn = F.struct(*ORDER)
    return (turns.withColumn("repeated", F.lag(turn).over(in_order).eqNullSafe(turn)).where(~F.col("repeated"))
            .withColumn("at", F.sum("chars").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("chars"))
            .groupBy("dialogue", "part").agg(F.array_sort(F.collect_list(F.struct(*ORDER, "at", "new"))).alias("said")))


def with_speakers(parts: DataFrame) -> DataFrame:
    """Each part once for everyone who speaks in it."""
    return parts.withColumn("speaker", F.explode(F.array_distinct(F.filter(F.col("said.role"), named))))


def perspectives(turns: DataFrame, part_bytes: int = PART_BYTES, turns_before: int = TURNS_BEFORE) -> DataFrame:
    """Every dialogue once for each of its speakers, who then is the assistant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``.
    Returns ``conv_id``, ``part``, ``speaker``, ``messages`` (``turn``,
    ``role``, ``name``, ``text``, ``trained``), ``rendered`` and ``spans``: the
    characters of ``rendered``, from 0 and without the end, that the speaker
    says and a model should learn.

    The speaker's turns have role assistant; the others' have role user and the
    other's name.  System turns stay as they are and no one's perspective; turns
    without a role are a user's without a name.  NULL texts are empty.  Repeated
    rows count once; turns with equal numbers are ordered by role and text, and
    NULL numbers come first.  Turns without a ``conv_id`` are one dialogue.  A dialogue with system turns only gives no row.

    Dialogues are whole, in part 0, unless they exceed ``part_bytes``, so that
    none grows without limit in one row.  Each later part begins with all system
    turns so far and the last ``turns_before`` turns, which aren't trained on
    again, and every speaker of the dialogue has an example of every part.
    """
    as_heard = F.concat(header(F.when(F.col("role") == SYSTEM, SYSTEM).otherwise("user"),
                               F.when(named(F.col("role")), F.col("role"))), F.col("text"), F.lit(END))
    said = (turns.select(F.struct("conv_id").alias("dialogue"), F.coalesce("turn", F.lit(-1)).alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumns({"bytes": F.octet_length(as_heard).cast("bigint"), "chars": F.length(as_heard)}))
    long = written(said.groupBy("dialogue").agg(F.sum("bytes").alias("size")).where(F.col("size") > part_bytes)
                   .select("dialogue"), "long-dialogues")
    whole = {"part": F.lit(0).cast("bigint"), "new": F.lit(True)}
    if long.isEmpty():
        views = with_speakers(gathered(said.withColumns(whole)))
    else:
        cut = in_parts(said.join(long, "dialogue", "left_semi"), part_bytes, turns_before)
        # Names meet parts as small rows; the texts move by part.
        names = cut.where(named(F.col("role"))).select("dialogue", F.col("role").alias("speaker")).distinct()
        asked = cut.select("dialogue", "part").distinct().join(names, "dialogue")
        views = with_speakers(gathered(said.join(long, "dialogue", "left_anti").withColumns(whole))).unionByName(
            gathered(cut).join(asked, ["dialogue", "part"]))
    views = views.withColumn("conv_id", F.col("dialogue.conv_id"))

    def seen(turn: Column) -> Column:
        own, system = turn["role"] == F.col("speaker"), turn["role"] == SYSTEM
        role = F.when(system, SYSTEM).when(own, "assistant").otherwise("user")
        name = F.when(~own & ~system & (turn["role"] != ""), turn["role"])
        return F.struct(turn["turn"].alias("turn"), role.alias("role"), name.alias("name"),
                        turn["text"].alias("text"), (own & turn["new"]).alias("trained"))

    assistant = F.length(header(F.lit("assistant"), F.lit(None).cast("string")))
    shorter = F.length(header(F.lit("user"), F.col("speaker"))) - assistant

    def span(turn: Column, earlier: Column) -> Column:
        """``at`` counts the speaker's ``earlier`` turns with a user's header, which differs in length."""
        start = turn["at"] - earlier * shorter + assistant
        return F.when(turn["new"], F.struct(start.cast("int").alias("start"), (
            start + F.length(turn["text"]) + len(END)).cast("int").alias("stop")))

    own = F.filter("said", lambda turn: turn["role"] == F.col("speaker"))
    return (views.withColumns({"messages": F.transform("said", seen), "spans": F.array_compact(F.transform(own, span))})
            .select("conv_id", "part", "speaker", "messages", F.array_join(F.transform(
                "messages", lambda m: F.concat(header(m["role"], m["name"]), m["text"], F.lit(END))), "").alias("rendered"),
                "spans"))


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered from the perspective of each speaker."""
    return perspectives(read(spark, root, "conversations"))
