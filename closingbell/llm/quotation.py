"""Conversations in reply order, rebuilt from what messages quote.

Mail and forum messages repeat what they answer in lines that start with >, one
sign per level. The lines of the first level come from the message answered, those
of deeper levels from messages further up. They are hashed and matched with the
lines that earlier messages wrote themselves. Following the answers upwards gives
the thread of each message.

Everything runs in DataFrame functions.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARKS = r"^\s*((?:>\s?)+)"


def quote_level(line: Column) -> Column:
    """The number of > signs that a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"[^>]", ""))


def passage_hash(line: Column) -> Column:
    """Hash of a line without its quote signs, letter case and spacing."""
    plain = F.trim(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"\s+", " "))
    return F.xxhash64(F.lower(plain))


def read_lines(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, level, passage): the distinct lines of each turn that hold more than signs and spaces."""
    lines = messages.select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("line"))
    worded = lines.where(F.trim(F.regexp_replace("line", r"[>\s]+", " ")) != "")
    return worded.select(
        "conv_id", "turn", quote_level(F.col("line")).alias("level"), passage_hash(F.col("line")).alias("passage")
    ).distinct()


def shared_lines(candidates: DataFrame, quoted: DataFrame, written: DataFrame) -> DataFrame:
    """(conv_id, turn, source, shared): how many of a turn's quoted lines each candidate source wrote."""
    return (
        candidates.join(quoted.select("conv_id", "turn", "passage"), ["conv_id", "turn"])
        .join(written, ["conv_id", "source", "passage"])
        .groupBy("conv_id", "turn", "source")
        .agg(F.count("*").alias("shared"))
    )


def find_answered(lines: DataFrame) -> DataFrame:
    """(conv_id, turn, reply_to): the earlier turn that wrote most of the lines quoted at the first level.

    If no earlier turn wrote any of those, the next deeper level decides: its
    author is the nearest message further up that the table holds. Of equal
    candidates the latest is taken.

    The first and the last earlier turn that wrote each quoted line are compared
    first. Only where another turn could still share more lines, or as many and be
    later, are further writers looked up. Such a turn must have written one of the
    rarest quoted lines, so lines that many messages repeat do not multiply.
    """
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    wrote = F.when(F.col("level") == 0, F.col("turn"))
    sourced = lines.select(
        "*", F.min(wrote).over(earlier).alias("first"), F.max(wrote).over(earlier).alias("last"),
        F.count(wrote).over(earlier).alias("writers"),
    ).where("level > 0 and last is not null")
    message = Window.partitionBy("conv_id", "turn")
    quoted = sourced.withColumn("nearest", F.min("level").over(message)).where("level = nearest")
    written = lines.where("level = 0").select("conv_id", F.col("turn").alias("source"), "passage")

    ends = quoted.select("conv_id", "turn", F.explode(F.array("first", "last")).alias("source")).distinct()
    compared = shared_lines(ends, quoted, written)
    best = compared.groupBy("conv_id", "turn").agg(F.max(F.struct("shared", "source")).alias("best"))

    # A better source shares at least best.shared lines, so it wrote one of all but best.shared - 1 of them.
    rarest = message.orderBy("writers", "passage")
    later = F.count_if(F.col("last") > F.col("best.source")).over(message)
    unsettled = (
        quoted.join(best, ["conv_id", "turn"])
        .select("*", F.count("*").over(message).alias("lines"), later.alias("later"), F.row_number().over(rarest).alias("place"))
        .where("(lines > best.shared or later >= best.shared) and place <= lines - best.shared + 1 and writers > 2")
    )
    others = (
        unsettled.select("conv_id", "turn", "passage").join(written, ["conv_id", "passage"])
        .where("source < turn").select("conv_id", "turn", "source").distinct()
    )
    return (
        compared.unionByName(shared_lines(others, quoted, written))
        .groupBy("conv_id", "turn")
        .agg(F.max_by("source", F.struct("shared", "source")).alias("reply_to"))
    )


def find_threads(answers: DataFrame, work: str) -> DataFrame:
    """(conv_id, turn, thread): the first turn that a chain of answers leads back to.

    Each round doubles the steps taken, so a chain of n answers takes log2(n).
    """
    spark = answers.sparkSession
    current = answers.select("conv_id", "turn", F.col("reply_to").alias("thread"))
    for step in count():
        current.write.parquet(f"{work}/threads-{step}")
        current, above = (spark.read.parquet(f"{work}/threads-{step}") for _ in range(2))
        above = above.toDF("conv_id", "thread", "higher")
        joined = current.join(above, ["conv_id", "thread"], "left")
        if joined.where("higher is not null").isEmpty():
            return current
        current = joined.select("conv_id", "turn", F.coalesce("higher", "thread").alias("thread"))


def with_positions(messages: DataFrame, turns_per_task: int) -> DataFrame:
    """Number the messages of each thread from 0 by turn.

    A thread is numbered in ranges of turns, each from the row count of the ranges
    before it, so that no task sorts a whole long thread.
    """
    ranges = messages.withColumn("range", F.floor(F.col("turn") / turns_per_task))
    before = Window.partitionBy("conv_id", "thread").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy("conv_id", "thread", "range").count()
    starts = counts.select("conv_id", "thread", "range", F.sum("count").over(before).alias("start"))
    order = Window.partitionBy("conv_id", "thread", "range").orderBy("turn", "role", "text")
    return (
        ranges.withColumn("position", F.row_number().over(order) - 1)
        .join(starts.where("start is not null"), ["conv_id", "thread", "range"], "left")
        .withColumn("position", F.col("position") + F.coalesce("start", F.lit(0)))
        .drop("range", "start")
    )


def rebuild_conversations(messages: DataFrame, work: str, turns_per_task: int = 65_536) -> DataFrame:
    """Per message row: conv_id, thread, position, turn, reply_to, role and text without quotes.

    `thread` is the first turn of the chain of answers and `position` counts the
    messages of a thread from 0, each after the one it answers. Messages that
    quote nothing known start a thread. Null texts stay null; a message that is
    all quotes gets an empty text; repeated rows are kept. The lines and thread
    tables are written under `work`.
    """
    spark = messages.sparkSession
    read_lines(messages).write.parquet(f"{work}/lines")
    find_answered(spark.read.parquet(f"{work}/lines")).write.parquet(f"{work}/answers")
    answers = spark.read.parquet(f"{work}/answers")
    linked = answers.join(find_threads(answers, f"{work}/rounds"), ["conv_id", "turn"])
    own = F.array_join(F.filter(F.split("text", "\n"), lambda line: quote_level(line) == 0), "\n")
    threaded = (
        messages.select("conv_id", "turn", "role", F.trim(own).alias("text"))
        .join(linked, ["conv_id", "turn"], "left")
        .withColumn("thread", F.coalesce("thread", "turn"))
    )
    return with_positions(threaded, turns_per_task).select(
        "conv_id", "thread", "position", "turn", "reply_to", "role", "text"
    )
