"""Rebuilds conversations from messages that quote one another.

Quoted lines carry one ``>`` for each level of quoting. What a message quotes
once, another wrote; what it quotes twice, that one quoted once, and so on. So
lines and whole passages are hashed together with the quotations below them,
and meet the latest earlier message that has the same ones a level higher. The
message that explains most of them is the one replied to. Threads are the
components of these replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examflow.llm.components import connected_components
from examflow.llm.rows import stored

#: Parts of the time that ids span; a task sees one part of a frequent passage.
PARTS = 256
MARKS = r"^((?:[ \t]*>)+)[ \t]?"


def quote_level(line: Column) -> Column:
    """How many quotation marks a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"[^>]", ""))


def plain_lines(text: Column) -> Column:
    """``level, plain`` of each line that has letters or digits, without
    marks, case, punctuation and extra space."""
    def plain(line: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.transform(F.split(text, r"\r?\n"), lambda x: F.struct(quote_level(x).alias("level"), plain(x).alias("plain"))),
                    lambda x: x["plain"] != "")


def passage_keys(read: DataFrame, id_col: str, level: int) -> DataFrame:
    """``id, part, item, weight, depth, key`` of what messages have at a quoting
    level: each line, and the whole passage if it has several, which weighs
    more than its lines. Each has a key with the next ``depth`` levels' text,
    for every depth that the message has."""
    own = F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: x["plain"])
    items = F.concat(F.transform(F.array_distinct("own"), lambda x: F.struct(x.alias("item"), F.lit(1).alias("weight"))),
                     F.when(F.size("own") > 1, F.array(F.struct(F.array_join("own", " ").alias("item"), (F.size("own") + 1).alias("weight"))))
                     .otherwise(F.array().cast("array<struct<item:string,weight:int>>")))
    below = F.transform(F.sequence(F.lit(0), F.greatest(F.col("max_level") - level, F.lit(0))), lambda d: F.struct(
        d.alias("depth"), F.array_join(F.transform(F.filter("lines", lambda x: (x["level"] > level) & (x["level"] <= level + d)), lambda x: (
            F.concat((x["level"] - level).cast("string"), F.lit(" "), x["plain"]))), "\n").alias("text")))
    rows = read.withColumn("own", own).where(F.size("own") > 0).select(id_col, "part", items.alias("items"), F.explode(below).alias("below"))
    return rows.select(id_col, "part", "below", F.inline("items")).select(
        id_col, "part", F.xxhash64("item").alias("item"), "weight", "below.depth",
        F.unhex(F.md5(F.concat_ws("\n\n", "item", "below.text"))).alias("key"))


def latest_origins(read: DataFrame, id_col: str) -> DataFrame:
    """``id, item, weight, depth, origin``: for each quoted item and depth, the
    latest earlier message that wrote it. Frequent items are parted by time, and
    earlier parts are known by their latest message alone."""
    wrote = passage_keys(read, id_col, 0).select("key", "part", F.col(id_col).alias("at"), F.col(id_col).alias("origin"),
                                                F.lit(None).cast("bigint").alias("item"), "weight", "depth")
    asks = passage_keys(read, id_col, 1).select("key", "part", F.col(id_col).alias("at"), F.lit(None).cast(
        read.schema[id_col].dataType).alias("origin"), "item", "weight", "depth")
    events = stored(wrote.union(asks), "quoted_passages")
    parts = events.groupBy("key", "part").agg(F.max("origin").alias("latest"), F.count("item").alias("asked"))
    before = parts.withColumn("before", F.max("latest").over(
        Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).where(
        "asked > 0 and before is not null").select("key", "part", "before")
    # a message's own questions come before what it wrote, so it never answers itself
    so_far = Window.partitionBy("key", "part").orderBy("at", F.col("origin").isNotNull())
    near = events.withColumn("near", F.max("origin").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return near.where("item is not null").join(before, ["key", "part"], "left").select(
        F.col("at").alias(id_col), "item", "weight", "depth", F.coalesce("near", "before").alias("origin")).where("origin is not null")


def unquoted_text(text: Column) -> Column:
    """A text without its quoted lines and without blank lines at either end."""
    own = F.filter(F.split(text, r"\r?\n"), lambda x: ~x.rlike(MARKS))
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def link_quotations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``messages``: id, ``thread_id`` (the smallest id of
    its conversation), ``reply_to``, ``position`` in the conversation (from 0;
    a reply comes after what it answers), ``max_level`` of quoting and
    ``own_text``, the text without quotes.

    Ids must ascend with time: a message replies to earlier ones only, of
    equally good ones to the latest. A message that quotes nothing known starts
    a thread. Null texts have an empty own text; rows without an id have neither
    thread nor position; repeated rows share a thread and follow one another."""
    known = messages.where(F.col(id_col).isNotNull())
    bounds = [r[0] for r in known.select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(PARTS - 1).collect()]
    part = F.size(F.filter(F.array(*map(F.lit, sorted(bounds))), lambda x: x <= F.col(id_col))) if bounds else F.lit(0)
    read = known.select(id_col, part.alias("part"), F.explode(F.array(plain_lines(F.col(text_col)))).alias("lines")).withColumn(
        "max_level", F.coalesce(F.array_max("lines.level"), F.lit(0)))
    deepest = latest_origins(read, id_col).groupBy(id_col, "item").agg(F.max(F.struct("depth", "origin", "weight")).alias("x"))
    votes = deepest.groupBy(id_col, F.col("x.origin").alias("origin")).agg(F.sum(F.expr("x.weight * (x.depth + 1)")).alias("n"))
    replies = stored(votes.groupBy(id_col).agg(F.max(F.struct("n", "origin")).alias("best")).select(
        F.col(id_col).alias("a"), F.col("best.origin").alias("b")), "replies")
    threads = connected_components(replies, "threads")
    levels = read.groupBy(id_col).agg(F.max("max_level").alias("max_level"))
    ids = messages.select(F.col(id_col), unquoted_text(F.col(text_col)).alias("own_text"))
    joined = ids.join(threads.withColumnRenamed("node", id_col), id_col, "left").join(
        replies.withColumnRenamed("a", id_col), id_col, "left").join(levels, id_col, "left")
    thread = F.coalesce("component", id_col)
    order = F.row_number().over(Window.partitionBy("thread_id").orderBy(id_col)) - 1
    return joined.select(id_col, thread.alias("thread_id"), F.col("b").alias("reply_to"),
                         F.coalesce("max_level", F.lit(0)).alias("max_level"),
                         F.coalesce("own_text", F.lit("")).alias("own_text")).withColumn(
        "position", F.when(F.col(id_col).isNotNull(), order))
