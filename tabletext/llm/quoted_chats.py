"""Conversations in reply order: quoted passages show what each message answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletext.llm.stored import SPACE_CHARS, ascii_lower, stored

MOST_MESSAGES = 1000

_MARKS = r"^[ \t]*(?:>[ \t]*)+"


def _passage(line: Column) -> Column:
    """A line without quote marks, as it is compared."""
    return ascii_lower(F.regexp_replace(F.btrim(line, F.lit(SPACE_CHARS)), r"[\x20\x09-\x0D]+", " "))


def _answers(distinct: DataFrame) -> DataFrame:
    """``parent`` of every ``message`` that quotes an earlier one of its ``conv_id``."""
    marks = F.regexp_extract("line", _MARKS, 0)
    lines = (distinct.select("conv_id", "message", F.explode(F.split("text", "\n", -1)).alias("line"))
             .select("conv_id", "message", F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
                     _passage(F.regexp_replace("line", _MARKS, "")).alias("passage"))
             .where("passage != ''")
             .select("conv_id", "message", "level", F.struct(F.xxhash64("passage").alias("a"),
                     F.xxhash64(F.lit(1), "passage").alias("b")).alias("passage")))
    originals = (lines.where("level = 0").groupBy("conv_id", "passage")
                 .agg(F.min("message").alias("original")))
    same_talk = F.col("q.conv_id").eqNullSafe(F.col("o.conv_id"))
    return (lines.where("level > 0").alias("q")
            .join(originals.alias("o"), same_talk & (F.col("q.passage") == F.col("o.passage"))
                  & (F.col("o.original") < F.col("q.message")))
            .groupBy("q.conv_id", "q.message")
            .agg(F.max(F.struct((-F.col("level")).alias("near"), "original")).getField("original").alias("parent")))


def _same(left: str, right: str) -> Column:
    """Whether the message ``left`` of table ``m`` is ``right`` of table ``u``, in the same conversation."""
    return F.col("m.conv_id").eqNullSafe(F.col("u.conv_id")) & (F.col(f"m.{left}") == F.col(f"u.{right}"))


def _places(distinct: DataFrame, answers: DataFrame) -> DataFrame:
    """Each message's ``thread`` (its first message), ``position`` in it and ``depth``.

    A walk through a thread enters a message, visits its replies one after
    another and leaves it. Every step knows the one before it; each pass doubles
    how far a step looks back, until all see the start. The messages entered on
    the way are those that stand before.
    """
    def step(message: str, entered: bool) -> Column:
        return F.struct(F.col(message).alias("message"), F.lit(entered).alias("entered"))

    siblings = Window.partitionBy("conv_id", "parent").orderBy("message")
    replies = answers.withColumn("older", F.lag("message").over(siblings))
    last = answers.groupBy("conv_id", "parent").agg(F.max("message").alias("last"))
    m = distinct.select("conv_id", "message").alias("m")
    first = (m.join(replies.alias("u"), _same("message", "message"), "left")
             .select("m.conv_id", step("m.message", True).alias("step"), "u.parent",
                     F.when(F.col("u.older").isNotNull(), step("u.older", False))
                     .when(F.col("u.parent").isNotNull(), step("u.parent", True)).alias("back")))
    left = (m.join(last.alias("u"), _same("message", "parent"), "left")
            .select("m.conv_id", step("m.message", False).alias("step"), F.lit(None).cast(first.schema["parent"].dataType)
                    .alias("parent"), F.when(F.col("u.last").isNotNull(), step("u.last", False))
                    .otherwise(step("m.message", True)).alias("back")))
    entered = F.col("back.entered")
    steps = stored(first.unionByName(left).withColumns({
        "position": F.coalesce(entered.cast("long"), F.lit(0)),
        "depth": F.coalesce(F.when(entered, 1).otherwise(F.when(~entered, -1)), F.lit(0)).cast("long")}), "reply_steps")
    while True:
        m, u = steps.alias("m"), steps.where("back IS NOT NULL").alias("u")
        further = stored(
            m.join(u, _same("back", "step"), "left")
            .select("m.conv_id", "m.step", "m.parent", F.coalesce("u.back", "m.back").alias("back"),
                    *[(F.col(f"m.{c}") + F.coalesce(f"u.{c}", F.lit(0))).alias(c) for c in ("position", "depth")],
                    F.col("u.back").isNotNull().alias("moved")), "reply_steps")
        steps = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return steps.where("step.entered").select("conv_id", F.col("step.message").alias("message"), "parent", "position",
                                              "depth", F.coalesce("back.message", "step.message").alias("thread"))


def _ordered(messages: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("user")), F.coalesce("text", F.lit(""))
    place = F.struct("turn", F.xxhash64(role, text).alias("content"))
    distinct = stored(messages.select("conv_id", place.alias("message"), role.alias("role"), text.alias("text"))
                      .dropDuplicates(["conv_id", "message"]), "messages")
    places = _places(distinct, stored(_answers(distinct), "answers"))
    own = F.btrim(F.array_join(F.filter(F.split("text", "\n", -1), lambda x: ~x.rlike(_MARKS)), "\n"),
                  F.lit(SPACE_CHARS))
    return (distinct.withColumn("text", own).alias("m").join(places.alias("u"), _same("message", "message"))
            .select("m.*", "u.thread", "u.position", "u.depth", "u.parent"))


def reply_order(messages: DataFrame) -> DataFrame:
    """Link quoting messages to what they quote, and order replies below it.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Lines that begin with ``>`` marks are quotes; the number of
    marks is their level. Each quoted line belongs to the earliest message of
    its conversation that holds the same line unquoted (white space and ``A-Z``
    aside). A message answers the latest such message among its least nested
    matched quotes, if that is earlier than itself; otherwise it begins a thread.

    Returns one row per distinct message: ``conv_id``, ``thread`` (turn of the
    thread's first message), ``position`` in the thread from 0 (every reply
    after what it answers and before the next answer to the same), ``depth``
    (replies between the thread's first message and this one), ``turn``,
    ``reply_to`` (turn, or null), ``role`` and ``text`` without quotes. Null
    texts count as empty, null roles as ``user``; messages that share a turn are
    told apart by role and text; a null ``conv_id`` is a conversation of its own.
    """
    return _ordered(messages).select("conv_id", F.col("thread.turn").alias("thread"), "position", "depth",
                                     F.col("message.turn").alias("turn"), F.col("parent.turn").alias("reply_to"),
                                     "role", "text")


def build_conversations(messages: DataFrame, most_messages: int = MOST_MESSAGES) -> DataFrame:
    """Each thread of :func:`reply_order` as one training text.

    A message is ``<|role|>``, its text without quotes and ``<|end|>``, each on
    lines of their own. A ``<|`` in a text gets a backslash after the ``<`` (one
    more if it has some), so no text can pass for a mark; in roles, all but
    letters, digits, ``_`` and ``-`` becomes ``_``.

    Returns ``conv_id``, ``thread`` (turn of its first message), ``part``,
    ``turns`` (in order) and ``text``. A thread of more than ``most_messages``
    messages goes on in parts 1, 2 and so on, so no row grows without bound.
    """
    role = F.regexp_replace("role", r"[^\p{L}\p{N}_-]", "_")
    text = F.regexp_replace("text", r"<(\\*)\|", r"<\\$1|")
    chat = F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n<|end|>"))
    part = F.floor(F.col("position") / most_messages).cast("int")
    said = F.array_sort(F.collect_list(F.struct("position", F.col("message.turn").alias("turn"), chat.alias("chat"))))
    return (_ordered(messages).groupBy("conv_id", "thread", part.alias("part")).agg(said.alias("said"))
            .select("conv_id", F.col("thread.turn").alias("thread"), "part", F.col("said.turn").alias("turns"),
                    F.array_join("said.chat", "\n").alias("text")))
