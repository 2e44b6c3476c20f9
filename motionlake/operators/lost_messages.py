"""Messages that phones numbered but that never landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motionlake.functions.json_text import expand_once, parse_message
from motionlake.functions.timeconv import floor_div
from motionlake.schema import MESSAGE_SCHEMA

# Numbers of a session are searched for holes in blocks of so many.
BLOCK = 100_000
_NUMBERED = StructType([MESSAGE_SCHEMA["messageId"], MESSAGE_SCHEMA["sessionId"]])


def find_lost_messages(uploads: DataFrame) -> DataFrame:
    """The holes in each session's message numbers, one row per unbroken run.

    ``first_lost`` and ``last_lost`` are its bounds and ``lost`` their count;
    ``seen_before`` and ``seen_after`` are the earliest ``received_at`` of the
    numbers just below and above. Only ids of 1 to 18 digits are numbers. All
    uploads count, refused ones too, since what landed is not lost.

    Holes inside a block of numbers are found in that block; holes between
    blocks from the blocks' first and last numbers. A long session is thereby
    spread over many tasks.
    """
    parsed = expand_once(uploads.select("received_at", "body"), ["received_at"], parse_message(F.col("body"), _NUMBERED))
    number = F.when(F.col("messageId").rlike(r"\A[0-9]{1,18}\z"), F.col("messageId")).cast("long")
    seen = parsed.select("sessionId", number.alias("number"), "received_at").where("sessionId IS NOT NULL AND number IS NOT NULL")
    seen = seen.groupBy("sessionId", "number").agg(F.min("received_at").alias("seen"))
    blocks = seen.withColumn("block", floor_div(F.col("number"), BLOCK)).select("sessionId", "block", F.struct("number", "seen").alias("above"))
    inside = blocks.withColumn("below", F.lag("above").over(Window.partitionBy("sessionId", "block").orderBy("above.number")))
    edges = blocks.groupBy("sessionId", "block").agg(F.min("above").alias("above"), F.max("above").alias("last"))
    between = edges.withColumn("below", F.lag("last").over(Window.partitionBy("sessionId").orderBy("block"))).drop("last")
    return (
        inside.unionByName(between)
        .where("above.number - below.number > 1")
        .selectExpr(
            "sessionId",
            "below.number + 1 AS first_lost",
            "above.number - 1 AS last_lost",
            "above.number - below.number - 1 AS lost",
            "below.seen AS seen_before",
            "above.seen AS seen_after",
        )
    )
