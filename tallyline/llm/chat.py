"""Chat formatting: keep the longest log of every conversation and render it.

Chat systems often log a conversation again after each turn, so most logs are the
beginning of a longer one. A hash rolls over the turns of each log. A log is
dropped when its whole hash occurs as the hash of a shorter beginning of another
log; of equal logs the one with the smallest id stays. Only hashes take part in this;
the texts are fetched for the logs that stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.storage import stored

TURNS_PER_PART = 1024


def rolling_hashes(turns: DataFrame) -> DataFrame:
    """``turns`` with their place in the log (from 1) and the hash of all turns up to them.

    Sums run within parts of ``TURNS_PER_PART`` turn numbers first and then over
    the parts, so that a log of any length is spread over many tasks.
    """
    within = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "role", "key1", "key2", "copy")
    parts = turns.groupBy("conv_id", "part").agg(F.count("*").alias("size")).withColumn(
        "before", F.sum("size").over(Window.partitionBy("conv_id").orderBy("part")) - F.col("size")
    )
    placed = turns.withColumn("at", F.row_number().over(within)).join(
        parts.drop("size").withColumnRenamed("conv_id", "__conv").withColumnRenamed("part", "__part"),
        F.col("conv_id").eqNullSafe(F.col("__conv")) & (F.col("part") == F.col("__part")),
    ).withColumn("at", F.col("at") + F.col("before")).drop("__conv", "__part", "before")
    for name, seed in (("h1", 1), ("h2", 2)):
        placed = placed.withColumn(name, F.xxhash64(F.lit(seed), "at", "key1", "key2"))
    sums = placed.groupBy("conv_id", "part").agg(*[F.bit_xor(h).alias(f"{h}_part") for h in ("h1", "h2")])
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(
        F.col("conv_id").alias("__conv"), F.col("part").alias("__part"),
        *[F.coalesce(F.bit_xor(f"{h}_part").over(earlier), F.lit(0)).alias(f"{h}_before") for h in ("h1", "h2")],
    )
    rolled = placed.join(
        carried, F.col("conv_id").eqNullSafe(F.col("__conv")) & (F.col("part") == F.col("__part"))
    )
    upto = Window.partitionBy("conv_id", "part").orderBy("at")
    return rolled.withColumns(
        {h: F.bit_xor(h).over(upto).bitwiseXOR(F.col(f"{h}_before")) for h in ("h1", "h2")}
    ).drop("__conv", "__part", "h1_before", "h2_before")


def hashed_turns(conversations: DataFrame) -> DataFrame:
    """Turns with hashes of role and text (``key1``, ``key2``), hashes of the whole row, and their ``copies``.

    Copies of a turn without a number are turns of their own; they come as one row with their count.
    """
    turns = conversations.select("conv_id", "turn", "role", "text")
    loose = turns.where("turn is null").groupBy(*turns.columns).agg(F.count("*").alias("copies"))
    both = turns.where("turn is not null").withColumn("copies", F.lit(1).cast("bigint")).union(loose)
    mixed = lambda seed, *names: F.xxhash64(F.lit(seed), *(c for n in names for c in (F.col(n).isNull(), F.col(n))))
    keyed = both.withColumns({f"key{k}": mixed(k, "role", "text") for k in (1, 2)})
    return keyed.withColumns({f"row{k}": mixed(k, "conv_id", "turn", "key1", "key2") for k in (1, 2)})


def longest_logs(turns: DataFrame) -> DataFrame:
    """Place ``at`` (from 1) of each of the :func:`hashed_turns` whose log is not the beginning of another.

    A numbered turn that was logged twice counts once. Turns without a number come
    first, and turns with a null ``conv_id`` form one log.
    """
    light = turns.select(
        "conv_id", "turn", "role", "key1", "key2", "row1", "row2", F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(-(1 << 62))).alias("part"),
        "copies",
    ).distinct()
    rolled = stored(rolling_hashes(light.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))), "chat-turns")
    ends = rolled.groupBy("conv_id").agg(F.max(F.struct("at", "h1", "h2")).alias("end")).select("conv_id", "end.*")
    whole = ends.groupBy("at", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    beginnings = (
        rolled.join(ends.select(F.col("conv_id").alias("__conv"), F.col("at").alias("length")), F.col("conv_id").eqNullSafe(F.col("__conv")))
        .where("at < length").select("at", "h1", "h2").distinct()
    )
    kept = whole.join(beginnings, ["at", "h1", "h2"], "left_anti").select(F.col("conv_id").alias("__conv"))
    return rolled.where("copy = 1").join(kept, F.col("conv_id").eqNullSafe(F.col("__conv")), "left_semi").select("row1", "row2", "at")


def format_chats(
    conversations: DataFrame, turn_start: str = "<|im_start|>", turn_end: str = "<|im_end|>\n"
) -> DataFrame:
    """One row (``conv_id``, ``part``, ``n_turns``, ``text``) per longest log, ready for training.

    Only a log of more than ``TURNS_PER_PART`` turns gives several rows, whose texts in
    the order of ``part`` (from 0) make up the whole. A null role is written as ``unknown``, a
    null text as an empty one.
    """
    line = F.concat(
        F.lit(turn_start), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(turn_end)
    )
    turns = hashed_turns(conversations)
    places = F.explode(F.sequence("at", F.col("at") + F.col("copies") - 1)).alias("at")
    placed = turns.join(longest_logs(turns), ["row1", "row2"]).select("conv_id", line.alias("line"), places)
    # A set, as a turn that was logged twice has one place.
    parts = placed.groupBy("conv_id", F.floor((F.col("at") - 1) / TURNS_PER_PART).cast("int").alias("part")).agg(
        F.sort_array(F.collect_set(F.struct("at", "line"))).alias("lines")
    )
    return parts.select(
        "conv_id", "part", F.size("lines").cast("bigint").alias("n_turns"), F.array_join("lines.line", "").alias("text")
    )
