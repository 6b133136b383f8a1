"""Mixing sources to target weights over a tree of domains, languages and sources.

The token budget is handed down the tree. Siblings share what their parent gets
by weight; a sibling that has too few tokens gives the rest to its siblings, and
only what they cannot use either goes back to the level above. A source whose
share exceeds its tokens is read in several epochs. Each epoch has its own seeded
order, and the last one is cut where the share ends.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.storage import stored

LEVELS = ["domain", "lang", "source"]
_SLICES = 4096


def count_tokens(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def share_budget(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its rows by ``weight``, none above its ``capacity``.

    Rows fill up in the order of capacity per weight. At each row, the budget not
    yet taken by the rows before, divided by the weights from there on, is the
    tokens per weight if nobody after it filled up; the largest such value is the
    one at which exactly the budget is spent.
    """
    order = Window.partitionBy(*parents or [F.lit(0)]).orderBy(F.col("capacity") / F.col("weight"), *LEVELS)
    taken = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rate = F.max("rate").over(Window.partitionBy(*parents or [F.lit(0)]))
    return (
        nodes.withColumn("rate", (F.col("budget") - taken) / weights)
        .withColumn("budget", F.least(F.col("capacity").cast("double"), rate * F.col("weight"))).drop("rate")
    )


def leaf_budgets(
    leaves: DataFrame, weights: Mapping[str, float], budget: float | None, max_epochs: int
) -> DataFrame:
    """Tokens to take from each (``domain``, ``lang``, ``source``), given its ``tokens``.

    ``weights`` names nodes by path (``web``, ``web/en``, ``web/en/news``); others
    weigh 1, and a node of weight 0 gets nothing. Without ``budget``, as many tokens
    are taken as all nodes that may get some have.
    """
    given = F.create_map(*[F.lit(x) for pair in {"": 1.0, **weights}.items() for x in (pair[0], float(pair[1]))])
    weigh = lambda depth: F.coalesce(given[F.concat_ws("/", *LEVELS[:depth])], F.lit(1.0))
    usable = leaves.withColumn(
        "capacity", F.when(F.least(*[weigh(d) for d in (1, 2, 3)]) > 0, F.col("tokens") * max_epochs).otherwise(0)
    )
    level = None
    for depth in (1, 2, 3):
        nodes = usable.where("capacity > 0").groupBy(*LEVELS[:depth]).agg(
            F.sum("capacity").alias("capacity"), F.sum("tokens").alias("tokens")
        )
        nodes = nodes.withColumns({c: F.lit("") for c in LEVELS[depth:]}).withColumn("weight", weigh(depth))
        parents = LEVELS[:depth - 1]
        if level is None:
            usable_tokens = F.sum("tokens").over(Window.partitionBy(F.lit(0))).cast("double")
            nodes = nodes.withColumn("budget", usable_tokens if budget is None else F.lit(float(budget)))
        else:
            nodes = nodes.join(level.select(*parents, "budget"), parents)
        level = share_budget(nodes, parents)
    return leaves.join(level.select(*LEVELS, "budget"), LEVELS)


def mix(
    docs: DataFrame, domain: Column, weights: Mapping[str, float] | None = None, budget: float | None = None,
    max_epochs: int = 4, seed: int = 42,
) -> DataFrame:
    """The documents to train on, with ``domain``, ``tokens`` and ``copies`` (how many epochs read them).

    ``domain`` is evaluated over ``docs`` and its ``tokens``. A null domain,
    language or source counts as ``unknown``. No source exceeds its share; it
    falls short of it by less than one document. Equal ids are taken or left
    together. Columns named like the added ones are replaced.
    """
    leaf = {c: F.coalesce(F.col(c), F.lit("unknown")) for c in LEVELS[1:]}
    marked = docs.withColumn("tokens", count_tokens(F.col("text"))).withColumn(
        "domain", F.coalesce(domain.cast("string"), F.lit("unknown"))
    )
    sized = stored(marked.select("doc_id", "domain", *[v.alias(k) for k, v in leaf.items()], "tokens"), "mix-sizes")
    budgets = leaf_budgets(sized.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), weights or {}, budget, max_epochs)
    # Shares are sums and quotients of doubles; rounding keeps a share of all tokens from missing the last one.
    share = F.floor(F.round("budget", 2))
    epochs = F.floor(share / F.greatest("tokens", F.lit(1)))
    plan = stored(
        budgets.where("tokens > 0").select(
            *LEVELS, epochs.alias("epochs"), (share - epochs * F.col("tokens")).alias("rest")
        ), "mix-plan",
    )
    # The order within an epoch is that of the slices and, within a slice, of the hash.
    # Sums per slice find the slice in which the share ends; only its rows are sorted.
    place = F.xxhash64("doc_id", F.lit(seed), "epochs")
    placed = sized.join(plan, LEVELS).withColumn("place", place).withColumn("slice", F.pmod("place", F.lit(_SLICES)))
    slices = placed.groupBy(*LEVELS, "slice").agg(F.sum("tokens").alias("size")).withColumn(
        "upto", F.sum("size").over(Window.partitionBy(*LEVELS).orderBy("slice"))
    )
    cut = slices.join(plan, LEVELS).where("rest > 0 and upto > rest").groupBy(*LEVELS).agg(
        F.min_by(F.struct("slice", (F.col("upto") - F.col("size")).alias("before")), "slice").alias("cut")
    ).select(*LEVELS, "cut.*")
    inside = placed.join(cut, [*LEVELS, "slice"]).withColumn(
        "upto", F.col("before") + F.sum("tokens").over(Window.partitionBy(*LEVELS, "slice").orderBy("place"))
    ).where("upto <= rest").groupBy(*LEVELS).agg(F.max("place").alias("last"))
    ends = stored(
        plan.join(cut.drop("before"), LEVELS, "left").join(inside, LEVELS, "left")
        .select(*[F.col(c).alias(f"__{c}") for c in LEVELS], F.struct("epochs", "slice", "last").alias("__end")), "mix-ends",
    )
    same = [F.coalesce(F.col(c), F.lit("unknown")) == F.col(f"__{c}") for c in LEVELS]
    own = F.xxhash64("doc_id", F.lit(seed), "__end.epochs")
    part = F.pmod(own, F.lit(_SLICES))
    again = (part < F.col("__end.slice")) | ((part == F.col("__end.slice")) & (own <= F.col("__end.last")))
    return (
        marked.join(ends, same).withColumn("copies", F.col("__end.epochs") + F.coalesce(again, F.lit(False)).cast("int"))
        .where("copies > 0").drop("__end", *[f"__{c}" for c in LEVELS])
    )
