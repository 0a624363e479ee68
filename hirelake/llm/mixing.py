"""Mixing sources to target token counts by entropy balancing.

Each document gets a rate, the mean number of its copies in the mix. Among all
rates between 0 and the largest allowed number of copies that meet each source's
target, the chosen ones stay closest in entropy to equal rates. They are an
exponential tilt of the document's size, with one multiplier a source, found by
Newton steps on the convex dual; every step is one aggregation over a table of
sizes. Rates are then rounded into whole copies so that rounding errors cancel
within a source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.texts import WORD_GAP
from hirelake.session import materialize

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
TOLERANCE = 1e-4
MAX_STEPS = 60
#: Documents of one source and size are dealt into so many lots, so that no task ranks all copies of a frequent text.
LOTS = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Each source's size and target from ``sizes(source, size, n)``.

    The sources, in the order of their names with null last, weigh ``weights``, repeating, and
    share ``total_share`` of all words. A target stops at ``max_copies`` times the source's size;
    the excess is shared again by weight. One row a source is handled, not one a document.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    named = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")).withColumn(
        "place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))).withColumn("weight", weight)
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    limit = F.col("source_size") * max_copies
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = named.withColumn("level", (
        F.sum("source_size").over(everything) * total_share
        - F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= limit, F.struct(
        F.col("source_size") / F.col("weight"), "place", "level"))).over(everything)["level"]
    return levels.withColumn("open_level", open_level).select(
        "source", "source_size", F.least(limit.cast("double"), F.coalesce(
            F.col("open_level") * F.col("weight"), limit.cast("double"))).alias("target"))


def _rate(max_copies: int):
    return max_copies / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), F.col("tilt") * F.col("size") / F.col("mean")))))


def tilted_rates(sizes: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``targets`` with the ``tilt`` that meets them, and the source's ``mean`` size."""
    means = sizes.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    state = materialize(targets.join(means, targets["source"].eqNullSafe(means["source"])).select(
        targets["*"], F.greatest("mean", F.lit(1e-9)).alias("mean"),
        F.when(F.col("target") >= F.col("source_size") * max_copies, 1e12).otherwise(0.0).alias("tilt"),
        F.lit(-1e9).alias("low"), F.lit(1e9).alias("high")), "tilts")
    for _ in range(MAX_STEPS):
        rated = sizes.join(state, sizes["source"].eqNullSafe(state["source"])).select(
            state["*"], sizes["size"], "n", _rate(max_copies).alias("rate"))
        tokens = F.col("n") * F.col("size")
        sums = rated.groupBy(*state.columns).agg(
            F.sum(tokens * F.col("rate")).alias("got"),
            F.sum(tokens * F.col("size") / F.col("mean") * F.col("rate") * (1 - F.col("rate") / max_copies)).alias("slope"))
        low = F.when(F.col("got") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("got") > F.col("target"), F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + F.try_divide(F.col("target") - F.col("got"), F.col("slope"))
        met = (F.abs(F.col("got") - F.col("target")) <= TOLERANCE * F.col("target")) | (F.col("tilt") >= 1e12)
        moved = sums.select("source", "source_size", "target", "mean", "tilt", low.alias("low"), high.alias("high"),
                            newton.alias("newton"), met.alias("met"))
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        state = materialize(moved.select(
            "source", "source_size", "target", "mean",
            F.when(F.col("met"), F.col("tilt")).when(inside, F.col("newton")).otherwise(
                (F.col("low") + F.col("high")) / 2).alias("tilt"), "low", "high", "met"), "tilts")
        left = state.where("NOT met").limit(1).count()
        state = state.drop("met")
        if not left:
            break
    return state


def _copies(sizes: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """``copies`` of each group of ``sizes(source, size, lot, n)`` together."""
    rated = sizes.join(state, sizes["source"].eqNullSafe(state["source"])).select(
        sizes["*"], "target", _rate(max_copies).alias("rate"))
    # Summed by size first: one row a size and source is put in order, not one a lot.
    sizes_before = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    starts = rated.groupBy("source", "size").agg((F.sum("n") * F.first("rate")).alias("whole")).select(
        F.col("source").alias("_source"), F.col("size").alias("_size"),
        F.coalesce(F.sum("whole").over(sizes_before), F.lit(0.0)).alias("before"))
    running = Window.partitionBy("source", "size").orderBy("lot")
    groups = rated.join(starts, rated["source"].eqNullSafe(starts["_source"]) & (rated["size"] == starts["_size"])).withColumn(
        "due", F.round(F.col("before") + F.sum("n").over(running) * F.col("rate")).cast("long")).withColumn(
        "copies", F.col("due") - F.coalesce(F.lag("due").over(running), F.round("before").cast("long")))
    groups = groups.withColumn("copies", F.least(F.greatest("copies", F.lit(0)), F.col("n") * max_copies))
    # What rounding left of a source's target goes to, or comes from, the one document that fits it best.
    for _ in range(3):
        groups = materialize(groups.select("source", "size", "lot", "n", "target", "copies"), "copies")
        gaps = groups.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
        open_groups = groups.join(gaps, groups["source"].eqNullSafe(gaps["source"])).select(groups["*"], "gap").where(
            (F.col("size") > 0) & (F.abs(F.abs("gap") - F.col("size")) < F.abs("gap")) & F.when(
                F.col("gap") > 0, F.col("copies") < F.col("n") * max_copies).otherwise(F.col("copies") > 0))
        best = open_groups.groupBy("source").agg(F.min(F.struct(
            F.abs(F.abs("gap") - F.col("size")), "size", "lot", F.signum("gap").cast("long").alias("step"))).alias("best"))
        groups = groups.join(best, groups["source"].eqNullSafe(best["source"]), "left").select(
            groups["*"], F.when((F.col("best.size") == F.col("size")) & (F.col("best.lot") == F.col("lot")),
                                F.col("best.step")).otherwise(0).alias("step")).withColumn(
            "copies", F.col("copies") + F.col("step"))
    return groups


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                  max_copies: int = MAX_COPIES) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (both of its source) and ``copies``.

    Reads doc_id, source and text; columns of the new names are replaced. A null text has no
    words. Documents with a null source form one source. Equal documents may get different
    numbers of copies. Reruns over the same rows agree. An empty table gives an empty table.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    gap = WORD_GAP.replace("\\", "\\\\")
    sized = docs.select(
        F.struct("*").alias("document"), "doc_id", "source", F.xxhash64("doc_id", "text").alias("key"),
        F.expr(f"CAST(size(array_remove(split(coalesce(text, ''), '{gap}'), '')) AS bigint)").alias("size")).withColumn(
        "lot", F.pmod(F.xxhash64("key"), F.lit(LOTS)))
    groups = materialize(sized.groupBy("source", "size", "lot").agg(F.count("*").alias("n")), "sizes")
    targets = source_targets(groups, weights, total_share, max_copies)
    copied = _copies(groups, tilted_rates(groups, targets, max_copies), max_copies).select(
        F.col("source").alias("of_source"), F.col("size").alias("of_size"), F.col("lot").alias("of_lot"), "n", "copies")
    totals = materialize(targets.withColumnRenamed("source", "total_of"), "targets")
    rank = F.row_number().over(Window.partitionBy("source", "size", "lot").orderBy("key", "doc_id"))
    joined = sized.withColumn("rank", rank).join(
        copied, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size"))
        & (F.col("lot") == F.col("of_lot"))).join(totals, F.col("source").eqNullSafe(F.col("total_of")))
    copies = F.expr("copies div n") + (F.col("rank") <= F.col("copies") % F.col("n")).cast("long")
    return joined.select("document.*", "size", "source_size", "target", copies.alias("copies"))
