"""Mixing sources to target weights with Pareto order sampling.

Every source has a target of words. A source below its target repeats its documents: each is taken
whole as often as the target certainly allows. What remains of the target is drawn without replacement:
each document gets a random number derived from its id, and documents are ranked by the odds of that
number over the odds of their inclusion. Taking them in this order until the target is met gives a sample
of fixed size, in words, with unequal inclusion probabilities, and the same one on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from depotlens.llm.text import materialize, read, word_count

# Weights of the sources in code-point order, repeating; and how often a document may be taken.
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
# Classes of the ranking; only the one in which a source meets its target is sorted.
RANK_CLASSES = 4096
# Rounds in which a source may exchange documents to meet its target.
EXCHANGES = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words per source, from a frame with one row per ``source`` and its ``source_size``.

    Sources share the total by weight. None gets more than ``max_copies`` times its size; what is cut
    off is shared among the others. The shares are a common level times the weight, so the sources that
    reach their cap are the first when ordered by cap over weight, and one running sum finds the level.
    """
    order = W.Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights) + 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place))
    ranked = ranked.withColumn("cap", max_copies * F.col("source_size").cast("double"))
    everything = W.Window.partitionBy()
    by_cap = W.Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    below = by_cap.rowsBetween(W.Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(below), F.lit(0.0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(below), F.lit(0.0))
    level = ranked.withColumn("level", left / rest).withColumn("capped", F.col("level") >= F.col("cap") / F.col("weight"))
    common = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)
    return level.select("source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(common * F.col("weight")).alias("target"))


def mix(docs: DataFrame, priority: Column | None = None, weights: tuple[int, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """How often each document of ``docs`` (``doc_id``, ``source``, ``size`` in words) is taken.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``. ``priority``
    (positive, default 1) multiplies a document's odds of being in the drawn part. The words taken from a
    source come as near its target as a few documents, taken in, left out or exchanged, can bring them. Documents without words are taken as often
    as others; NULL sources form a source of their own; repeated rows are documents of their own.
    """
    docs = materialize(docs.select("doc_id", "source", "size", (priority if priority is not None else F.lit(1.0)).alias("priority")))
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    targets = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    targets = targets.withColumn("part", F.col("rate") - F.floor("rate")).withColumn("wanted", F.col("part") * F.col("source_size"))
    targets = materialize(targets)
    known = docs.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = draw / (1 - draw) / (F.col("priority") * F.col("part") / (1 - F.col("part")))
    ranked = known.withColumn("rank", F.when(F.col("part") > 0, odds))
    ranked = ranked.withColumn("class", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_CLASSES).cast("int"))

    # words per source and class; the running sum tells in which class the target is met
    sums = ranked.where("part > 0").groupBy("source", "class").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    before = W.Window.partitionBy("source").orderBy("class").rowsBetween(W.Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    edge = sums.where("before <= wanted and before + words > wanted")
    edge = edge.select(F.col("source").alias("_source"), F.col("class").alias("edge"), "before")
    placed = ranked.join(edge, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    at_edge = F.coalesce(F.col("class") == F.col("edge"), F.lit(False))
    running = W.Window.partitionBy("source").orderBy("rank", "doc_id", "size")
    close = placed.where(at_edge).withColumn("met", F.col("before") + F.sum("size").over(running.rowsBetween(W.Window.unboundedPreceding, 0)))
    close = close.withColumn("drawn", F.col("met") <= F.col("wanted")).drop("met")
    clear = placed.where(~at_edge).withColumn("drawn", F.coalesce((F.col("part") > 0) & (F.col("class") < F.col("edge")), F.lit(False)))
    chosen = materialize(clear.unionByName(close))

    # the gap that is left is closed by exchanging documents
    for _ in range(EXCHANGES):
        chosen = materialize(_exchange(chosen))
    copies = F.floor("rate") + F.col("drawn").cast("int")
    return chosen.select("doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def _exchange(docs: DataFrame) -> DataFrame:
    """``docs`` with ``drawn`` changed for up to two documents per source: one that enters and one that leaves."""
    able = F.col("part") > 0
    gaps = docs.where(able).groupBy("source").agg((F.first("wanted") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("gap"))
    best = _best_exchange(docs.where(able & (F.col("size") > 0)).select("source", "size", "drawn").distinct(), gaps)
    result = docs
    for change, drawn, rank in (("enter", False, F.col("rank")), ("leave", True, -F.col("rank"))):
        moved = best.select(F.col("source").alias("_source"), F.col(change).alias("_size"))
        same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("drawn") == F.lit(drawn))
        first = docs.where(able).join(moved, same).groupBy("_source", "_size").agg(F.min(F.struct(rank, "doc_id")).alias("_first"))
        first = first.select("_source", "_size", F.col("_first.doc_id").alias("_id"), F.lit(True).alias(change))
        result = result.join(first, same & F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_source", "_size", "_id")
    drawn = (F.col("drawn") | F.col("enter").isNotNull()) & F.col("leave").isNull()
    return result.withColumn("drawn", drawn).drop("enter", "leave")


def _best_exchange(sizes: DataFrame, gaps: DataFrame) -> DataFrame:
    """Sizes ``enter`` and ``leave`` (0: none) of the exchange that brings each ``source`` nearest to its target.

    ``sizes`` has the distinct ``source``, ``size`` and ``drawn``, ``gaps`` the words that each source lacks.
    A source with many documents is no burden, as sizes repeat. In the order of sizes, the drawn document to
    give for one that enters lies right below or above the size that would close the gap. Sources that no
    exchange brings nearer have no row.
    """
    nothing = F.lit(None).cast("long")
    none = gaps.select("source", F.lit(0).cast("long").alias("size"))
    given = sizes.where("drawn").select("source", "size").union(none).select("source", F.col("size").cast("double").alias("at"), F.col("size").alias("leave"), nothing.alias("enter"))
    lacking = gaps.withColumnRenamed("source", "_source")
    taken = sizes.where("not drawn").select("source", "size").union(none).join(lacking, F.col("source").eqNullSafe(F.col("_source")))
    taken = taken.select("source", (F.col("size") - F.col("gap")).alias("at"), nothing.alias("leave"), F.col("size").alias("enter"))
    line = W.Window.partitionBy("source").orderBy("at", "leave")
    both = given.union(taken).select(
        "source",
        "at",
        "enter",
        F.last("leave", ignorenulls=True).over(line.rowsBetween(W.Window.unboundedPreceding, 0)).alias("below"),
        F.first("leave", ignorenulls=True).over(line.rowsBetween(0, W.Window.unboundedFollowing)).alias("above"),
    )
    pairs = both.where("enter is not null").select("source", "at", "enter", F.explode(F.array("below", "above")).alias("leave")).where("leave is not null")
    nearest = pairs.groupBy("source").agg(F.min(F.struct(F.abs(F.col("at") - F.col("leave")).alias("miss"), "leave", "enter")).alias("best"))
    found = nearest.join(lacking, F.col("source").eqNullSafe(F.col("_source"))).where(F.col("best.miss") < F.abs("gap"))
    return found.select("source", "best.enter", "best.leave")


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words, of every document."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def length_priority() -> Column:
    """Longer documents, which carry more context, are somewhat likelier to be drawn."""
    return F.log(F.col("size") + F.lit(2.0))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    mixed = mix(sized(read(spark, folder, "documents")), length_priority())
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def repeat_documents(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` as the mix takes them: whole rows, left out or repeated.

    Rows that share an id are told apart by source and size; columns stay as they are.
    """
    size = word_count(F.col("text"))
    counted = mix(sized(docs), length_priority()).groupBy("doc_id", "source", "size").agg(F.max("copies").alias("_copies"))
    counted = counted.where("_copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), "_copies")
    same = docs[id_col].eqNullSafe(counted["_id"]) & docs["source"].eqNullSafe(counted["_source"]) & (size == counted["_size"])
    return docs.join(counted, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs["*"])
