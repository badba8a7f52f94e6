"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by how often they occur. Each sample of its fingerprint is one of
those words, picked so that two documents pick the same one with a probability equal to their generalised
Jaccard similarity: the sum of the smaller weights over the sum of the larger. The pick rests on gamma
variates that are derived from the word and the sample's number alone, so every document sees the same.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from depotlens.llm.text import GAP, read

# The standard error of a likeness is at most 1 / (2 sqrt(SAMPLES)).
SAMPLES = 64
# Documents that are meant to be neighbours in one group of the id order.
NEIGHBOURHOOD = 500
UNIT = float(1 << 32)


def _uniform(hashed: Column, upper: bool) -> Column:
    """A number between 0 and 1 from one half of a 64-bit hash."""
    half = F.shiftrightunsigned(hashed, 32) if upper else hashed.bitwiseAND(F.lit((1 << 32) - 1))
    return (half + 0.5) / UNIT


def weighted_sample(term: Column, log_weight: Column, number: int) -> Column:
    """Rank of a term (a hash) in sample ``number``, with the pick's identity in the lowest 24 bits.

    The smallest value over a document's terms is its sample. With r, c ~ Gamma(2, 1) and b uniform, the
    weight is rounded down to t = floor(ln w / r + b) steps, and the term with the least
    ln c - r (t - b + 1) wins; its identity is the term and its t. A NULL weight gives a NULL rank.
    """
    one, two, three = (F.xxhash64(term, F.lit(x)) for x in (2 * number, 2 * number + 1, -1 - number // 2))
    r = -F.log(_uniform(one, True) * _uniform(one, False))
    c = -F.log(_uniform(two, True) * _uniform(two, False))
    b = _uniform(three, number % 2 == 0)
    steps = F.floor(log_weight / r + b)
    # terms are hashes themselves, so a term and its steps are told apart by their exclusive or
    identity = term.bitwiseXOR(steps).bitwiseAND(F.lit((1 << 24) - 1))
    # ranks lie between -2000 and 4; the long keeps their order to about a 10^-8th
    return F.shiftleft(((F.log(c) - r * (steps - b + 1) + 2048) * float(1 << 27)).cast("long"), 24).bitwiseOR(identity)


def sample_terms(terms: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """The lowest rank of each sample over each group of ``terms``: ``keys``, ``term`` (a distinct hash) and its ``weight``.

    Returns ``keys`` and ``ranks``, an array that holds NULLs for a group without terms of positive weight.
    """
    logs = terms.select(*keys, "term", F.log("weight").alias("log_weight"))
    best = logs.groupBy(*keys).agg(*[F.min(weighted_sample(F.col("term"), F.col("log_weight"), i)).alias(f"s{i}") for i in range(samples)])
    return best.select(*keys, F.array(*[f"s{i}" for i in range(samples)]).alias("ranks"))


def lower_ranks(one: Column, other: Column) -> Column:
    """Ranks of two groups of terms together; either may be NULL."""
    return F.coalesce(F.zip_with(one, other, lambda a, b: F.least(a, b)), one, other)


def picks_of(ranks: Column) -> Column:
    """Identity of each sample; -1 for texts without terms, which are like each other and like no other."""
    return F.transform(ranks, lambda x: F.coalesce(x.bitwiseAND(F.lit((1 << 24) - 1)), F.lit(-1)).cast("int"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples, an estimate of the generalised Jaccard similarity."""
    return F.aggregate(F.zip_with(one, other, lambda a, b: (a == b).cast("double")), F.lit(0.0), lambda a, b: a + b) / F.size(one)


def as_text(picks: Column) -> Column:
    """Fingerprint as a string: six hex digits per sample."""
    return F.lower(F.concat_ws("", F.transform(picks, lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit((1 << 24) - 1))), 6, "0"))))


def words_of(text: Column) -> Column:
    """Hashes of the words of ``text``, repeats included; none for NULL."""
    return F.coalesce(F.transform(F.filter(F.split(text, GAP), lambda w: w != ""), lambda w: F.xxhash64(w)), F.array().cast("array<long>"))


def id_groups(docs: DataFrame, per_group: int = NEIGHBOURHOOD) -> tuple[Column, int]:
    """Group number of a ``doc_id`` such that groups follow the id order and hold about ``per_group`` rows.

    Boundaries are approximate quantiles of all ids, looked up by binary search; NULL ids come first.
    """
    n = docs.count()
    bits = max(1, min(16, (n // per_group).bit_length()))
    at = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = docs.agg(F.percentile_approx("doc_id", at, 10 * len(at) + 1000)).first()[0] or []
    if not bounds:
        return F.lit(0), 1
    table = F.lit(np.array(bounds, np.int64))
    halves = F.array(*[F.lit(1 << i) for i in reversed(range(bits))])
    found = F.aggregate(halves, F.lit(0), lambda low, half: F.when(F.element_at(table, low + half) <= F.col("doc_id"), low + half).otherwise(low))
    return F.coalesce(found, F.lit(0)), 1 << bits


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` in groups of neighbours, each with the text of the next document.

    Documents follow each other by falling id (then text), and the first follows the last. Returns
    ``part``, ``place`` in it, ``doc_id``, ``text``, ``next_text`` and ``guest``: every group ends
    with a guest, the first document of the next group, so that neighbours never lie apart.
    """
    group, n_groups = id_groups(docs)
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), (n_groups - group).alias("part"), F.lit(False).alias("guest"))
    order = [F.col("doc_id").desc_nulls_last(), F.col("text")]
    # the first document of each group: its largest id, and of equal ids the first text
    heads = own.groupBy(F.col("part").alias("head_part")).agg(F.max("doc_id").alias("head"))  # at most 2^16 groups
    around = W.Window.orderBy("head_part")
    last = F.max("head_part").over(W.Window.partitionBy())
    moved = heads.withColumn("guest_part", F.coalesce(F.lag("head_part").over(around), last))
    first = own.join(F.broadcast(moved), (F.col("part") == F.col("head_part")) & F.col("doc_id").eqNullSafe(F.col("head")))
    first = first.groupBy("guest_part", "doc_id").agg(F.min("text").alias("text"))
    guests = first.select("doc_id", "text", F.col("guest_part").alias("part"), F.lit(True).alias("guest"))
    line = W.Window.partitionBy("part").orderBy("guest", *order)
    return own.union(guests.select(own.columns)).withColumns(
        {"place": F.row_number().over(line), "next_text": F.lead("text").over(line)}
    )


def edited(text: Column, other: Column) -> Column:
    """``text`` with its last third replaced by as much of the start of ``other``."""
    n = F.char_length(text)
    cut = F.floor(n / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), n - cut), F.substring(F.coalesce(other, F.lit("")), F.lit(1), cut))


def fingerprint_neighbours(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of all ``docs`` (``doc_id``, ``text``) and of an edited copy of each, with their likeness.

    The edited copy ends in the start of the next document by falling id; the last one's next is the
    first. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``. NULL texts count as empty; texts without words are like each
    other only. Repeated rows and ids stay rows of their own.
    """
    placed = with_next(docs)
    changed = F.when(~F.col("guest"), edited(F.col("text"), F.col("next_text")))
    known = placed.where(~F.col("guest")).select(
        "part", "place", "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2(changed, 256).alias("edited_sha256")
    )
    words = placed.select("part", "place", words_of(F.col("text")).alias("own"), words_of(changed).alias("changed"))
    terms = words.select("part", "place", F.size("own").alias("n"), F.posexplode_outer(F.concat("own", "changed")).alias("at", "term"))
    counts = terms.groupBy("part", "place", "term").agg(
        F.count_if(F.col("at") < F.col("n")).alias("own"), F.count_if(F.col("at") >= F.col("n")).alias("changed")
    )
    # most terms weigh the same in both texts: they are sampled once for the two
    shared = F.array(F.struct(F.lit("both").alias("of"), F.col("own").alias("weight")))
    apart = F.array(*[F.struct(F.lit(x).alias("of"), F.col(x).alias("weight")) for x in ("own", "changed")])
    weighted = counts.select("part", "place", "term", F.inline(F.when(F.col("own") == F.col("changed"), shared).otherwise(apart)))
    ranks = sample_terms(weighted.where("weight > 0 or term is null"), ["part", "place", "of"], samples)
    pair = ranks.groupBy("part", "place").agg(*[F.max(F.when(F.col("of") == x, F.col("ranks"))).alias(x) for x in ("both", "own", "changed")])
    pair = pair.select("part", "place", *[picks_of(lower_ranks(F.col("both"), F.col(x))).alias(x) for x in ("own", "changed")])
    pair = pair.withColumn("next", F.lead("own").over(W.Window.partitionBy("part").orderBy("place")))
    return known.join(pair, ["part", "place"]).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited copy, and how alike neighbours are."""
    return fingerprint_neighbours(read(spark, folder, "documents").select("doc_id", "text"))
