"""Packing documents into training sequences by best fit, without conflicts.

A sequence holds a fixed number of words. Documents longer than that fill sequences of their own with
their full pieces; the remaining pieces are placed longest first. Each goes into the open sequence
with the least room that still takes it, unless that already has a document of the same source lane or
the same cluster of duplicates: then the search moves on to the next larger room. Bitmaps of the lanes
and clusters in each sequence answer that question in one step.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from depotlens.llm import simhash
from depotlens.llm.text import GAP, WORD, materialize, read, word_count

SEQUENCE_WORDS = 2048
# Pieces that one task packs together; the last few sequences of each such shard stay part-filled.
SHARD_PIECES = 20_000


def best_fit(sizes: list[int], lanes: list[int], clusters: list[int], capacity: int) -> list[int]:
    """Sequence number of each piece; no two pieces of a sequence share a lane or a cluster.

    Open sequences are kept by the room they have left. One integer marks which rooms occur, so the
    smallest sufficient room is its lowest bit from the piece's size up.
    """
    rooms: dict[int, list[list[int]]] = defaultdict(list)  # room: sequences as [number, lanes, clusters]
    occurring, opened, placed = 0, 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, lane, cluster = sizes[i], 1 << lanes[i], 1 << clusters[i]
        larger, found = occurring >> size, None
        room = size
        while larger and found is None:
            step = (larger & -larger).bit_length() - 1
            room, larger = room + step, larger >> step
            found = next((k for k, s in enumerate(rooms[room]) if not (s[1] & lane or s[2] & cluster)), None)
            if found is None:
                room, larger = room + 1, larger >> 1
        if found is None:
            room, sequence, opened = capacity, [opened, 0, 0], opened + 1
        else:
            sequence = rooms[room].pop(found)
            if not rooms[room]:
                occurring ^= 1 << room
        sequence[1] |= lane
        sequence[2] |= cluster
        placed[i] = sequence[0]
        rooms[room - size].append(sequence)
        occurring |= 1 << room - size
    return placed


def _numbered(values: Iterable) -> list[int]:
    """Small numbers for ``values``, in order of appearance."""
    seen: dict = {}
    return [seen.setdefault(v, len(seen)) for v in values]


def pack(docs: DataFrame, capacity: int = SEQUENCE_WORDS) -> DataFrame:
    """Place ``docs`` (``doc_id``, ``source``, ``size``, ``cluster``, ``text_key``) into sequences of ``capacity`` words.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``first_word``, ``n_words``, ``sequence``,
    ``position`` in it and the document's ``text_key``. Every word of every document is in exactly one piece; documents without words
    have one empty piece. A source may have twice its average number of documents in a sequence, one
    at least: with fewer such lanes, a source that holds much of the corpus would leave sequences half empty. Pieces are dealt at random
    into shards of bounded size, so no task or group grows with the data.
    """
    docs = materialize(docs.select("doc_id", "source", "size", "cluster", "text_key"))
    whole = F.floor(F.col("size") / capacity)
    pieces = docs.select("doc_id", "source", "cluster", "text_key", "size", F.explode(F.sequence(F.lit(0), whole.cast("int"))).alias("piece"))
    pieces = pieces.withColumn("n_words", F.least(F.lit(capacity), F.col("size") - F.col("piece") * capacity).cast("int"))
    pieces = pieces.where("n_words > 0 or size = 0")
    full = F.col("n_words") == capacity
    totals = pieces.where(~full).agg(F.count("*").alias("n"), F.sum("n_words").alias("words")).first()
    shards = max(1, math.ceil(totals["n"] / SHARD_PIECES))
    sequences = max(1.0, (totals["words"] or 0) / capacity)
    lanes = pieces.where(~full).groupBy("source").agg(F.ceil(2 * F.count("*") / sequences).alias("lanes"))
    lanes = lanes.withColumnRenamed("source", "lane_source")

    random = F.xxhash64("doc_id", "piece", "cluster")
    small = pieces.where(~full).join(lanes, F.col("source").eqNullSafe(F.col("lane_source")))
    small = small.select(
        "doc_id", "piece", "n_words", "cluster", "text_key", F.pmod(random, F.lit(shards)).cast("int").alias("shard"),
        F.xxhash64("source", F.pmod(F.xxhash64(random), "lanes")).alias("lane"),
    )

    def fill(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["n_words", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        placed = best_fit(shard["n_words"].tolist(), _numbered(shard["lane"]), _numbered(shard["cluster"]), capacity)
        shard["sequence"] = [f"{s}-{n}" for s, n in zip(shard["shard"], placed, strict=True)]
        shard["position"] = shard.groupby("sequence").cumcount().astype("int32")
        return shard[["doc_id", "piece", "n_words", "sequence", "position", "text_key"]]

    kind = dict(docs.dtypes)["doc_id"]
    packed = small.groupBy("shard").applyInPandas(fill, f"doc_id {kind}, piece int, n_words int, sequence string, position int, text_key long")
    copy = F.row_number().over(W.Window.partitionBy("doc_id", "piece", "text_key").orderBy("source"))
    name = F.concat_ws("-", F.lit("full"), "doc_id", "piece", F.lower(F.hex("text_key")), copy)  # repeated rows and ids have sequences of their own
    alone = pieces.where(full).select(
        "doc_id", "piece", "n_words", name.alias("sequence"), F.lit(0).alias("position"), "text_key",
    )
    return packed.union(alone).select("doc_id", "piece", (F.col("piece") * capacity).alias("first_word"), "n_words", "sequence", "position", "text_key")


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_WORDS) -> DataFrame:
    """Pack the texts of ``docs``; near duplicates, as :mod:`depotlens.llm.simhash` groups them, form a cluster."""
    row = F.struct("doc_id", "source", word_count(F.col("text")).alias("size"), _text_key().alias("text_key"))
    prints = materialize(simhash.fingerprints(docs.select(row.alias("row"), "text"), "row").select(F.col("id").alias("row"), "fingerprint"))
    groups = simhash.group_near_duplicates(prints).withColumnRenamed("group", "cluster")
    return pack(prints.join(groups, "fingerprint").select("row.*", "cluster"), capacity)


def pack_texts(docs: DataFrame, capacity: int = SEQUENCE_WORDS) -> DataFrame:
    """Pack the texts of ``docs`` and return each piece with its own ``text``, without the white space around it.

    Texts are found by the hashes of id and text, so rows that share an id get the words of their own text.
    """
    # possessive, so that the length of a piece does not deepen the matcher's stack
    piece = f"{WORD}+(?:{GAP}+{WORD}+){{0,{capacity - 1}}}+"
    cut = docs.select(F.xxhash64("doc_id").alias("id_key"), _text_key().alias("text_key"), F.posexplode(F.regexp_extract_all("text", F.lit(piece), F.lit(0))).alias("piece", "text"))
    texts = cut.groupBy("id_key", "text_key", "piece").agg(F.first("text").alias("text"))
    packed = pack_documents(docs, capacity).withColumn("id_key", F.xxhash64("doc_id"))
    found = packed.join(texts, ["id_key", "text_key", "piece"], "left")
    return found.select("doc_id", "piece", "first_word", "n_words", "sequence", "position", F.coalesce("text", F.lit("")).alias("text"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a corpus, packed into sequences of 2048 words."""
    return pack_documents(read(spark, folder, "documents")).drop("text_key")
