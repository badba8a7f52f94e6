"""Near-duplicate groups by SimHash fingerprints, found with Golay-code fuzzy keys.

A fingerprint summarises a document's word shingles in 64 bits; near copies differ in few of
them. To find all pairs within four bits without comparing everything, the fingerprint is cut
into three segments. Four errors spread over three segments leave some two segments with at most
two errors between them. Each segment is decoded to its nearest codeword of the binary Golay code,
which covers every 23-bit word within three errors. Decoding the two segments as they are and with
each single bit flipped gives about ten keys; two fingerprints that differ there in two bits or
fewer have a word between them, one flip from both, and so share a key. Documents that share a key
are compared bit by bit, and the confirmed links are closed into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.graph import components
from depotlens.llm.text import materialize, read

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Start bit and width of each segment; the Golay code takes up to 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Members of one key that are compared in one go; fuller keys are split into blocks.
BLOCK = 20_000
CHUNK = 1 << 16

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the generator of the binary Golay code
GENERATOR = 0b110001110101


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 without words.

    ASCII letters are lower-cased. A bit is set if more than half of the shingles' XXH64 values,
    repeats included, have it. Texts shorter than a shingle count as one.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(shingle_words, len(words)) - 1 :]
    total, ones = len(ends), np.zeros(64, np.int64)
    for at in range(0, total, CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist(), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(line[s:e], HASH_SEED) for s, e in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS):
    """``id`` and ``fingerprint`` (long) of every row of ``docs``."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("fingerprint"))


@lru_cache(1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 12 upper bits, and the error of up to three bits behind each remainder."""

    def remainder(words: np.ndarray) -> np.ndarray:
        for bit in range(22, 10, -1):
            words = np.where(words >> bit & 1, words ^ GENERATOR << (bit - 11), words)
        return words

    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    behind = np.zeros(2048, np.int64)
    behind[remainder(errors)] = errors
    return remainder(np.arange(4096) << 11), behind


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """12-bit index of the Golay codeword nearest to each 23-bit word."""
    upper, behind = _golay()
    return (words ^ behind[(words & 2047) ^ upper[words >> 11]]) >> 11


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position in ``prints`` (uint64) and key of every distinct key of every fingerprint."""
    near = []
    for start, width in SEGMENTS:
        part = (prints >> np.uint64(start)).astype(np.int64) & (1 << width) - 1
        near.append(nearest_codeword(part[:, None] ^ np.array([0, *(1 << np.arange(width))])))
    rows, keys = [], []
    for pair, (one, two) in enumerate(combinations(near, 2)):
        every = np.sort(np.hstack([one << 12 | two[:, :1], one[:, :1] << 12 | two[:, 1:]]), axis=1)
        first = np.hstack([np.ones((len(every), 1), bool), every[:, 1:] != every[:, :-1]])
        rows.append(np.nonzero(first)[0])
        keys.append(every[first] | pair << 24)
    return np.concatenate(rows), np.concatenate(keys)


def spanning_links(members: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links within ``max_distance`` bits that join ``members`` (uint64) as all such links would.

    Searches breadth first: a member that is reached is never compared again, so a dense group of
    near copies costs about one pass over its members, and n members give fewer than n links.
    """
    while len(members) > 1:
        reached, members = [members[0]], members[1:]
        while reached and len(members):
            at = reached.pop()
            close = np.bitwise_count(members ^ at) <= max_distance
            if close.any():
                found, members = members[close], members[~close]
                yield from ((at, other) for other in found)
                reached.extend(found)


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints (column ``fingerprint``) within ``max_distance`` bits.

    The links span each group; they are not all pairs. A key shared by more than :data:`BLOCK`
    fingerprints is split into blocks and every two blocks are compared, so no task holds more than
    two blocks of one key and none of the links is lost.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("the keys find fingerprints that differ in at most 4 bits")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch["fingerprint"].to_numpy(np.int64)[at : at + CHUNK]
                rows, keys = fuzzy_keys(part.view(np.uint64))
                yield pd.DataFrame({"key": keys.astype(np.int32), "fingerprint": part[rows]})

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x for m in batch["members"] for x in spanning_links(np.asarray(m).view(np.uint64), max_distance)]
            yield pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    keys = prints.select("fingerprint").mapInPandas(keyed, "key int, fingerprint long")
    full = keys.groupBy("key").count().where(F.col("count") > BLOCK)
    full = full.select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.array(F.least(own, x), F.greatest(own, x)))
    dealt = keys.join(full, "key", "left").select(
        "key", "fingerprint", F.explode(F.coalesce(cells, F.array(F.array(F.lit(0), F.lit(0))))).alias("cell")
    )
    shared = dealt.groupBy("key", "cell").agg(F.collect_list("fingerprint").alias("members"))
    apart = F.bit_count(F.col("members")[0].bitwiseXOR(F.col("members")[1]))
    shared = shared.where((F.size("members") > 2) | ((F.size("members") == 2) & (apart <= max_distance)))
    return shared.select("members").mapInPandas(linked, "a long, b long").distinct()


def group_near_duplicates(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Groups of distinct fingerprints: ``fingerprint`` and ``group``, the smallest fingerprint it is linked with."""
    distinct = materialize(prints.select("fingerprint").distinct())
    roots = components(link_fingerprints(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("group"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_distance: int = MAX_DISTANCE):
    """Near-duplicate group of every document.

    Returns one row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id in its group, itself included. Links are transitive. NULL, empty and blank texts
    have fingerprint zero and are linked like any other. Repeated rows and ids keep their rows; a group
    whose ids are all NULL has a NULL component.
    """
    prints = materialize(fingerprints(docs, id_col, text_col))
    lowest = prints.groupBy("fingerprint").agg(F.min("id").alias("low"))
    groups = lowest.join(group_near_duplicates(prints, max_distance), "fingerprint")
    heads = groups.groupBy("group").agg(F.min("low").alias("component_id"))
    named = groups.join(heads, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest id stays, whole.

    Rows are told apart by id and text, so repeated rows count as copies and ids may repeat. NULL ids
    come last.
    """
    text_key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")), F.col(text_col).isNull())
    hashed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_key.alias("text_key"))

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype="int64")

    prints = materialize(hashed.select("id", "text_key", simhash("text").alias("fingerprint")))
    rank = F.struct(F.col("id").isNull().alias("missing"), "id", "text_key")
    first = prints.groupBy("fingerprint").agg(F.min(rank).alias("first"))
    first = first.join(group_near_duplicates(prints), "fingerprint").groupBy("group").agg(F.min("first").alias("first"))
    kept = first.select(F.col("first.id").alias("_kept_id"), F.col("first.text_key").alias("_kept_key")).distinct()
    same = docs[id_col].eqNullSafe(kept["_kept_id"]) & (text_key == kept["_kept_key"])
    return docs.join(kept, same, "left_semi").withColumn("_kept_key", text_key).dropDuplicates([id_col, "_kept_key"]).drop("_kept_key")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a corpus, by 4-word shingles within 4 bits."""
    return near_duplicates(read(spark, folder, "documents"))
