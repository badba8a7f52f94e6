"""Text quality by divergence from what a language looks like.

Ordinary prose of a language has a steady mix of character classes and of common words. Each document's two
histograms are compared with those of its language over the whole corpus, by Jensen-Shannon distance;
menus, tables, shouting and symbol noise lie far away. Short documents are spared, since their
histograms say little. Simple counts of words, symbols, repeated lines and repeated passages come along.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.text import materialize, read

MIN_WORDS = 20
MAX_REPEATED = 0.3
WINDOW = 8
# Documents with fewer words are not judged by divergence.
MIN_JUDGED_WORDS = 50
# Greatest usual distance, and what chance adds to it in a text of n words, times the root of n.
MAX_DISTANCE = 0.19
CHANCE = 0.4

# Common words of each language, most frequent first.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er",
    "en": "the of and to in a is that for it as was with be by on not he i this are or his from",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se avec",
}
CHARACTERS = {
    "small letters": b"abcdefghijklmnopqrstuvwxyz",
    "capital letters": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "white space": b" \t\n\v\f\r",
    "sentence marks": b".,;:?!'\"-()",
    "other letters": bytes(range(0xC0, 0x100)),  # first bytes of characters beyond ASCII
}
SYMBOLS = b"#*$%&|<>"
WORD_PLACE = {w: i for i, w in enumerate(sorted({w.encode() for ws in COMMON_WORDS.values() for w in ws.split()}))}
N_CLASSES, N_WORDS = len(CHARACTERS) + 1, len(WORD_PLACE) + 1
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

CLASS_OF = np.zeros((256, N_CLASSES))
CLASS_OF[:0x80, -1] = 1
for _i, _chars in enumerate(CHARACTERS.values()):
    CLASS_OF[list(_chars)] = np.eye(N_CLASSES)[_i]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Number of words inside windows of ``window`` (a power of two) words that occur twice or more."""
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    codes = np.array([seen.setdefault(w, len(seen)) for w in words])
    if len(seen) == len(words):
        return 0
    width = 1
    while width < window:  # codes of twice as many words, from pairs of codes
        pairs = codes[:-width] * (codes.max() + 1) + codes[width:]
        _, codes, times = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(times) == len(codes):
            return 0
        width *= 2
    starts = np.nonzero(times[codes] > 1)[0]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple[list[int], list[int]]:
    """The :data:`COUNTS` of a text, and its character classes followed by its common words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    of_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    classes = of_byte @ CLASS_OF
    common = np.bincount([WORD_PLACE.get(w, N_WORDS - 1) for w in data.lower().split()], minlength=N_WORDS)
    counts = [len(words), int(classes.sum() - of_byte[list(CHARACTERS["white space"])].sum()), int(of_byte[list(SYMBOLS)].sum())]
    return [*counts, len(lines) - len(set(lines)), repeated_words(words)], [*classes.astype(int).tolist(), *common.tolist()]


def profile(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, the :data:`COUNTS` and ``histogram`` of every whole text of ``docs``."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", histogram array<int>")
    def measured(texts: pd.Series) -> pd.DataFrame:
        rows = [measure(t) for t in texts]
        return pd.DataFrame([[*counts, histogram] for counts, histogram in rows], columns=[*COUNTS, "histogram"])

    return docs.select("doc_id", "lang", measured("text").alias("m")).select("doc_id", "lang", "m.*")


def _shares(histograms: np.ndarray) -> np.ndarray:
    """Histograms (one a row) with the shares of character classes and of common words each adding up to 1."""
    parts = histograms[:, :N_CLASSES], histograms[:, N_CLASSES:]
    return np.hstack([x / np.maximum(x.sum(1, keepdims=True), 1) for x in parts])


def language_references(profiles: DataFrame) -> dict[str, np.ndarray]:
    """Mean shares of each language in :data:`COMMON_WORDS` over all documents that pass the simple rules."""

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shares = _shares(np.array(batch["histogram"].tolist(), float).reshape(-1, N_CLASSES + N_WORDS))
            for lang, rows in batch.groupby("lang").indices.items():
                places = np.arange(shares.shape[1], dtype=np.int32)
                yield pd.DataFrame({"lang": lang, "place": places, "total": shares[rows].sum(0), "n": len(rows)})

    sound = profiles.where(F.col("lang").isin(*COMMON_WORDS) & ~base_failed() & (F.col("n_words") >= MIN_JUDGED_WORDS))
    sums = sound.select("lang", "histogram").mapInPandas(total, "lang string, place int, total double, n long")
    means = sums.groupBy("lang", "place").agg((F.sum("total") / F.sum("n")).alias("mean")).toPandas()
    return {lang: rows.sort_values("place")["mean"].to_numpy() for lang, rows in means.groupby("lang")}


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``p`` from ``q``."""
    middle = (p + q) / 2

    def part(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(1)

    return np.sqrt(np.clip((part(p) + part(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def base_failed() -> Column:
    """Whether a document is too short or repeats itself too much."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 100 * MAX_REPEATED * F.col("n_words"))


def judge(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Counts, divergence and verdict of every document of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``divergence`` is the mean distance of both histograms from the nearest language of those with a
    reference, so confusing two of them does no harm. It is NULL for documents under
    :data:`MIN_JUDGED_WORDS` words and for those whose ``lang`` has no reference, and then does not count
    against the document; a missing ``lang`` is taken for one of the languages with a reference. NULL texts have no words.
    """
    profiles = materialize(profile(docs))
    references = language_references(profiles)

    @F.pandas_udf("double")
    def divergence(histograms: pd.Series) -> pd.Series:
        shares = _shares(np.array(histograms.tolist(), float).reshape(-1, N_CLASSES + N_WORDS))
        far = [jensen_shannon(shares[:, :N_CLASSES], r[:N_CLASSES]) + jensen_shannon(shares[:, N_CLASSES:], r[N_CLASSES:]) for r in references.values()]
        return pd.Series(np.min(far, axis=0) / 2 if far else np.full(len(shares), np.nan))

    judged = profiles.withColumn("divergence", F.nanvl(divergence("histogram"), F.lit(None)))
    known = F.col("lang").isNull() | F.col("lang").isin(*references)
    judged = judged.withColumn("divergence", F.when((F.col("n_words") >= MIN_JUDGED_WORDS) & known, F.col("divergence")))
    judged = judged.withColumn("base_failed", base_failed())
    usual = F.coalesce(F.col("divergence") <= max_distance + CHANCE / F.sqrt("n_words"), F.lit(True))
    return judged.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & usual).alias("kept"), "divergence")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(read(spark, folder, "documents").select("doc_id", "text", "lang"))
