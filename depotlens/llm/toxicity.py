"""Toxic passages by maximum-scoring segments over token log-odds.

Training compares how often word beginnings occur in toxic and in clean labelled documents. Their
log-odds carry a Dirichlet prior, so rare words stay near zero, and only clearly toxic ones enter the
lexicon. Scoring then walks each text once: lexicon words add their log-odds, all others subtract a
small drift, and every maximal segment with a positive total is a candidate passage. Its score is a
log-likelihood ratio, so chance passages thin out as exp(-score); extreme-value statistics turn each
score into the number of equally good passages expected in a clean text of that length. The evidence
of all significant passages of a document is mapped to a probability fitted on the training labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.text import materialize, read

TOKEN = re.compile(r"\w+")
# Lengths of the word beginnings that can enter the lexicon; whole words count too and end in "$".
STEMS = (4, 5, 6)
# Bound of the labelled sample and of the lexicon that training brings to the driver.
MAX_TRAINING_ROWS = 20_000
MAX_LEXICON = 5_000
# Distinct entries that a task counts before it passes them on.
FLUSH = 100_000
PRIOR = 0.5
# A lexicon entry is at least e^4 times as frequent in toxic documents, and clearly so.
MIN_ODDS = 4.0
MIN_Z = 3.3
THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of toxic word beginnings, the drift of all other words, and the calibration."""

    lexicon: dict[str, float]
    drift: float = 0.01
    chance: float = 1e-3
    intercept: float = -2.0
    slope: float = 1.0

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.intercept + self.slope * math.log1p(evidence)))))


def beginnings(word: str) -> list[str]:
    """The lexicon entries that a lower-case word can match."""
    return [word[:n] for n in STEMS if len(word) >= n] + [word + "$"]


def maximal_segments(hits: list[tuple[int, float]], drift: float) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, first word, last word) of a text, in linear time.

    ``hits`` are the positions and gains of the scoring words; every other word costs ``drift``.
    Each stack entry keeps the running total before and after its segment, and the place of the last
    entry that began lower. A new hit joins such an entry when everything between has been made up for.
    """
    stack: list[tuple[float, float, int, int, int]] = []
    total, last = 0.0, -1
    for at, gain in hits:
        total -= drift * (at - last - 1)
        before, total, first, last = total, total + gain, at, at
        below = len(stack) - 1
        while below >= 0:
            if stack[below][0] >= before:
                below = stack[below][4]
            elif stack[below][1] >= total:
                break
            else:
                before, _, first, _, lower = stack[below]
                del stack[below:]
                below = lower
        stack.append((before, total, first, last, below))
    return [(high - low, first, end) for low, high, first, end, _ in stack]


def _hits(text: str | None, lexicon: dict[str, float], heads: set[str]) -> tuple[int, list[tuple[int, float]]]:
    words = TOKEN.findall((text or "").lower())
    near = [(i, w) for i, w in enumerate(words) if w[:4] in heads]
    found = ((i, max((lexicon.get(x, 0.0) for x in beginnings(w)))) for i, w in near)
    return len(words), [(i, gain) for i, gain in found if gain > 0]


def passages(texts: pd.Series, model: ToxicityModel) -> pd.DataFrame:
    """Evidence, number and best passage (first and last word) of the significant passages of each text."""
    heads = {x.rstrip("$")[:4] for x in model.lexicon}
    rows = []
    for text in texts:
        size, hits = _hits(text, model.lexicon, heads)
        # expected number of passages at least as good in a clean text of this length
        found = [(s - math.log(model.chance * size), first, last) for s, first, last in maximal_segments(hits, model.drift)]
        found = [x for x in found if x[0] > 0]
        best = max(found, default=(0.0, None, None))
        rows.append((sum(x[0] for x in found), len(found), best[1], best[2]))
    return pd.DataFrame(rows, columns=["evidence", "n_passages", "first_word", "last_word"])


def _lexicon(rows: DataFrame) -> dict[str, float]:
    """Significant log-odds of ``rows`` (text, toxic), largest first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, texts in batch.groupby("toxic")["text"]:
                seen: Counter = Counter()
                for i, text in enumerate(texts, 1):
                    seen.update({x for w in set(TOKEN.findall((text or "").lower())) for x in beginnings(w)})
                    if len(seen) > FLUSH or i == len(texts):
                        yield pd.DataFrame({"entry": list(seen), "toxic": toxic == 1, "n": list(seen.values())})
                        seen.clear()

    per_class = rows.mapInPandas(count, "entry string, toxic boolean, n long")
    counts = per_class.groupBy("entry").agg(
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic"), 0).otherwise(F.col("n"))).alias("good"),
    )
    texts = rows.agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")).first()

    def odds(n: str) -> Column:
        return F.log((F.col(n) + PRIOR) / (texts[n] - F.col(n) + PRIOR))

    scored = counts.where("bad >= 2").select(
        "entry",
        (odds("bad") - odds("good")).alias("score"),
        F.sqrt(1 / (F.col("bad") + PRIOR) + 1 / (F.col("good") + PRIOR)).alias("error"),
    )
    top = scored.where((F.col("score") > MIN_ODDS) & (F.col("score") > MIN_Z * F.col("error"))).orderBy(F.desc(F.col("score") / F.col("error")), "entry")
    return {r["entry"]: r["score"] for r in top.limit(MAX_LEXICON).collect()}


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on up to ``max_rows`` labelled documents (``doc_id``, ``text``; ``doc_id``, ``toxic``).

    The sample is the rows with the smallest hashed ids, so it is the same on every run. Without
    toxic labels the model has an empty lexicon and gives every text the same low score.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # at most max_rows ids go to every task, so only the sample's texts are shuffled, and once
    rows = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").distinct())
    lexicon = _lexicon(rows)
    if not lexicon:
        return ToxicityModel({})
    heads = {x.rstrip("$")[:4] for x in lexicon}

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_hits(t, lexicon, heads) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"] == 1, "words": [n for n, _ in found], "hits": [len(h) for _, h in found]})

    sums = rows.mapInPandas(tally, "toxic boolean, words long, hits long").groupBy("toxic").sum("words", "hits").collect()
    share = {r[0]: (r[2] + PRIOR) / (r[1] + 1) for r in sums}
    drift = max(1e-4, math.log1p(-min(0.5, share.get(False, 0.0))) - math.log1p(-min(0.5, share.get(True, 0.01))))
    model = ToxicityModel(lexicon, drift, share.get(False, 1e-3))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"evidence": passages(batch["text"], model)["evidence"], "toxic": batch["toxic"].to_numpy(float)})

    fit = rows.mapInPandas(weigh, "evidence double, toxic double").toPandas()
    intercept, slope = _logistic(np.log1p(fit["evidence"].to_numpy()), fit["toxic"].to_numpy())
    return ToxicityModel(lexicon, drift, model.chance, intercept, slope)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, float]:
    """Intercept and slope of a ridge logistic regression, by Newton steps that never raise the loss."""
    design, weights, penalty = np.column_stack([np.ones(len(x)), x]), np.zeros(2), np.diag([1e-3, ridge])

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, design @ w).sum() - y @ (design @ w) + w @ penalty @ w / 2)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - penalty @ weights
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + penalty, slope)
        while np.abs(step).max() > 1e-6 and loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return float(weights[0]), float(max(weights[1], 0.0))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``toxicity``: score (0 to 1), number of passages, best passage's word positions.

    NULL, empty and wordless texts have no passage and the lowest score.
    """

    @F.pandas_udf("score double, n_passages int, first_word int, last_word int")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = passages(texts, model)
        found.insert(0, "score", [model.probability(x) for x in found.pop("evidence")])
        return found.astype({"n_passages": "int32", "first_word": "Int32", "last_word": "Int32"})

    return docs.withColumn("toxicity", judge(F.col(text_col)))


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept for testing: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, learned from three quarters of the labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"),
        "toxicity.n_passages",
        "toxicity.first_word",
        "toxicity.last_word",
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents whose toxicity reaches ``threshold``; columns stay as they are."""
    judged = score(docs.select(F.struct("*").alias("row"), "text"), model)
    return judged.where(F.col("toxicity.score") < threshold).select("row.*")
