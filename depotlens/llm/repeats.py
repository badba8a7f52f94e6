"""Periodic runs of words: a phrase repeated over and over, as broken generators and templates leave it.

Every word of a run that holds its period four times occurs at least four times there. So a word that is rarer
than that within a stretch of text cannot belong to a run in it, and splits it; the parts are split again by
their own counts until nothing changes. Ordinary prose is gone after a pass or two. The parts that are left are
scanned lag by lag, shortest first, for words that equal the word one lag later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run holds its period at least this often and has at least this many words.
PERIODS = 4
SHORTEST = 6


def frequent_parts(words: np.ndarray, periods: int = PERIODS, shortest: int = SHORTEST) -> Iterator[tuple[int, int]]:
    """Start and end of the parts of ``words`` (numbers) in which every word occurs at least ``periods`` times."""
    waiting = [(0, len(words))]
    while waiting:
        start, end = waiting.pop()
        if end - start < max(shortest, periods):
            continue
        _, kinds, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[kinds] < periods)
        if not len(rare):
            yield start, end
            continue
        edges = np.concatenate(([-1], rare, [end - start]))
        long = np.flatnonzero(np.diff(edges) > shortest)
        waiting.extend((start + int(edges[i]) + 1, start + int(edges[i + 1])) for i in long)


def _reach(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading items are equal in both, looking at ever larger pieces."""
    at, step = 0, 32
    while at < len(one):
        differ = one[at : at + step] != other[at : at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 4 * step
    return len(one)


def scan_lags(words: np.ndarray, periods: int = PERIODS, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Runs (start, length, smallest period) of ``words``, by rising period.

    For a lag q only every q-th word is looked at first: a run keeps ``periods - 1`` of them in a row that
    equal the next one. ``covered`` holds how far the runs found so far reach from each word on. A place
    whose surroundings lie in such a run has that run's shorter period and is passed over.
    """
    runs, covered = [], np.zeros(len(words), np.int64)
    for q in range(1, len(words) // periods + 1):
        marks = words[::q]
        same = marks[1:] == marks[:-1]
        inside = len(same) - periods + 2
        row = same[:inside]
        for i in range(1, periods - 1):
            row = row & same[i : inside + i]
        places = np.flatnonzero(row) * q
        done = -1
        for at in places[covered[places] <= places + (periods - 1) * q].tolist() if len(places) else ():
            if at < done:
                continue
            start = at - _reach(words[:at][::-1], words[q : at + q][::-1])
            done = at + _reach(words[at:-q], words[at + q :])
            end = done + q
            if end - start >= max(shortest, periods * q) and covered[start] < end:
                runs.append((start, end - start, q))
                covered[start:end] = np.maximum(covered[start:end], end)
    return runs


def periodic_runs(words: list, periods: int = PERIODS, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """All maximal runs (start, length, smallest period) of ``words``, by start and period."""
    numbers: dict = {}
    known = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    parts = frequent_parts(known, periods, shortest)
    return sorted((a + start, n, q) for a, b in parts for start, n, q in scan_lags(known[a:b], periods, shortest))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without all that repeats: of each run only the first period stays."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def find_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs``, the periodic runs of each text, and ``collapsed``, the text without the repeats.

    ``runs`` is an array of (start, length, period), counted in words and sorted by start and period;
    ``collapsed`` has one space between words. NULL, empty and blank texts have no runs and an empty
    ``collapsed``. Input columns of these two names are replaced.
    """

    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            # bytes are split at the space and the controls tab to carriage return only
            words = (text or "").encode("utf-8", "surrogatepass").split()
            runs = periodic_runs(words)
            rows.append((*([r[i] for r in runs] for i in range(3)), b" ".join(collapse(words, runs) if runs else words).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    found = docs.withColumn("runs", search(F.col(text_col)))
    zipped = F.arrays_zip(F.col("runs.start").alias("start"), F.col("runs.length").alias("length"), F.col("runs.period").alias("period"))
    return found.withColumn("collapsed", F.col("runs.collapsed")).withColumn("runs", zipped)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of runs, the longest one and digests of all runs and of the collapsed text.

    ``docs`` has ``doc_id`` and ``text``. Of equally long runs the first counts, then the one with the
    shorter period; without runs its columns are NULL. ``exponent_milli`` is 1000 times how often the
    period fits into the run, rounded down.
    """
    found = find_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    listed = F.concat_ws("", F.transform(lines, lambda x: F.concat(x, F.lit("\n"))))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("best"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return rows.select(
        "doc_id",
        "n_runs",
        F.col("best.start").alias("start"),
        (-F.col("best.size")).alias("length"),
        F.col("best.period").alias("period"),
        F.floor(F.lit(1000) * -F.col("best.size") / F.col("best.period")).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
