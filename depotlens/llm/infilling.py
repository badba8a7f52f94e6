"""Fill-in-the-middle training texts: cut a document twice and move its middle to the end.

Cuts fall between units such as lines. A wavelet matrix over the classes of a text's characters tells how
many characters of a class lie before any place; the classes that end a unit add up to the number of unit
ends there. Both cuts are found by bisection on these counts. A batch of documents shares one matrix, and
all its cuts are searched at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.text import read

OTHER, SPACE, STOP, NEWLINE = range(4)
CLASS_BITS = 2
CLASSES = np.full(128, OTHER, np.uint8)
CLASSES[[9, 11, 12, 13, 32]] = SPACE
CLASSES[[ord(c) for c in ".!?"]] = STOP
CLASSES[10] = NEWLINE
# The classes whose characters end a unit.
UNIT_ENDS = {"line": (NEWLINE,), "sentence": (NEWLINE, STOP), "word": (NEWLINE, SPACE)}
# Characters that share a matrix; a longer text has one of its own.
CHARS = 1 << 22

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class WaveletMatrix:
    """Counts of each symbol before any place of a sequence, from one bit plane per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.planes = []
        for bit in reversed(range(bits)):
            ones = symbols >> bit & 1
            packed = np.packbits(ones, bitorder="little")
            words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.planes.append((bit, words, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each of ``ends``."""
        low, high = np.zeros(1, np.int64), ends
        for bit, words, before, zeros in self.planes:
            low, high = (_move(at, words, before, zeros if symbol >> bit & 1 else None) for at in (low, high))
        return high - low


def _move(at: np.ndarray, words: np.ndarray, before: np.ndarray, zeros: int | None) -> np.ndarray:
    """Where a place goes when a plane's zeros move to the front (``zeros`` is None) or its ones behind them."""
    inside = words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
    ones = before[at >> 6] + np.bitwise_count(inside)
    return at - ones if zeros is None else zeros + ones


def find_cuts(texts: list[str], one: np.ndarray, two: np.ndarray, unit: str = "line") -> tuple[np.ndarray, ...]:
    """Number of units of each text, and the places (characters) of its two cuts.

    A text of n units is cut after ``one % (n + 1)`` and ``two % (n + 1)`` units, smaller first.
    """
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = CLASSES[np.minimum(points, 127)]
    matrix = WaveletMatrix(symbols, CLASS_BITS)
    stops = np.cumsum([len(t) for t in texts], dtype=np.int64)
    starts = np.concatenate(([0], stops[:-1]))

    def ends(at: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(symbol, at) for symbol in UNIT_ENDS[unit])

    first, whole = ends(starts), ends(stops) - ends(starts)
    # what follows the last unit end is a unit too
    open_end = (stops > starts) & ~np.isin(symbols[np.maximum(stops, 1) - 1] if len(symbols) else stops, UNIT_ENDS[unit])
    units = whole + open_end
    cuts = []
    for after in np.sort([one % (units + 1), two % (units + 1)], axis=0):
        low, high = starts, stops
        while (low < high).any():
            middle = (low + high) // 2
            enough = ends(middle) - first >= after
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        cuts.append(low - starts)
    return units, *cuts


def _groups(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive texts of up to :data:`CHARS` characters together, or one longer text."""
    at, total = 0, 0
    for i, size in enumerate(sizes):
        if i > at and total + size > CHARS:
            yield slice(at, i)
            at, total = i, 0
        total += size
    yield slice(at, len(sizes))


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "line", rate: int = 100, suffix_first: int = 50, seed: int = 7
) -> DataFrame:
    """``docs`` with a struct column ``infill``: the rearranged text, its form and where it was cut.

    ``rate`` percent of the documents are rearranged, ``suffix_first`` percent of these as spm (suffix,
    prefix, middle), the others as psm; the rest, empty texts and texts that contain a marker stay plain.
    All choices come from a hash of ``seed`` and the document's id, so reruns agree; rows that repeat an
    id repeat its choices. NULL ids are hashed as empty, NULL texts count as empty. Fields: ``text``,
    ``form``, ``units`` (of the whole text), ``prefix_chars`` and ``middle_chars`` (NULL if plain).
    An input column named ``infill`` is replaced.
    """

    @F.pandas_udf("units long, first long, second long")
    def cut(texts: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
        one, two, parts = one.to_numpy(np.int64), two.to_numpy(np.int64), []
        for group in _groups(texts.str.len().to_numpy()):
            parts.append(np.column_stack(find_cuts(texts[group].tolist(), one[group], two[group], unit)))
        return pd.DataFrame(np.concatenate(parts), columns=["units", "first", "second"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (draws[2] % 100 >= rate)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    found = docs.withColumn("infill", F.struct(cut(text, draws[0], draws[1]).alias("cuts"), form.alias("form")))

    first, second = (F.col(f"infill.cuts.{x}").cast("int") for x in ("first", "second"))
    prefix, middle = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.char_length(text))
    moved = {
        "psm": F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle),
        "spm": F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle),
    }
    is_form = {name: F.col("infill.form") == name for name in ("plain", "psm", "spm")}
    return found.withColumn(
        "infill",
        F.struct(
            F.when(is_form["plain"], text).when(is_form["psm"], moved["psm"]).otherwise(moved["spm"]).alias("text"),
            F.col("infill.form").alias("form"),
            F.col("infill.cuts.units").alias("units"),
            F.when(~is_form["plain"], F.col("infill.cuts.first")).alias("prefix_chars"),
            F.when(~is_form["plain"], F.col("infill.cuts.second") - F.col("infill.cuts.first")).alias("middle_chars"),
        ),
    )


def restore(text: Column, form: Column) -> Column:
    """The original text of a rearranged one; plain texts come back as they are."""

    def between(start: str, end: str) -> Column:
        return F.split_part(F.split_part(text, F.lit(start), F.lit(2)), F.lit(end), F.lit(1))

    middle = F.split_part(text, F.lit(MIDDLE), F.lit(2))
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut at line ends for fill-in-the-middle training, with digests of the new and the restored text."""
    done = fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"))
    return done.select(
        "doc_id",
        F.col("infill.units").alias("n"),
        "infill.form",
        "infill.prefix_chars",
        "infill.middle_chars",
        F.sha2("infill.text", 256).alias("output_sha256"),
        F.sha2(restore(F.col("infill.text"), F.col("infill.form")), 256).alias("restored_sha256"),
    )
