"""Joins of texts by what they contain or nearly equal, as equi-joins.

Mention join: which terms occur inside which texts.

A nested-loop ``contains`` join costs texts x terms. Instead every text is
cut into its substrings of the lengths that terms have, and those are
equi-joined to the terms. A row of the join carries one such substring and
the text's other columns, never the text, so shuffled bytes grow in
proportion to the texts, and no side has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mention_join(texts: DataFrame, text_col: str, terms: DataFrame, term_col: str) -> DataFrame:
    """Rows of ``texts`` x ``terms`` where the term is a substring of the text.

    Both columns must already be normalised; empty terms never match and
    NULL texts give nothing. Returns the text columns (without ``text_col``)
    and the term columns, one row per distinct (text row, term). Terms should
    have few different lengths, as plates and codes do: each adds a pass.
    """
    terms = terms.where(F.length(term_col) > 0)
    lengths = sorted(r[0] for r in terms.select(F.length(term_col)).distinct().collect())
    keys = [c for c in texts.columns if c != text_col]
    places = F.sequence(F.lit(1), F.greatest(F.length(text_col), F.lit(1)))
    pieces = [F.transform(places, _piece(text_col, n)) for n in lengths] or [F.array().cast("array<string>")]
    whole = F.array_distinct(F.filter(F.concat(*pieces), lambda x: x.isNotNull()))
    cut = texts.select(*keys, F.explode(whole).alias(term_col)).distinct()
    return cut.join(terms, term_col).select(*keys, *terms.columns).distinct()


def _piece(text_col: str, length: int):
    """The substring of ``length`` characters at a place, NULL where the text ends before."""
    return lambda at: F.when(at + length - 1 <= F.length(text_col), F.substring(F.col(text_col), at, F.lit(length)))


def near_texts(left: DataFrame, right: DataFrame, column: str, match: str, max_distance: int) -> DataFrame:
    """Pairs of distinct texts (``column`` of ``left``, ``match`` of ``right``) at most ``max_distance`` edits apart, with ``distance``.

    An edit inserts, deletes or replaces one character. Texts that near share a text that is left when up to
    ``max_distance`` characters are taken out of each; they meet on its hash, and their distance is then measured.
    The number of hashes per text grows with its length to the power of ``max_distance``: meant for names, not notes.
    """

    def hashed(texts: DataFrame, name: str) -> DataFrame:
        kept = F.array(name)
        for _ in range(max_distance):
            shorter = F.flatten(F.transform(kept, _without_one))
            kept = F.array_distinct(F.concat(kept, shorter))
        return texts.select(name).distinct().select(name, F.explode(F.array_distinct(F.transform(kept, lambda t: F.xxhash64(t)))).alias("_left_over"))

    distance = F.levenshtein(column, match)
    pairs = hashed(left, column).join(hashed(right, match), "_left_over").select(column, match).distinct()
    return pairs.withColumn("distance", distance.cast("bigint")).where(F.col("distance") <= max_distance)


def _without_one(text: Column) -> Column:
    """All texts that are left when one character is taken out."""
    places = F.filter(F.sequence(F.lit(0), F.length(text)), lambda i: i > 0)
    return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
