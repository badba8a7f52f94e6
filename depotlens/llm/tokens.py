"""Token counts of whole texts, however long.

Most texts are taken whole; with a byte-level vocabulary each of their distinct words is encoded once. A huge one is encoded in chunks that overlap, so that memory stays
bounded. Where two neighbouring chunks meet, their tokens are joined at a place that both of them leave
between two words of the tokenizer. Splitting into words goes from left to right and looks only a few
characters ahead: what the first chunk made of the text before such a place is final if enough text follows,
and what the second makes of the text after it cannot depend on where that chunk began. If the overlap has
no such place, it is widened, at last to the whole of the first chunk.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.text import read

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512
# Characters of a chunk, and of its overlap with the next one before any widening.
CHUNK = 1 << 16
OVERLAP = 256
# Characters after a word that can decide where it ends: the longest contraction has three.
LOOKAHEAD = 4
# Byte-level splitting always ends a word between a printable ASCII character and a space.
WORD_END = re.compile(r"(?<=[!-~])(?= )")
# Characters of the words whose counts a task remembers.
REMEMBERED = 1 << 24


@lru_cache(2)
def load(path: str):
    """The tokenizer of a vocabulary file, once per process, without truncation, padding or threads of its own."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


def _words(tokenizer, text: str, start: int, end: int) -> tuple[dict[int, int], int]:
    """Tokens before each place between two words of ``text[start:end]``, and all its tokens."""
    found = tokenizer.encode(text[start:end], add_special_tokens=False)
    words, spans = found.word_ids, found.offsets
    places = {start: 0}
    for i in range(1, len(spans)):
        if words[i] != words[i - 1] and spans[i][0] == spans[i - 1][1]:
            places[start + spans[i][0]] = i
    return places, len(spans)


def count_long(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, encoded in overlapping chunks of about ``chunk`` characters."""
    # special tokens are matched as a whole, so one must fit behind the place too
    ahead = LOOKAHEAD + max((len(x.content) for x in tokenizer.get_added_tokens_decoder().values()), default=0)
    total, begin, end = 0, 0, min(chunk, len(text))
    places, size = _words(tokenizer, text, begin, end)
    while end < len(text):
        shared, join = overlap, None
        while join is None:
            start = max(begin, end - shared)
            stop = min(len(text), end + max(chunk, end - start))
            following, following_size = _words(tokenizer, text, start, stop)
            # a chunk may start inside a word, except at a place where chunks were joined before
            known = (x for x in following if x in places and start < x <= end - ahead)
            join = max(known, default=begin if start == begin else None)
            shared *= 4
        total += places[join] - places[begin]
        begin, end, places, size = join, stop, following, following_size
    return total + size - places[begin]


def ends_words_at_spaces(tokenizer) -> bool:
    """Whether :data:`WORD_END` holds for a tokenizer, so that the words between can be encoded one by one."""
    from tokenizers.pre_tokenizers import ByteLevel

    split, special = tokenizer.pre_tokenizer, tokenizer.get_added_tokens_decoder().values()
    plain = isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space and tokenizer.normalizer is None
    return plain and not any(" " in x.content or x.lstrip or x.rstrip for x in special)


def count_short(tokenizer, texts: list[str], known: dict[str, int], by_word: bool) -> list[int]:
    """Number of tokens of each text; ``known`` keeps the counts of the words met so far."""
    words = [WORD_END.split(t) if by_word else [t] for t in texts]
    new = list(set().union(*words).difference(known))
    known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
    return [sum(map(known.__getitem__, w)) for w in words]


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text, without begin or end tokens, in column ``name`` (long).

    ``vocabulary`` is the path of a tokenizer file that every executor can read. Strings of special
    tokens inside a text count as those tokens. NULL and empty texts have 0.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer, known, chars = load(vocabulary), {}, 0
        by_word = ends_words_at_spaces(tokenizer)
        for texts in batches:
            sizes, values = [], texts.fillna("").tolist()
            for at in range(0, len(values), 256):
                part = values[at : at + 256]
                short = iter(count_short(tokenizer, [t for t in part if len(t) <= CHUNK], known, by_word))
                sizes.extend(next(short) if len(t) <= CHUNK else count_long(tokenizer, t) for t in part)
                chars += sum(map(len, part))
                if chars > REMEMBERED:
                    known, chars = {}, 0
            yield pd.Series(sizes, dtype="int64")

    return docs.withColumn(name, count(F.col(text_col)))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a training window of 512.

    ``vocabulary`` defaults to the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = count_tokens(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return counted.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
