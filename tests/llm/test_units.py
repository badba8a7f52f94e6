"""Fill-in-the-middle cuts, token counts and periodic runs against brute-force versions. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from depotlens.llm import infilling, repeats, tokens

ENDS = {"line": "\n", "sentence": "\n.!?", "word": "\n \t\r\x0b\x0c"}


def test_wavelet_matrix_counts_like_a_loop():
    random.seed(1)
    for size in (0, 1, 63, 64, 65, 500):
        symbols = np.array([random.randrange(4) for _ in range(size)], np.uint8)
        matrix, ends = infilling.WaveletMatrix(symbols, 2), np.arange(size + 1)
        for symbol in range(4):
            assert matrix.rank(symbol, ends).tolist() == [int((symbols[:i] == symbol).sum()) for i in range(size + 1)]


@pytest.mark.parametrize("unit", ENDS)
def test_cuts_fall_after_the_drawn_number_of_units(unit):
    random.seed(2)
    texts = ["", "\n", "a", *("".join(random.choices("ab\n .é😀", k=random.randint(1, 40))) for _ in range(300))]
    one, two = (np.array([random.getrandbits(32) for _ in texts]) for _ in range(2))
    found = np.column_stack(infilling.find_cuts(texts, one, two, unit)).tolist()
    for text, a, b, row in zip(texts, one.tolist(), two.tolist(), found, strict=True):
        ends = re.escape(ENDS[unit])
        places = [0, *(m.end() for m in re.finditer(f"[^{ends}]*[{ends}]|[^{ends}]+", text))]
        n = len(places) - 1
        assert row == [n, *(places[k] for k in sorted((a % (n + 1), b % (n + 1))))]


def test_rearranged_texts_can_be_restored(spark, monkeypatch):
    monkeypatch.setattr(infilling, "CHARS", 50)
    random.seed(3)
    texts = [None, "", "has <S> in it\nand more", *("".join(random.choices("ab\n<P> é😀", k=30)) for _ in range(200))]
    docs = spark.createDataFrame([*enumerate(texts), (None, "x\ny"), (5, "one\ntwo\nthree")], "doc_id long, text string")
    for rate in (100, 50):
        done = infilling.fill_in_middle(docs, rate=rate)
        rows = done.withColumn("back", infilling.restore(done["infill.text"], done["infill.form"])).collect()
        assert len(rows) == len(texts) + 2
        forms = {name: [r for r in rows if r["infill"]["form"] == name] for name in ("plain", "psm", "spm")}
        assert len(forms["plain"]) < 30 if rate == 100 else len(forms["plain"]) > 60
        assert min(map(len, forms.values())) >= 3
        for r in rows:
            text, new = r["text"] or "", r["infill"]
            assert r["back"] == text
            if new["form"] == "plain":
                assert new["text"] == text and new["prefix_chars"] is None and new["middle_chars"] is None
                continue
            digest = hashlib.sha256(f"7:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()
            units = re.findall(r"[^\n]*\n|[^\n]+", text)
            first, second = sorted(int(digest[i : i + 8], 16) % (len(units) + 1) for i in (0, 8))
            prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, None)))
            assert (new["units"], new["prefix_chars"], new["middle_chars"]) == (len(units), len(prefix), len(middle))
            psm = f"<P>{prefix}<S>{suffix}<M>{middle}"
            assert new["text"] == (psm if new["form"] == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)


def test_chunked_counts_equal_counts_of_the_whole_text(vocabulary):
    random.seed(4)
    tokenizer = tokens.load(vocabulary)
    pieces = ["it'll", " we've", "  ", " ", "\n", "\n\n ", "1234567", "...", "!?", "é", "ção", "😀", "漢字", "<|endoftext|>", "<|endof", "internationalisation", "'", "s", " "]
    for _ in range(300):
        text = "".join(random.choices(pieces, k=random.randint(1, 120)))
        whole = len(tokenizer.encode(text, add_special_tokens=False))
        for chunk, overlap in ((20, 5), (50, 30), (200, 20)):
            assert tokens.count_long(tokenizer, text, chunk, overlap) == whole, (text, chunk)
        assert tokens.ends_words_at_spaces(tokenizer)
        assert tokens.count_short(tokenizer, [text, "", text], {}, True) == [whole, 0, whole], text


def test_overlaps_widen_over_words_without_an_end(vocabulary):
    tokenizer = tokens.load(vocabulary)
    for text in ("a" * 3000, " " * 3000, "ab " * 10 + "x" * 2000 + " cd" * 300, "=-" * 1500):
        assert tokens.count_long(tokenizer, text, 100, 10) == len(tokenizer.encode(text, add_special_tokens=False))


def test_every_text_is_counted(spark, vocabulary):
    texts = [None, "", "one two", "long text, with it'll and more\n" * 6000, "x"]
    rows = tokens.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary).collect()
    tokenizer = tokens.load(vocabulary)
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}


def brute_runs(words, periods=4, shortest=6):
    found = {}
    for q in range(1, len(words) // periods + 1):
        at = 0
        while at < len(words) - q:
            end = at
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end - at + q >= max(shortest, periods * q) and end > at:
                found.setdefault((at, end - at + q), q)
            at = end + 1
    # a stretch with a shorter period keeps that one only
    return sorted((a, n, q) for (a, n), q in found.items())


def test_runs_equal_brute_force():
    for seed in range(1500):
        random.seed(seed)
        letters, words = "abcdefgh"[: random.randint(1, 8)], []
        while len(words) < random.randint(0, 120):
            words += random.choices(letters, k=random.randint(1, 7)) * random.choice([1, 1, 2, 4, 5, 9])
        assert repeats.periodic_runs(words) == brute_runs(words), (seed, words)


def test_runs_of_whole_texts(spark):
    rows = [(1, "x y a b\ta b  a b a b c c c c c c z"), (2, None), (3, ""), (4, "no run here"), (5, "w " * 40_000)]
    found = {r["doc_id"]: r for r in repeats.summarize_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    one = found[1]
    assert (one["n_runs"], one["start"], one["length"], one["period"], one["exponent_milli"]) == (2, 2, 8, 2, 4000)
    assert one["runs_sha256"] == hashlib.sha256(b"2,8,2\n10,6,1\n").hexdigest()
    assert one["collapsed_sha256"] == hashlib.sha256(b"x y a b c z").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert all((found[i]["n_runs"], found[i]["start"], found[i]["runs_sha256"], found[i]["collapsed_sha256"]) == (0, None, empty, empty) for i in (2, 3))
    assert found[4]["collapsed_sha256"] == hashlib.sha256(b"no run here").hexdigest()
    assert (found[5]["length"], found[5]["period"], found[5]["collapsed_sha256"]) == (40_000, 1, hashlib.sha256(b"w").hexdigest())
