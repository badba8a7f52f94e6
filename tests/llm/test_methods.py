"""The corpus operators against brute-force versions, round trips and held-out labels. All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from depotlens.llm import html_text, licences, mixing, packing, pii, quality, sampling, simhash, text, toxicity, warc

WORD = re.compile(text.WORD)


def test_fingerprints_within_four_bits_share_a_key():
    random.seed(3)
    one = [random.getrandbits(64) for _ in range(500)]
    other = [x ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 4))) for x in one]
    keys = []
    for prints in (one, other):
        found: list[set[int]] = [set() for _ in prints]
        for row, key in zip(*simhash.fuzzy_keys(np.array(prints, np.uint64)), strict=True):
            found[row].add(int(key))
        keys.append(found)
    assert all(a & b for a, b in zip(*keys, strict=True))


@pytest.mark.parametrize("block", [4, 20_000])
def test_groups_equal_brute_force_in_a_dense_cluster(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    random.seed(5)
    prints = list({0, *(sum(1 << b for b in random.sample(range(64), random.randint(0, 7))) for _ in range(300))})
    frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint long")
    found = {r["fingerprint"] % (1 << 64): r["group"] for r in simhash.group_near_duplicates(frame).collect()}
    group = {p: p for p in prints}
    changed = True
    while changed:
        low = {p: min(group[q] for q in prints if (p ^ q).bit_count() <= 4) for p in prints}
        changed, group = low != group, low
    pairs = {(found[p], group[p]) for p in prints}
    assert len(pairs) == len(set(found.values())) == len(set(group.values()))


def test_toxic_segments_equal_brute_force():
    def brute(scores, at=0):
        sums = {(i, j): sum(scores[i : j + 1]) for i in range(len(scores)) for j in range(i, len(scores))}
        if not sums or max(sums.values()) <= 0:
            return []
        i, j = max(sums, key=lambda k: (round(sums[k], 9), -k[0], -k[1]))
        return [*brute(scores[:i], at), (round(sums[i, j], 6), at + i, at + j), *brute(scores[j + 1 :], at + j + 1)]

    for seed in range(300):
        random.seed(seed)
        scores = [random.choice([-0.3, -0.3, random.random() + 0.01]) for _ in range(12)]
        found = toxicity.maximal_segments([(i, s) for i, s in enumerate(scores) if s > 0], 0.3)
        assert [(round(s, 6), i, j) for s, i, j in found] == brute(scores)


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = toxicity.toxic_documents(spark, folder).where("held_out").join(text.read(spark, folder, "labels"), "doc_id").collect()
    right = sum(r["predicted"] and r["toxic"] for r in rows)
    assert right / sum(r["predicted"] for r in rows) > 0.8
    assert right / sum(r["toxic"] for r in rows) > 0.75


def test_consistent_samples_estimate_generalised_jaccard(spark):
    random.seed(2)
    rows = [(i, " ".join(random.choices("abcdefghij", k=60))) for i in range(40)] + [(40, "a b"), (41, "a b")]
    found = {r["doc_id"]: r for r in sampling.fingerprint_neighbours(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[40]["fingerprint"] == found[41]["fingerprint"] and found[41]["near_next"] == 1
    texts, misses = dict(rows), []
    for i, value in texts.items():
        cut, after = len(value) // 3, texts[i - 1 if i else 41]
        edited = value[: len(value) - cut] + after[:cut]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = Counter(WORD.findall(value)), Counter(WORD.findall(edited))
        misses.append(found[i]["near_edited"] - sum((a & b).values()) / sum((a | b).values()))
    assert abs(sum(misses) / len(misses)) < 0.03
    assert len(found[0]["fingerprint"]) == 6 * 64 and max(map(abs, misses)) < 0.2


def test_main_text_leaves_page_furniture_out():
    page = """<body><div class="site-menu"><a>Home</a></div><div id="main"><h1>Title</h1><div><p>First &amp; long enough
      paragraph of text.<p>Second <b>para</b>graph, also long enough.</div><div class="comments"><p>A reader's long comment.</div></div>
      <div><a>About</a> <a>Terms</a></div><script>var x = "</p>";</script>"""
    assert html_text.main_text(page) == "Title\nFirst & long enough paragraph of text.\nSecond paragraph, also long enough."


@pytest.mark.parametrize("page", ["<main>%s</main>", "<article>%s</article>", "<div>%s</div>", "%s", "Loose words. <div>%s</div>"])
def test_link_blocks_beside_the_article_are_left_out(page):
    paragraph = "A paragraph of the article that is long enough to count as text, without any link in it."
    story = f"<h1>Title</h1><p>{paragraph}</p><p>Short.</p><p>{paragraph}</p>"
    links = "<ul><li><a href=a>Another story</a><li><a href=b>One more story</a></ul>"
    teasers = "<div><div><h3><a href=a>Another story</a></h3><p>What it says.</p></div><div><h3><a href=b>One more</a></h3><p>Read it.</p></div></div>"
    for body in (story + links, links + story, story + teasers, f"<div>{story}</div>{links}{teasers}"):
        found = html_text.main_text(f"<body>{page % body}</body>").removeprefix("Loose words.\n")
        assert found == f"Title\n{paragraph}\nShort.\n{paragraph}"


@pytest.mark.parametrize(
    "wrapper",
    ['<div class="container right-sidebar">%s</div>', '<div class="elementor-widget elementor-widget-text-editor">%s</div>',
     '<div class="entry-content no-comments">%s</div>', '<form id="aspnetForm">%s</form>'],
)
def test_wrappers_around_the_article_are_kept_whatever_their_name(wrapper):
    paragraph = "A paragraph of the article that is long enough to count as text, without any link in it."
    body = wrapper % f"<h1>Title</h1><p>{paragraph}</p><p>{paragraph}</p>"
    rest = f"<div class='sidebar'><p>Subscribe to our letter.</p></div><div class='comments'>{f'<p>{paragraph}</p>' * 9}</div><form><p>Your name</p></form>"
    assert html_text.main_text(f"<body>{body}{rest}</body>") == f"Title\n{paragraph}\n{paragraph}"


def test_sources_come_near_their_targets_by_exchange(spark):
    random.seed(6)
    rows = [(i, f"s{i % 9}", random.choice([random.randint(1, 30), random.randint(200, 2000)])) for i in range(200)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert len(mixed) == len(rows) and max(r["copies"] for r in mixed) <= 3
    for source in {r["source"] for r in mixed}:
        own = [r for r in mixed if r["source"] == source]
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0]["target"], rel=0.02), source


def test_sound_prose_in_a_language_without_a_reference_is_kept(spark):
    # made-up word salads; only the first language has common words to be known by
    random.seed(8)
    prose = [" ".join(random.choices("the of and to in a house river walks slowly over old stones".split(), k=90)) for _ in range(30)]
    other = " ".join(random.choices("дом река идёт медленно старый камень вода свет утро город".split(), k=90))
    rows = [*((i, x, "en") for i, x in enumerate(prose)), (90, other, "ru"), (91, other, "en")]
    found = {r["doc_id"]: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert found[90]["kept"] and found[90]["divergence"] is None
    assert not found[91]["kept"] and all(found[i]["divergence"] < 0.2 for i in range(30))


def test_targets_equal_repeated_sharing(spark):
    sizes = [("a", 10), ("b", 1000), ("c", 500), ("d", 40), (None, 7)]
    found = {r["source"]: r["target"] for r in mixing.source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()}
    weight, target = dict(zip("abcd", (5, 2, 1, 5), strict=True)) | {None: 2}, dict.fromkeys(dict(sizes), 0.0)
    free, left = set(target), 1557.0
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] >= 3 * dict(sizes)[s]}
        target |= {s: 3.0 * dict(sizes)[s] if s in full else share * weight[s] for s in (full or free)}
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    assert found == pytest.approx(target)


def test_quality_counts_equal_brute_force():
    for seed in range(200):
        random.seed(seed)
        value = "".join(random.choice(["a ", "b ", "é# ", "\n", "c\t"]) for _ in range(40))
        words = WORD.findall(value)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in value.split("\n") if x.strip()]
        expected = [len(words), sum(map(len, words)), value.count("#"), len(lines) - len(set(lines)), len(again)]
        assert quality.measure(value)[0] == expected


def test_best_fit_respects_room_and_conflicts():
    random.seed(1)
    sizes, lanes, clusters = ([random.randint(1, top) for _ in range(400)] for top in (90, 12, 150))
    placed = packing.best_fit(sizes, lanes, clusters, 100)
    for bin_ in set(placed):
        members = [i for i, b in enumerate(placed) if b == bin_]
        assert sum(sizes[i] for i in members) <= 100
        assert len({lanes[i] for i in members}) == len({clusters[i] for i in members}) == len(members)
    assert len(set(placed)) < 1.15 * math.ceil(sum(sizes) / 100)


def test_pieces_carry_the_masked_text(spark):
    long = "write to a@b.org or\tpay with 4111 1111 1111 1111\n" + " ".join(f"w{i}" for i in range(5000))
    rows = [(1, long, "a"), (1, long, "a"), (1, "other text", "a"), (None, " no id ", "b"), (2, None, "b")]
    docs = pii.mask(spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "length(text) n_chars"))
    pieces = packing.pack_texts(docs).collect()
    assert all(len(WORD.findall(p["text"])) == p["n_words"] for p in pieces)
    first = [p["text"] for p in sorted(pieces, key=lambda p: p["piece"]) if p["doc_id"] == 1 and p["text"] != "other text"]
    assert len(first) == 6 and first[0].startswith("write to [email] or\tpay with [card]\nw0 w1 ")
    assert " ".join(first[::2]).split() == " ".join(first[1::2]).split() == ["write", "to", "[email]", "or", "pay", "with", "[card]", *long.split()[10:]]
    assert sorted(p["text"] for p in pieces if p["doc_id"] != 1) == ["", "no id"]


def test_repeated_long_documents_get_sequences_of_their_own(spark):
    rows = [(1, "a " * 70, "a")] * 3 + [(1, "b " * 70, "a"), (None, "c " * 70, "a"), (None, "d " * 70, "a")]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), 32).collect()
    words = Counter()
    for p in pieces:
        words[p["sequence"]] += p["n_words"]
    assert max(words.values()) == 32 and sum(words.values()) == 6 * 70
    assert len({(p["sequence"], p["position"]) for p in pieces}) == len(pieces) == 18


def test_near_copies_do_not_share_a_sequence(spark):
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*words[: 50 * i], "other", *words[50 * i + 1 :]]), f"s{i}") for i in range(5)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len({p["sequence"] for p in pieces}) == len(pieces) == 5


def test_segmented_records_come_back_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_CHARS", 7)
    monkeypatch.setattr(warc, "SEGMENT_CHARS", 50)
    monkeypatch.setattr(warc, "BATCH_BYTES", 200)
    pages = {i: f"<p>{'é\r\n\r\nWARC/1.1 ' * i}" for i in range(20)}
    frame = spark.createDataFrame(list(pages.items()), "page_id long, html string").selectExpr("page_id", "'u' url", "html")
    for r in warc.archive_pages(frame, str(tmp_path / "warc")).collect():
        payload = pages[r["page_id"]].encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    records = warc.read_archives(spark, str(tmp_path / "warc"))
    broken = warc.reassemble(records.where("segment <> 2")).where("payload is null").count()
    assert broken == records.where("segment = 2").count() > 0


def test_personal_data_in_usual_and_loose_forms(spark):
    rows = ["é a@b.c_d@e.f 1.2.3.4.5 300.1.1.1", "+1 (234) 555-1234", "4111 1111 1111 1111 or 4111 1111 1111 1112", "mail bob (at) gmail dot com", "x"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").selectExpr("*", "length(text) n_chars")
    masked = {r["doc_id"]: r["text"] for r in pii.mask(docs).collect()}
    assert masked == {
        0: "é [email][email] [ip].5 300.1.1.1", 1: "[phone]", 2: "[card] or 4111 1111 1111 1112", 3: "mail [email]", 4: "x",
    }


@pytest.fixture(scope="module")
def licence_model(spark, data_root):
    return licences.train(licences.sample_paragraphs(text.read(spark, f"{data_root}/sf0.001", "documents")))


# Texts made up for the test, with the families that they grant.
LICENCE_TEXTS = {
    "Released under the MIT License.": {"mit"},
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
    "He lost his driving license.": set(),
    "": set(),
    "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": {"gpl"},
    "Eclipse Public License - v 2.0": {"eclipse"},
    "ISC License": {"isc"},
    "Boost Software License - Version 1.0 - August 17th, 2003": {"boost"},
    "CC0 1.0 Universal": {"cc0"},
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR\nIMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY.": {"mit"},
    "This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License.": {"cc-by-nc"},
    "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU Lesser General\n# Public License.": {"lgpl"},
    "// SPDX-License-Identifier: GPL-2.0-only\n#include <x.h>": {"gpl"},
    "All rights reserved. Use of this source code is governed by a BSD-style license.": {"bsd", "proprietary"},
    "This is not released under the MIT License.": set(),
    "This is not\nreleased under the MIT License.": set(),
    "The code is no longer licensed under the GNU GPL.": set(),
}


def test_licence_notices_are_told_from_denials_and_talk_of_licences(spark, licence_model):
    docs = spark.createDataFrame(list(enumerate(LICENCE_TEXTS)), "doc_id long, text string")
    found: dict[int, set[str]] = {i: set() for i in range(len(LICENCE_TEXTS))}
    for row in licences.scan(docs, licence_model).collect():
        found[row["doc_id"]].add(row["family"])
    assert dict(zip(LICENCE_TEXTS, found.values(), strict=True)) == LICENCE_TEXTS


def test_every_licence_sentence_holds_a_cue():
    assert all(re.search(licences.CUE, x) for family, x in licences.training_sentences() if family != licences.UNKNOWN)


def test_threshold_keeps_the_share_of_confirmed_notices(spark):
    rows = [("mit", 0.95)] * 9 + [("unknown", 0.93)] + [("unknown", 0.7)] * 5 + [("mit", 0.6)] * 5
    assert licences.threshold(spark.createDataFrame(rows, "family string, probability double")) == 0.92
    assert licences.threshold(spark.createDataFrame([], "family string, probability double")) == licences.MIN_PROBABILITY
