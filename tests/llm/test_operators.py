"""Every corpus operation against a plain version, on small tables with odd rows.

The texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from equiscan.llm.bm25_search import search
from equiscan.llm.components import connected_components
from equiscan.llm.decontamination import find_contamination, remove_contaminated
from equiscan.llm.html_extraction import (
    ACROSS, NEXT, SAME_PARENT, blocks_of, content_side, extract_main_text, leaning, main_text)
from equiscan.llm.language_id import fit_language_model, has_letter, identify_language
from equiscan.llm.license_scan import license_templates, scan_licenses
from equiscan.llm.quality import fit_quality_model, score_quality
from equiscan.llm.sentencepiece_codec import Pieces, decode, default_model, encode
from equiscan.llm.simhash_dedup import (
    fingerprint, fingerprint_links, keep_one_per_component, plan_probes, simhash_components)
from equiscan.llm.substring_dedup import substring_dedup
from equiscan.llm.token_counts import START, LongestMatch, count_tokens

draw = random.Random(3)
WORDS = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(draw.choices(WORDS, k=n))


PASSAGE, LONG = prose(40), prose(6000)
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, PASSAGE), (6, f"{prose(30)}\n{PASSAGE} {prose(9)}"),
       (7, PASSAGE), (7, PASSAGE), (8, "a " * 60), (9, LONG), (10, LONG + " end"), (None, "no id " + PASSAGE),
       (11, " é x 😀"), (12, "ONE"), (13, PASSAGE.encode().upper().decode())]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows, with columns named like those that the operations add."""
    return spark.createDataFrame(ODD, "doc_id long, text string").repartition(3).withColumns(
        {c: F.lit("mine") for c in ("row", "doc", "check", "start", "score", "ids", "n_words", "_doc")})


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


def test_substring_dedup(odd, empty):
    seen, want = {}, []
    for doc, text in sorted(ODD, key=lambda x: (x[0] is not None, x[0] or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        cut = set()
        for i in range(len(words) - 19):
            first = seen.setdefault(tuple(words[i:i + 20]), (doc, i))
            if first != (doc, i):
                cut |= set(range(i, i + 20))
        want.append((str(doc), len(words), len(cut), [w for i, w in enumerate(words) if i not in cut]))
    out = substring_dedup(odd, cell_bits=16)
    got = [(str(r.doc_id), r.n_words, r.n_removed, (r.text or "").encode().split()) for r in out.collect()]
    want = [(d, n, r, [w.encode() for w in kept]) for d, n, r, kept in want]
    assert sorted(got) == sorted(want)
    assert {r.row for r in out.select("row").collect()} == {"mine"}
    assert substring_dedup(empty, cell_bits=16).count() == 0


def test_simhash_components(odd, empty):
    rows = {(r.doc_id, r.fingerprint): r.component_id for r in simhash_components(odd).collect()}
    assert rows[(13, rows_print(PASSAGE))] == rows[(5, rows_print(PASSAGE))] == 5
    assert rows[(1, 0)] == rows[(2, 0)] == rows[(3, 0)] == 1
    kept = [r.doc_id for r in keep_one_per_component(odd).select("doc_id").collect()]
    assert len(kept) == len(set(kept)) and {1, 4, 5, None} <= set(kept) and not {2, 3, 7, 12, 13} & set(kept)
    assert simhash_components(empty).count() == 0


def test_rows_with_null_or_repeated_ids_are_documents_of_their_own(spark):
    texts = [prose(60) for _ in range(8)]
    rows = [*zip([None, None, None, None, 7, 7, 8, 9], texts, strict=True),
            (10, texts[1]), (None, texts[2]), (7, texts[6]), (11, texts[7])]
    kept = keep_one_per_component(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [*zip([None, None, None, None, 7, 7, 7, 9], texts, strict=True)]
    assert sorted(map(tuple, kept), key=str) == sorted(want, key=str)


def rows_print(text: str) -> int:
    return int(np.array(fingerprint(text.encode()), np.uint64).view(np.int64))


@pytest.mark.parametrize("max_bits", [0, 1, 3, 5])
def test_every_link_within_the_distance_is_found(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    near = [int(x) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), False))
            for x in rng.integers(0, 1 << 63, 40) for _ in range(6)]
    prints = sorted({int(np.array(x, np.uint64).view(np.int64)) for x in near})
    table = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    got = {tuple(sorted(r)) for r in fingerprint_links(table, max_bits).collect()}
    want = {(i, j) for j, y in enumerate(prints) for i, x in enumerate(prints[:j])
            if ((x ^ y) & (2 ** 64 - 1)).bit_count() <= max_bits}
    assert got == want


def test_thresholds_satisfy_the_pigeonhole_sum():
    ones = np.full((64, 64), 250.0) + np.eye(64) * 250
    for count in (1000, 10 ** 7, 10 ** 10):
        probes = plan_probes(count, ones * count / 1000, 3)
        covered = sum(p.threshold + 1 for p in probes)
        assert covered == 4  # at most 3 differing bits cannot exceed every threshold


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 200 + i) for i in range(50)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in [100, *range(200, 250)]}


def test_sentencepiece_round_trip(odd, empty):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    for row in decode(encode(odd)).collect():
        want = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.ids == want and row.decoded == library.decode(want)
    assert encode(empty).count() == 0


def test_encoder_matches_the_library_on_random_texts():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    with open(default_model(), "rb") as file:
        pieces = Pieces(file.read())
    parts = ["a", "b", "the", " ", "  ", "\n", "é", "中", "😀", "0", "=", "-", "▁", "\x00", "ing"]
    items = ["".join(draw.choices(parts, k=draw.randint(0, 50))) for _ in range(3000)] + ["=-" * 200, " " * 99]
    ids, edges = pieces.encode(items)
    got = [ids[i:j].tolist() for i, j in zip(edges[:-1], edges[1:], strict=True)]
    assert got == library.encode(items, add_bos=True, add_eos=True)


def test_token_counts(odd, empty):
    vocabulary = [START, "a", "b", "c", "ab", "bc", "abcd", START + "a", START + "abc", "d", "dea", "e"]

    def greedy(word: str) -> int:
        rest, n = START + word, 0
        while rest:
            best = max((p for p in vocabulary if rest.startswith(p)), key=len, default=None)
            if best is None:
                return 0
            rest, n = rest[len(best):], n + 1
        return n

    words = ["".join(draw.choices("abcdex", (5, 5, 5, 5, 5, 1), k=draw.randint(1, 9))) for _ in range(2000)]
    match = LongestMatch(vocabulary)
    assert match.lengths([START + w for w in words]).tolist() == [greedy(w) for w in words]
    for row in count_tokens(odd, vocabulary).collect():
        own = [greedy(w) for w in re.findall(r"[^\x20\x09-\x0D]+", row.text or "")]
        assert (row.n_words, row.n_tokens, row.n_unknown) == (len(own), sum(max(1, n) for n in own), own.count(0))
    assert count_tokens(empty, vocabulary).count() == 0


def test_decontamination(spark, odd, empty):
    items = spark.createDataFrame([("p", PASSAGE), ("p", PASSAGE), ("short", "One!"), ("none", None), (None, "😀")],
                                  "item_id string, text string")
    found = {(r.doc_id, r["row"]): r for r in find_contamination(odd, items).collect()}
    assert len(found) == len({d for d, _ in ODD})
    assert found[(5, "mine")]["items"] == ["p"] and found[(5, "mine")].n_hit == 40
    assert found[(13, "mine")].contaminated is True
    assert found[(12, "mine")]["items"] == ["short"] and found[(11, "mine")]["items"] == ["null"]
    assert (found[(1, "mine")].n_words, found[(1, "mine")].contaminated) == (0, False)
    assert {r.doc_id for r in remove_contaminated(odd, items).collect()} >= {1, 2, 3, 8, 9, 10}
    assert find_contamination(empty, items).count() == 0
    assert find_contamination(odd, items.limit(0)).where("contaminated").count() == 0


def test_search_equals_scoring_everything(odd, empty):
    rx = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    docs = [(d, Counter(rx.findall(lower(t)))) for d, t in ODD if d is not None]
    mean = sum(sum(c.values()) for _, c in docs) / len(docs)
    df = Counter(w for _, c in docs for w in c)
    table = odd.where("doc_id IS NOT NULL")
    got = {}
    for r in search(table, table.where("doc_id IN (1, 4, 5, 6, 9)"), k=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.doc_id, pytest.approx(r.score, abs=1e-6)))
    for query in (4, 5, 6, 9):
        terms = next(c for d, c in docs if d == query)
        scores = []
        for d, c in docs:
            norm = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            scores.append((-round(sum(math.log1p((len(docs) - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2
                                      / (c[w] + norm) for w in terms if w in c), 9), d))
        assert [(d, -s) for s, d in sorted(scores)[:4] if s < 0] == got[query]
    assert 1 not in got
    assert search(empty, table).count() == 0 and search(table, empty).count() == 0


def test_licenses(spark, odd, empty):
    docs = [(1, f"{prose(50)}\nReleased under the MIT License.\n{prose(300)}"), (2, None), (3, prose(80)),
            (4, "LICENSED under   CC BY-NC 4.0"), (5, "released under the license")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = scan_licenses(docs, license_templates(spark)).collect()
    assert {(r.doc_id, r.license, r.contained) for r in found} == {(1, "MIT", 1.0), (4, "CC-BY-NC-4.0", 1.0)}
    long = license_templates(spark).where("length(text) > 150")
    inside = [(license_, f"{prose(333)} {text} {prose(77)}") for license_, text in long.collect()]
    found = scan_licenses(spark.createDataFrame(inside, "own string, text string"), long)
    assert {r.own for r in found.where("own = license").collect()} == {license_ for license_, _ in inside}
    assert scan_licenses(odd, long).count() == scan_licenses(empty, long).count() == 0


def test_exact_copies_of_short_notices_are_found(spark):
    notices = [(str(i), prose(5 + i % 4)) for i in range(300)]
    docs = [(i, f"{prose(20)} {text} {prose(20)}") for i, text in notices]
    found = scan_licenses(spark.createDataFrame(docs, "doc_id string, text string"),
                          spark.createDataFrame(notices, "license string, text string"))
    assert found.where("doc_id = license AND contained = 1").count() == 300


def test_notices_of_few_words_are_found_as_a_whole(spark):
    short = spark.createDataFrame([("MIT", "MIT License"), ("CC0", "CC0 1.0"), ("none", "?!")],
                                  "license string, text string")
    docs = spark.createDataFrame([(1, "Under the MIT\nlicense; the MIT license."), (2, "cc0-1.0"), (3, None),
                                  (4, "License of MIT, CC0 2 1 0"), (5, "CC0 1.0, MIT License")],
                                 "doc_id long, text string")
    want = {(1, "MIT", 1.0, 2), (2, "CC0", 1.0, 0), (5, "CC0", 1.0, 0), (5, "MIT", 1.0, 3)}
    assert set(map(tuple, scan_licenses(docs, short).collect())) == want
    both = {(r.doc_id, r.license) for r in scan_licenses(docs, short.union(license_templates(spark))).collect()}
    assert both == {x[:2] for x in want}


def test_language_and_quality(spark, odd, empty):
    english, french = "the of and to in is that with was for".split(), "le de la et les des une est dans pour".split()
    rows = [(i, " ".join(draw.choices((english, french)[i % 2], k=20)) + ("!!! $$$ " * 5) * (i % 3 == 0),
             ("en", "fr")[i % 2], int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    train, test = table.where("doc_id < 200"), table.where("doc_id >= 200")
    model = fit_language_model(train)
    assert identify_language(test, model).where("lang = lang_pred").count() == 100
    blank = identify_language(odd.where("doc_id <= 3"), model).select("lang_pred", "score").distinct().collect()
    assert [tuple(r) for r in blank] == [("und", 0.0)]
    assert identify_language(odd, fit_language_model(train.limit(0))).where("lang_pred = 'und'").count() == len(ODD)
    quality = fit_quality_model(train)
    assert score_quality(test, quality).where("(score >= 0.5) = (quality = 1)").count() >= 95
    assert score_quality(odd, quality).where("score BETWEEN 0 AND 1").count() == len(ODD)
    assert score_quality(odd, fit_quality_model(train.limit(0))).count() == len(ODD)
    assert identify_language(empty, model).count() == score_quality(empty, quality).count() == 0


PAGE = """<html><head><title>No</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<nav><ul><li><a href=/a>Alpha</a><li><a href=/b>Beta</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A  title &amp; more</h1><p>First <b>bo</b>ld   paragraph, long enough to read.<p>Short.
<aside>Related stories</aside><form>Sign up <input></form><p>Last one&hellip;</article>
<section id="comments"><p>Great article, thanks a lot for writing all of this down!</p></section>
<div class=sidebar>More from us</div><footer>&copy; 2024</footer><script>var a = "<p>x</p>";</script></body></html>"""


def test_main_text(spark):
    assert main_text(PAGE) == "A title & more First bold paragraph, long enough to read. Short. Last one…"
    plain = "<div><a href=1>One</a> <a href=2>Two</a></div>" + "<p>A sentence of a page without any hints.</p>" * 4
    assert main_text(plain) == " ".join(["A sentence of a page without any hints."] * 4)
    pages = spark.createDataFrame([(1, None), (2, ""), (3, PAGE), (3, PAGE), (4, "<p"), (5, "</div>" * 9)],
                                  "page_id long, html string").withColumn("main_text", F.lit("mine"))
    assert {r.page_id: len(r.main_text) for r in extract_main_text(pages).collect()}[1] == 0
    assert extract_main_text(pages.limit(0)).count() == 0


def test_cut_is_the_cheapest_labelling():
    """Small pages without hints, made up for the test, against every labelling."""
    draw = random.Random(8)
    changed = 0
    for _ in range(60):
        html = "".join(f"<{draw.choice(['p', 'li', 'div', 'h2'])}>" + "word " * draw.choice([1, 3, 12, 30])
                       + draw.choice(["", ".", "<a href=x>some link here</a>"]) + draw.choice(["", "</div>"])
                       for _ in range(draw.randint(1, 9)))
        blocks = blocks_of(html)
        joined, last = Counter(), {}
        for i, block in enumerate(blocks):
            if block.parent in last:
                joined[last[block.parent], i] += SAME_PARENT
            if i:
                joined[i - 1, i] += NEXT if blocks[i - 1].parent == block.parent else ACROSS
            last[block.parent] = i

        def cost(labels, blocks=blocks, joined=joined):
            own = sum(abs(leaning(b)) for b, keep in zip(blocks, labels) if keep != (leaning(b) > 0))
            return own + sum(weight for (i, j), weight in joined.items() if labels[i] != labels[j])

        found = content_side(blocks)
        assert cost(found) == pytest.approx(min(map(cost, product([False, True], repeat=len(blocks)))))
        changed += found != [leaning(b) > 0 for b in blocks]
    assert changed > 10


@pytest.mark.parametrize("page", [
    '<article class="overflow-hidden"><p>{}</article>', '<div class="layout with-sidebar"><article><p>{}</article></div>',
    '<div class="has-sticky-header"><main><p>{}</main></div>', '<div class="sidebar-layout"><article>{}</article></div>'])
def test_articles_stay_in_wrappers_named_after_their_looks(page):
    text = "This is the article, and it is long enough to be read."
    assert main_text(page.format(text) + '<div class="post-comments"><article class=comment>I agree with all of it, '
                     'every word.</article></div><div class=site-footer>Imprint and terms of use.</div>') == text


def test_broken_markup_takes_no_longer_than_its_length():
    start = time.monotonic()
    main_text("<a " * 300_000)
    main_text("<p>one sentence of words.<li><a>x</a>" * 20_000)
    assert time.monotonic() - start < 20


def test_numbers_are_no_letters():
    assert not any(map(has_letter, ["", "½ ² ① 12_", "!?"])) and all(map(has_letter, ["1ß", "日", "½a"]))
