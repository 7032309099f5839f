"""Phrases against a plain count, over texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from equiscan.llm.phrase_mining import collocations, frequent_phrases


def plain_counts(docs: list[tuple]) -> tuple[Counter, Counter]:
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    return counts, totals


def plain_collocations(docs: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = plain_counts(docs)
    often = {phrase: f for phrase, f in counts.items() if f >= least and len(phrase) > 2}
    covered = {}
    for (lang, *words), f in often.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (lang, *words[i:i + k])
                covered[part] = max(covered.get(part, 0), f)
    rows = []
    for (lang, *words), a in often.items():
        if covered.get((lang, *words), 0) < a:
            parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y)
                                        for k, (x, y) in enumerate(parts))
            rows.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out = []
    for lang in sorted({row[0] for row in rows}):
        for rank, (_, score, a, phrase, left, right) in enumerate(sorted(r for r in rows if r[0] == lang)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(2)
    words = ["the", "new", "york", "Times", "é", "É", "\x00", "a-b", "x", "　", "of", "city", "9"]
    docs = [(draw.choice(["en", "de", None]),
             "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b"])
                     for _ in range(draw.randrange(60)))) for _ in range(150)]
    docs += [("en", "the new york times of the city"), ("en", None), ("en", ""), (None, "! ?"), ("fr", "x " * 3000)]
    return docs + [("en", "one same passage of many copies")] * 40


def frame(spark, docs):
    return spark.createDataFrame(docs, "lang string, text string").repartition(4).withColumns(
        {"phrase": F.lit("mine"), "count": F.lit(1)})


@pytest.mark.parametrize("sample", [0.5, 0.02])
def test_counts_are_whole_whatever_the_sample_proposes(spark, docs, sample):
    found = frequent_phrases(frame(spark, docs), least=12, sample=sample).collect()
    counts, totals = plain_counts(docs)
    assert {(r.lang, *r.phrase.split(" ")): r["count"] for r in found if r.phrase is not None} == {
        phrase: f for phrase, f in counts.items() if f >= 12}
    assert len({(r.lang, r.phrase) for r in found if r.phrase}) == sum(r.phrase is not None for r in found)


def test_collocations_equal_a_plain_search(spark, docs):
    found = sorted(tuple(r) for r in collocations(frame(spark, docs), top=30, least=8).collect())
    assert found == plain_collocations(docs, 8, 30)


def test_nothing_to_find(spark, docs):
    assert collocations(frame(spark, docs).limit(0)).count() == 0
    assert collocations(frame(spark, [("en", None), (None, "one two")])).count() == 0
