"""Benchmark passages and licenses in documents, against plain versions.

All texts but the license texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

from equiscan.llm.jobs import find_benchmark_passages
from equiscan.llm.license_scan import license_templates, scan_licenses

WORDS = [f"w{i}" for i in range(400)]


def prose(draw: random.Random, n: int) -> str:
    return " ".join(draw.choices(WORDS, k=n))


def lower_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def windows(words: list[str]) -> set[tuple[str, ...]]:
    width = min(13, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def test_benchmark_passages_equal_looking_everywhere(spark, tmp_path):
    draw = random.Random(5)
    shared = prose(draw, 20)
    items = [(f"i{i}", f"{shared} {prose(draw, draw.randint(0, 30))}") for i in range(30)]
    items += [(f"one{i}", "W7") for i in range(40)]  # many items of the same single word
    items += [("two", "w8, w9!"), ("five", "w1 w2 w3 w4 w5"), ("none", None), ("blank", "?!"), (None, "é w3")]
    docs = [(i, prose(draw, draw.randint(0, 200))) for i in range(60)]
    docs += [(100 + i, f"{prose(draw, 40)} {draw.choice(items[:30])[1].upper()}. {prose(draw, 9)}") for i in range(20)]
    docs += [(200, "w7 " * 3000), (201, None), (202, ""), (203, "w1 w2 w3 w4 w5"), (203, "w8 w9"), (204, "É é w3"),
             (None, shared), (None, prose(draw, 50))]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    known = [(str(i) if i else "null", windows(lower_words(text))) for i, text in items]
    want = []
    for doc, text in docs:
        words = lower_words(text)
        hit, found = set(), set()
        for width in {len(w) for _, own in known for w in own}:
            for i in range(len(words) - width + 1):
                run = tuple(words[i:i + width])
                having = {item for item, own in known if run in own}
                found |= having
                hit |= set(range(i, i + width)) if having else set()
        digest = sha256(",".join(sorted(found)).encode()).hexdigest()
        want.append((doc, len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)))
    got = map(tuple, find_benchmark_passages(spark, str(tmp_path)).collect())
    assert sorted(got, key=str) == sorted(want, key=str)


def test_whole_licenses_are_found_in_edited_copies(spark):
    draw = random.Random(6)
    templates = license_templates(spark).where("length(text) > 5000")
    docs = []
    for name, text in templates.collect():
        for copy in range(5):
            words = text.split()
            for _ in range(len(words) // 60):  # each edit spoils up to five shingles
                words[draw.randrange(len(words))] = draw.choice(["changed", "", "two words"])
            docs.append((f"{name} {copy}", f"{prose(draw, draw.randint(0, 9000))} {' '.join(words)} {prose(draw, 99)}"))
    docs += [(f"clean {i}", prose(draw, 5000)) for i in range(5)]
    found = scan_licenses(spark.createDataFrame(docs, "name string, text string"), templates).collect()
    right = {r.name for r in found if r.name.rsplit(" ", 1)[0] == r.license and r.contained >= 0.8}
    assert len(right) >= 0.9 * (len(docs) - 5)
    assert not [r for r in found if r.name.startswith("clean")]


def test_more_templates_than_a_plan_could_list(spark):
    draw = random.Random(7)
    many = [(str(i), prose(draw, 600)) for i in range(250)]
    docs = [(str(i), f"{prose(draw, 70)} {text}") for i, text in many[::10]]
    found = scan_licenses(spark.createDataFrame(docs, "name string, text string"),
                          spark.createDataFrame(many, "license string, text string")).collect()
    assert sorted((r.name, r.license, r.contained) for r in found) == sorted((i, i, 1.0) for i, _ in docs)
