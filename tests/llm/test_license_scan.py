"""License notices against a plain search of every block, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from procurelens.llm import license_scan

DOCS = "doc_id long, text string, words string, label string"
NOTICES = {"one": "alpha beta gamma delta epsilon zeta eta theta iota kappa", "two": "the alpha of the omega and the psi"}
PHRASES = {"cc by": "cc-by", "mit license": "mit", "license mit license": "twice"}


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text: str | None, share: float) -> tuple:
    words, size = words_of(text), license_scan.BLOCK_WORDS
    phrases = sorted((at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                     if words[at : at + len(phrase.split())] == phrase.split())
    notices = []
    for start in range(0, len(words), size):
        block = set(words[start : start + 2 * size])
        for label, notice in NOTICES.items():
            own = set(notice.split())
            if len(own & block) >= share * len(own) - 1e-9:
                notices.append((start, label, len(own & block) / len(own)))
    return len(words), phrases, sorted(notices)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(11)
    common = ["the", "of", "and", "MIT", "License", "CC", "by", "alpha", "é", "x1"]
    rare = NOTICES["one"].split()
    out: list[str | None] = [None, "", " .\x00\n", "mit license", "MIT-License mit\tlicense", "K license", "License MIT license, MIT License"]
    for _ in range(120):
        words = draw.choices(common, k=draw.choice([3, 40, 900])) + draw.sample(rare, draw.randint(0, 10))
        draw.shuffle(words)
        out.append(draw.choice([" ", ", ", "/"]).join(words))
    return [*out, " ".join(["mit license"] * 30_000)]


@pytest.mark.parametrize("share", [0.5, 0.8, 1.0])
def test_every_block_that_meets_a_notice_is_found(spark, texts, share):
    rows = [(i if i % 9 else None, t, "clashing", "names") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4]], DOCS)
    found = license_scan.find_licenses(docs, NOTICES, PHRASES, share).collect()
    got = sorted(((r["doc_id"], r["n_words"], [*map(tuple, r["phrases"])], [*map(tuple, r["notices"])]) for r in found), key=str)
    assert got == sorted(((i, *expected(t, share)) for i, t, *_ in [*rows, rows[4]]), key=str)


def test_no_documents(spark):
    assert license_scan.find_licenses(spark.createDataFrame([], DOCS)).count() == 0


def test_notices_are_recognised_in_changed_form(spark, tmp_path):
    """Each notice within other words, a tenth of its words gone; and what the registered columns say."""
    draw, rows = random.Random(3), []
    for number, notice in enumerate(license_scan.NOTICES.values()):
        words = notice.split()
        gone = set(draw.sample(range(len(words)), len(words) // 10))
        rows.append((number, "word " * draw.randint(0, 700) + " ".join(w for i, w in enumerate(words) if i not in gone)))
    rows += [(90, "Released under the MIT License and CC BY."), (91, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in license_scan.document_licenses(spark, str(tmp_path)).collect()}
    for number, label in enumerate(license_scan.NOTICES):
        assert label in found[number]["labels"].split(",") and found[number]["score"] >= 0.8
    assert tuple(found[90])[1:] == (8, 2, 3, 6, "cc-by,mit", "cc-by,mit", 1.0)
    assert tuple(found[91])[1:] == (0, 0, None, None, "", "", 0.0)
