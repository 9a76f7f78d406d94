"""Phrase mining against plain counting on made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from intensiva.llm import collocations

DOCS = "doc_id long, text string, lang string, n long"


def plain_collocations(rows: list[tuple], least: int, longest: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    words_of: Counter = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for phrase, a in frequent.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i:i + size]] = max(longer[phrase[i:i + size]], a)
        scored = []
        for phrase, a in frequent.items():
            score, _, l, r = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                 for k in range(1, len(phrase)))
            if 100 * longer[phrase] < 80 * a:
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, text, l, r) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, text.decode(), -a, l, r, words_of[lang], -score))
    return found


@pytest.fixture(scope="module")
def odd_rows():
    chance = random.Random(8)
    words = "the The of it's é É ß go\x1cgo a\x85b a b c d | -- \x0b \t , . ; hot dog".split(" ") + ["hot dog stand", "a b c d", "\n", "x\ry"]
    rows = [(" ".join(chance.choices(words, k=chance.randint(0, 60))), chance.choice(["en", "de", None, "und"])) for _ in range(300)]
    return rows + [(None, "en"), ("", "fr"), ("hot dog " * 3000, "en"), *[("same again and again", "en")] * 40]


@pytest.mark.parametrize("least,top", [(30, 2000), (3, 25)])
def test_equals_plain_counting(spark, odd_rows, least, top):
    docs = spark.createDataFrame([(1, t, l, 5) for t, l in odd_rows], DOCS).repartition(4)
    got = collocations.collocations(docs, least=least, top=top)
    assert {tuple(row) for row in got.collect()} == plain_collocations(odd_rows, least, 4, top)


def test_sample_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = [(r.text, r.lang) for r in docs.collect()]
    got = {tuple(row) for row in collocations.collocations(docs).collect()}
    assert got == plain_collocations(rows, 30, 4, 2000)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0
