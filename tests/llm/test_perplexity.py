"""Perplexity bands against plain counting and made-up noise."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from intensiva.llm import perplexity

DOCS = "doc_id long, text string, lang string, n_words string"


def prose(chance: random.Random, words: int, syllables: str = "ba ko ri tu mel san dor vin") -> str:
    parts = syllables.split()
    return " ".join("".join(chance.choices(parts, k=chance.randint(1, 4))) for _ in range(words))


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated))


def odd_texts() -> list[str | None]:
    chance = random.Random(5)
    texts = [None, "", " \n\t", "a", "é ü x \x85 | #*", "a b c d e f g h " * 3, "x\ny\nx\n x\nx", "one two\x0bthree\x0cfour"]
    for _ in range(150):
        line = prose(chance, chance.randint(1, 30), "ba é ü | # $")
        texts.append("\n".join(chance.choice([line, prose(chance, 5), ""]) for _ in range(chance.randint(1, 8))))
    return texts


def test_statistics_equal_plain_counting(spark):
    texts = odd_texts()
    rows = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)] + [(1, "", None, "x")], DOCS)
    got = perplexity.apply_rules(rows, {}).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        n = plain_statistics(texts[row.doc_id])
        assert n == (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert row.base_failed == (n[0] < 20 or 100 * n[4] > 30 * n[0])
        assert row.kept == (not row.base_failed)  # nothing was learned, so nothing else is rejected


def test_model_equals_plain_kneser_ney_and_sums_to_one(spark):
    chance = random.Random(1)
    texts = [prose(chance, 60) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "aa", None) for i, t in enumerate(texts)], DOCS)
    model = perplexity.learn_models(docs)["aa"]

    size = perplexity.ORDER
    counts = Counter()
    for text in texts:
        padded = "\n" * (size - 1) + text
        counts.update(padded[i:i + size] for i in range(len(text)))
    levels = {size: counts}
    for shorter in range(size - 1, 0, -1):
        levels[shorter] = Counter(gram[1:] for gram in levels[shorter + 1])

    def discounts(level: Counter) -> list[float]:
        n = [max(1, sum(v == k for v in level.values())) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return [max(0.05, min(0.95 * k, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3)]

    less = {k: discounts(level) for k, level in levels.items()}

    def probability(gram: str) -> float:
        if not gram:
            return 1 / 256
        level, lost = levels[len(gram)], less[len(gram)]
        after = {g: c for g, c in level.items() if g[:-1] == gram[:-1]}
        if not after:
            return probability(gram[1:])
        total, c = sum(after.values()), level[gram]
        rest = sum(lost[min(v, 3) - 1] for v in after.values()) / total
        return (max(0, c - lost[min(c, 3) - 1]) / total if c else 0) + rest * probability(gram[1:])

    def packed(gram: str) -> int:
        return int.from_bytes(gram.encode(), "big")

    grams = [*list(counts)[:40], "zzzzz", "bako!", "\n\n\n\nq"]
    bits = perplexity.surprise(model, np.array([packed(g) for g in grams]))
    assert 2.0 ** -bits == pytest.approx([probability(g) for g in grams], rel=1e-6)
    following = np.array([packed("bako\0") + byte for byte in range(256)])
    assert (2.0 ** -perplexity.surprise(model, following)).sum() == pytest.approx(1)


def test_rare_ngrams_count_in_full_when_tasks_get_only_the_frequent_ones(spark):
    chance = random.Random(4)
    known = [(i, prose(chance, 50), "aa" if i % 3 else None, None) for i in range(60)] + [(60, "zyx wvu", "bb", None)]
    # Other texts, also with n-grams and a language that were never seen.
    other = [(100 + i, prose(chance, 40, "ba ko xq é"), "aa", None) for i in range(20)]
    other += [(7, "new bako zyx", "bb", None), (7, "", "aa", None), (None, "bako", "cc", None)]
    docs = spark.createDataFrame(known, DOCS)
    scored = docs.union(spark.createDataFrame(other, DOCS)).repartition(3)

    def bits(least_share: float) -> list:
        rows = perplexity.measure(scored, perplexity.learn_models(docs, least_share=least_share)).collect()
        return sorted((str(r.doc_id), r.lang, r.n_words, -1 if r.bits is None else r.bits) for r in rows)

    whole = bits(0)
    for least_share in (0.002, 2):
        got = bits(least_share)
        assert [row[:3] for row in got] == [row[:3] for row in whole]
        assert [row[3] for row in got] == pytest.approx([row[3] for row in whole], rel=1e-9)


def test_long_texts_are_counted_once_across_blocks():
    text = prose(random.Random(2), 300_000).encode()
    assert len(text) > 2 * perplexity.BLOCK
    blocks = list(perplexity._blocks([b"", b"short one", text, b"x"]))
    per_text = Counter()
    for grams, numbers, edges in blocks:
        for number, begin, end in zip(numbers, edges[::2], edges[1::2]):
            per_text[int(number)] += int(end - begin)
            assert not (grams[begin:end] & 255 == 10).any()
    assert per_text == {1: 9, 2: len(text), 3: 1}
    ends = np.concatenate([g[g & 255 != 10] & 255 for g, _, _ in blocks])
    assert bytes(ends.astype(np.uint8)) == b"short one" + text + b"x"


def test_noise_falls_outside_the_band_of_its_language(spark):
    """The noise is made up: other syllables, signs between and on words, only the simplest words."""
    chance = random.Random(3)
    clean = [(i, prose(chance, chance.randint(25, 400)), "aa" if i % 2 else None, None) for i in range(400)]
    noise = [prose(chance, 80, "xq zw qq jx"), " | ".join(prose(chance, 80).split()),
             " ".join(w + "&%" for w in prose(chance, 80).split()),
             " ".join(chance.choices("ba ko ri tu mel san dor vin".split(), k=300))]
    docs = spark.createDataFrame(clean + [(1000 + i, t, "aa", None) for i, t in enumerate(noise)], DOCS)
    kept = {r.doc_id for r in perplexity.apply_rules(docs, perplexity.learn_models(docs)).where("kept").collect()}
    assert kept == set(range(400))


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert perplexity.apply_rules(docs, perplexity.learn_models(docs)).count() == 0
