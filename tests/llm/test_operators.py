"""Corpus operators against brute force, exact round trips and the tokenizer libraries.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from intensiva.llm import (
    byte_bpe, embedding_dedup, exact_dedup, language_mixture, near_dedup, packing, passages, quality_model,
    secret_scan, sharding)

DOCS = "doc_id long, text string, source string"


def prose(seed: int, words: int, syllables: str = "ba ko ri tu mel san dor vin") -> str:
    chance = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(chance.choices(parts, k=chance.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, long and repeated texts."""
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n ", None), (4, "one  two", "b"), (5, "one two", "b"),
            (5, "one two", "b"), (6, "x" * 5000, "c"), (7, prose(1, 3000), "c")]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_groups(odd, nothing):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(odd).collect()}
    assert {(1, 1, 2, True), (2, 1, 2, False), (3, 3, 1, True), (4, 4, 3, True), (5, 4, 3, False)} <= got
    assert exact_dedup.exact_groups(odd).count() == 8
    assert exact_dedup.exact_groups(nothing).count() == 0


def test_exact_copies_drop_to_one_row_with_its_own_text(spark):
    docs = spark.createDataFrame([(1, "a  b", "s"), (1, "a  b", "s"), (2, "a b", "t"), (3, "c", None)], "doc_id long, text string, digest string")
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a  b", "s"), (3, "c", None)]


def test_shards_are_even_gapless_and_in_key_order(spark, nothing):
    chance = random.Random(4)
    rows = [(i if i % 3 else 7, chance.randint(1, 90), "old") for i in range(3000)] + [(None, 5, "old")]
    frame = spark.createDataFrame(rows, "key long, size long, slot string").repartition(5)
    got = sharding.shard_by_size(frame, "key", "size", shards=6).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3001 and len(sizes) == 6 and sizes.max() - sizes.min() <= 2 * 90
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    last = got.fillna({"key": -1}).groupby("shard")["key"].agg(["min", "max"])
    assert (last["min"].to_numpy()[1:] >= last["max"].to_numpy()[:-1]).all()
    assert sharding.shard_by_size(nothing.selectExpr("doc_id", "1 AS size"), "doc_id", "size").count() == 0


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_rank_queue_equals_the_library(rank_file):
    ranks = byte_bpe.read_ranks(rank_file)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ours = byte_bpe.ByteBPE(ranks, remembered=50)
    chance = random.Random(2)
    texts = ["", " ", "a" * 4000, "ab" * 3001, " \n  a  b\t c \n\n d  ", "we've 12,345 \x1c\x85\xa0x", "naïve Straße 東京 🙂🙂"]
    texts += ["".join(chance.choices("ab cé\n\t 1.'s", k=60)) for _ in range(400)] + [prose(3, 400)]
    for text in texts:
        ids = ours.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text
        assert ours.decode(ids) == text.encode()


def test_encoded_documents(odd, nothing, rank_file):
    rows = byte_bpe.encode_documents(odd, rank_file).collect()
    assert len(rows) == 8 and {r.n_tokens for r in rows if r.doc_id in (1, 2)} == {0}
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows)
    assert byte_bpe.encode_documents(nothing, rank_file).count() == 0


def test_packing_places_every_id_once(spark, odd, nothing):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    more = spark.createDataFrame([(100 + i, prose(i, 20 + 37 * i % 900) + ". It's Łódź, 3.5 a.b!", "") for i in range(60)], DOCS)
    docs = odd.dropDuplicates(["doc_id"]).union(more)
    got = packing.pack(packing.token_pieces(docs, file, capacity=512), capacity=512, block_size=40).toPandas()
    for doc in docs.collect():
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 0]
        mine = got[got["doc_id"] == doc.doc_id].sort_values("piece")
        assert mine["start"].tolist() == list(range(0, len(ids), 512))
        for start, length, crc in zip(mine["start"], mine["length"], mine["ids_crc32"]):
            assert crc == zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes())
        assert mine["length"].sum() == len(ids)
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 512
    assert got["sequence_id"].nunique() <= -(-got["length"].sum() // 512) + 2
    assert packing.pack(packing.token_pieces(nothing, file)).count() == 0


@pytest.mark.parametrize("length, count, most", [(1100, 3200, 3200), (500, 3200, 801), (1, 9000, 6)])
def test_packing_ends_where_equal_pieces_leave_room(spark, length, count, most):
    pieces = spark.range(count).select("id", F.lit(length).alias("length"))
    got = packing.pack(pieces).toPandas()
    assert sorted(got["id"]) == list(range(count))
    filled = got.groupby("sequence_id")["length"].sum()
    assert filled.max() <= 2048 and len(filled) <= most


def test_crossover_keeps_every_piece():
    chance = random.Random(1)
    lengths = [chance.randint(1, 90) for _ in range(200)]
    packed = [packing.best_fit(lengths, chance.sample(range(200), 200), [], 100) for _ in range(2)]
    child = packing.crossover(lengths, *packed, 100, chance)
    assert sorted(p for _, held in child for p in held) == list(range(200))
    assert all(filled == sum(lengths[p] for p in held) <= 100 for filled, held in child)


def test_ids_equal_the_library_for_odd_letters_and_marks():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    chance, library = random.Random(1), Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as definition:
        encoder = packing.WordEncoder(definition.read())
    parts = [*"abcXYZ\u0130ıßéÉ.,.,' 123½ǅ\u0301\u0307\n\t-ΣςŁ中文\U0001F600", "AL\u0130", "Ali.", "the", ". ", "  "]
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 25))) for _ in range(20_000)]
    texts += [f"{chr(i)}a{chr(i)}. b{chr(i)}$" for i in range(32, 0x3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_word_encoder_remembers_a_bounded_number_of_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as definition:
        encoder = packing.WordEncoder(definition.read())
    for start in range(0, 600_000, 50_000):
        assert all(encoder.encode([" ".join(f"w{n}" for n in range(start, start + 50_000))]))
        assert len(encoder.seen) <= 400_000


def test_evolution_beats_best_fit():
    chance = random.Random(1)
    lengths = [chance.randint(500, 900) for _ in range(2000)]
    best = packing.best_fit(lengths, sorted(range(2000), key=lambda piece: -lengths[piece]), [], 2048)
    evolved = packing.evolve(lengths, [], 2048, seed=3)
    assert packing.fewest(lengths, 2048) <= len(evolved) < len(best) - 5
    assert sorted(piece for _, held in evolved for piece in held) == list(range(2000))


@pytest.mark.parametrize("lengths", [[6, 5, 4, 3, 3, 3], [7, 6, 5, 4, 3, 3, 2], [9, 9, 1, 1], [5] * 5, [10], [8, 7, 6, 5, 4, 3, 2, 1]])
def test_small_packings_are_the_best_possible(lengths):
    def least(room: tuple, rest: list[int]) -> int:
        if not rest:
            return len(room)
        tries = {tuple(sorted([*room[:at], free - rest[0], *room[at + 1:]])) for at, free in enumerate(room) if free >= rest[0]}
        return min(least(one, rest[1:]) for one in {*tries, (*room, 10 - rest[0])})

    assert len(packing.evolve(lengths, [], 10, seed=1)) == least((), lengths)


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "½"), (2, "²"), (3, "12 -- ٣"), (4, "ab ba"), (5, "½ ab")], "doc_id long, text string")
    langs, model = language_mixture.learn_languages(spark.createDataFrame([("ab ba ab", "xx")], "text string, lang string"))
    got = {r.doc_id: r.lang_pred for r in language_mixture.identify_languages(docs, langs, model).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "xx", 5: "xx"}


def test_languages_and_their_mixture(spark, odd, nothing):
    kinds = {"xx": "ba ko ri tu mel", "yy": "schn ört üb ach ei", "zz": "qui vez llo ñan jar"}
    rows = [(i, prose(i, 150, kinds[lang]), lang) for i, lang in enumerate(list(kinds) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    langs, model = language_mixture.learn_languages(docs.where("doc_id % 3 < 2 OR doc_id < 45"))
    found = language_mixture.identify_languages(docs.where("doc_id >= 45"), langs, model)
    assert found.join(docs, "doc_id").where("lang = lang_pred").count() == 45
    mixed = spark.createDataFrame([(1, prose(7, 200, kinds["xx"]) + " " + prose(8, 100, kinds["yy"]))], "doc_id long, text string")
    row = language_mixture.identify_languages(mixed, langs, model).first()
    assert row.lang_pred == "xx" and {s.lang for s in row.languages} == {"xx", "yy"}
    unknown = language_mixture.identify_languages(odd.where("doc_id < 4"), langs, model).collect()
    assert {(r.lang_pred, r.score) for r in unknown} == {("und", 0.0)}
    langs, model = language_mixture.learn_languages(nothing.selectExpr("text", "source AS lang"))
    assert language_mixture.identify_languages(odd, langs, model).where("lang_pred = 'und'").count() == 8


def test_factorisation_machine_weighs_every_pair_once():
    draw = np.random.default_rng(1)
    rows, weights, vectors = draw.normal(size=(5, 6)), draw.normal(size=6), draw.normal(size=(6, 3))
    pairs = [sum(row[i] * row[j] * (vectors[i] @ vectors[j]) for i in range(6) for j in range(i)) for row in rows]
    expected = 1 / (1 + np.exp(-(rows @ weights + pairs)))
    assert np.allclose(quality_model.FactorisationMachine(weights, vectors).score(rows), expected)


def test_quality_features_of_empty_and_odd_texts():
    empty = quality_model.text_features(None)
    assert (empty == quality_model.text_features("")).all() and np.isfinite(empty).all()
    named = dict(zip(quality_model.STATISTICS, quality_model.text_features("Ab 1! ab \U0001F600")))
    assert [round(float(named[k] * 11)) for k in ("upper", "digits", "marks")] == [1, 1, 2]


def test_quality_model_tells_held_out_junk(spark, odd):
    rows = [(i, prose(i, 120) if i % 4 else prose(i, 120).upper().replace(" ", "!! "), int(i % 4 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.select("doc_id", "quality").where("doc_id < 200").union(spark.createDataFrame([(1, None), (9999, 1)], "a long, b int"))
    model = quality_model.fit_quality_model(docs, labels)
    scored = quality_model.score_quality(docs, model).join(docs, "doc_id").where("doc_id >= 200")
    assert scored.where("predicted = quality").count() >= 196
    assert quality_model.score_quality(odd, model).where("score between 0 and 1").count() == 8
    assert quality_model.fit_quality_model(docs, labels.where("quality = 1")) is None
    assert quality_model.keep_accepted(docs, model).columns == docs.columns


def brute_components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_groups_equal_brute_force(spark, odd, nothing):
    chance = random.Random(6)
    rows = []
    for group in range(12):
        words = prose(group, 120).split()
        for _ in range(8):
            rows.append((len(rows) + 10, " ".join(words), ""))
            words[chance.randrange(120)] = "new%d" % len(rows)  # each copy drifts further from the first
    rows += [(500, "Few Words", ""), (501, "few\nwords", ""), (502, "few", "")]
    docs = spark.createDataFrame(rows, DOCS)
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, t, _ in rows for w in [t.lower().split()]}
    links = [(a, b) for a in sets for b in sets if a < b
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = brute_components(sets, links)
    got = near_dedup.near_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert near_dedup.drop_near_copies(docs).count() == len(set(want.values()))
    rest = {(r.doc_id, r.n_shingles > 0, r.component_id, r.kept) for r in near_dedup.near_groups(odd).collect()}
    assert {(1, False, 1, True), (2, False, 2, True), (3, False, 3, True), (5, True, 4, False)} <= rest
    assert near_dedup.near_groups(nothing).count() == 0


def test_near_vectors_equal_brute_force(spark):
    chance = np.random.default_rng(3)
    base = chance.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:20] + 0.09 * chance.normal(size=(20, 16)), 3 * base[:5], base[:3], base[:1]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (904, []), (905, [None] * 16)]
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    root = brute_components(range(len(vectors)), list(zip(*np.nonzero(near))))
    assert len(got) == len(rows)
    for i in range(len(vectors)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, root[i], root[i] == i)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 906))
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")
    assert embedding_dedup.near_vectors(none).first().kept


def test_near_vectors_that_vary_in_few_directions(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)
    chance = np.random.default_rng(5)
    vectors = chance.normal(size=(1600, 8)) @ chance.normal(size=(8, 384))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_vectors(rows).collect()}
    assert [got[i] for i in range(1600)] == ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()


def test_vectors_move_once_however_many_lists_are_near(spark, monkeypatch):
    moved, together = [], embedding_dedup.side_by_side
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)
    monkeypatch.setattr(embedding_dedup, "side_by_side", lambda rows: moved.append(rows.count()) or together(rows))
    vectors = np.random.default_rng(8).normal(size=(400, 24))
    near_vectors = embedding_dedup.near_vectors(
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>"))
    assert near_vectors.where("n_links = 0 and kept").count() == 400
    assert moved == [400]


def test_vectors_of_each_length_are_searched(spark):
    rows = [(1, [1.0, 0.01, 0.0]), (2, [1.0, 0.0, 0.0]), *[(n, np.eye(6)[n - 3].tolist()) for n in range(3, 9)],
            (20, [0.0, 5.0, 0.0]), (21, [2.0]), (22, [1.0, 0.0, 0.0, 0.0, 0.0, 0.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {n: (0, n) for n, _ in rows} | {1: (1, 1), 2: (1, 1), 3: (1, 3), 22: (1, 3)}


def test_repeated_lines_equal_plain_counting(spark):
    chance = random.Random(9)
    lines = [prose(n, chance.randint(1, 12)) for n in range(60)]
    rows = []
    for doc in range(150):
        text = [chance.choice(lines) if chance.random() < .3 else prose(1000 + 99 * doc + n, 6) for n in range(chance.randint(0, 9))]
        rows.append((doc, "\n".join(text + ["Thank you"] * (doc % 3 == 0)), ""))
    rows += [rows[20], rows[20], (None, rows[7][1], "")]
    first = {}
    for doc, text, _ in rows:
        for line in text.lower().split("\n"):
            if doc is not None:
                first[line] = min(first.get(line, doc), doc)
    want = set()
    for doc, text, _ in rows:
        at, seen, run = 0, set(), None
        for line in [*text.split("\n"), ""]:
            key = line.lower()
            if line and (key in seen or doc is not None and first[key] < doc):
                known = first.get(key, doc)
                run = (run[0], at + len(line), run[2] + len(key.split()), min(run[3], known)) if run else (
                    at, at + len(line), len(key.split()), known)
            elif run:
                want.add((doc, run[0], run[1] - run[0], run[2], run[3]))
                run = None
            seen.add(key)
            at += len(line) + 1
    got = passages.repeated_spans(spark.createDataFrame(rows, DOCS).repartition(4))
    assert {tuple(r) for r in got.collect()} == want and len(want) > 100


def test_common_words_within_a_new_line_are_no_repetition(spark):
    rows = [(1, "So it is. One more thing.", ""), (2, "So it is. Another day.\nSo it is.", ""), (3, "First. So it is.", "")]
    docs = spark.createDataFrame(rows, DOCS)
    assert [tuple(r) for r in passages.repeated_spans(docs).collect()] == [(2, 23, 9, 3, 1)]
    every = {tuple(r)[:3] for r in passages.repeated_spans(docs, min_words=0).collect()}
    assert every == {(2, 0, 9), (2, 23, 9), (3, 7, 9)}


def test_repeated_passages_leave_the_first_and_keep_places(spark, odd, nothing):
    passage = ". ".join(prose(40 + i, 9).capitalize() for i in range(7)) + "."
    rows = [(1, "Alone here. " + passage, ""), (2, prose(90, 30) + ". " + passage + "\nAlone here.", ""), (3, prose(91, 60), "")]
    docs = spark.createDataFrame(rows, DOCS)
    spans = passages.repeated_spans(docs)
    span, = spans.collect()
    assert (span.doc_id, span.first_id) == (2, 1)
    assert rows[1][1][span.start:span.start + span.length] == passage + "\nAlone here."
    cleaned = {r.doc_id: r for r in passages.remove_spans(docs, spans).collect()}
    assert cleaned[2].text == prose(90, 30) + ". " and cleaned[2].removed[0].start == span.start
    assert cleaned[1].text == rows[0][1] and cleaned[3].text == rows[2][1]
    assert [tuple(r) for r in passages.repeated_spans(odd).collect()] == [(5, 0, 7, 2, 4)]
    assert passages.repeated_spans(nothing).count() == 0


def test_secrets_are_found_and_masked(spark, odd, nothing):
    chance = random.Random(8)

    def invented(n):  # no real credential
        return "".join(chance.choices("0123456789abcdef", k=n))

    rows, planted = [], {}
    for i in range(200):
        kind = i % 4
        planted[i] = invented(32) if kind == 0 else "AKIA" + invented(16).upper() if kind == 1 else None
        odd_one = {0: f'token = "{planted[i]}"', 1: f"{planted[i]},", 2: f"name.{i}@mail.example.com", 3: "10.20.30.%d0" % i}[kind]
        rows.append((i, f"{prose(i, 12)} {odd_one} {prose(i + 500, 9)}", f"dir/{i % 5}"))
    docs = spark.createDataFrame(rows, DOCS)
    labelled = secret_scan.label_by_format(secret_scan.candidates(docs.where("doc_id < 120")))
    found = secret_scan.scan(docs, labelled)
    assert {r.doc_id: r.value for r in found.where("doc_id >= 120").collect()} == {i: v for i, v in planted.items() if v and i >= 120}
    for row in found.collect():
        assert rows[row.doc_id][1][row.start:row.start + row.length] == row.value
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs, found).collect()}
    assert len(clean) == 200 and not any(v and v in clean[i] for i, v in planted.items())
    assert clean[2] == rows[2][1]
    assert secret_scan.scan(odd).count() == 0 and secret_scan.scan(nothing).count() == 0


def test_rare_secrets_are_learned_and_lone_ones_found(spark):
    keys = ["%040x" % random.Random(i).getrandbits(160) for i in range(12)]  # no real credentials
    rows = [(i, f'{prose(i, 5)} token = "{key}" {prose(i + 50, 5)}', "") for i, key in enumerate(keys)]
    alone = secret_scan.scan(spark.createDataFrame(rows, DOCS))
    assert {r.value for r in alone.collect()} == set(keys)
    rows += [(i, f"{prose(i, 5)} 2020-10-{i} {prose(i + 50, 5)}", "") for i in range(100, 1100)]
    found = secret_scan.candidates(spark.createDataFrame(rows, DOCS))
    model = secret_scan.SecretModel(secret_scan.label_by_format(found), most_findings=20)
    assert {r.value for r in model.judge(found).where("probability >= 0.5").collect()} == set(keys)


def test_marks_after_a_key_are_no_part_of_it(spark):
    key = "0123456789abcdef" * 2 + "01234567"  # made up
    texts = [f'token = "{key}"###', f"token={key}###", f"token: '{key}');//", f'"token":"{key}"}}]']
    found = secret_scan.label_by_format(secret_scan.candidates(spark.createDataFrame(
        [(i, "see " + text, "") for i, text in enumerate(texts)], DOCS))).collect()
    assert sorted((r.id, r.value, r.start) for r in found) == [(i, key, 4 + text.index(key)) for i, text in enumerate(texts)]
    assert {r.label for r in found} == {1.0}


def test_assigned_passwords_of_any_form_are_masked(spark):
    # Invented passwords.
    texts = {'password = "open, sesame!" then': "open, sesame!", "DB_PASSWORD=monkey next": "monkey", "pwd: cat\ncatalogue": "cat",
             "secret = 'a$b'": "a$b", "the secret: always be kind": None, "token = None": None,
             "max_token = 4096": None, "password: required": None, "auth = basic": None}
    docs = spark.createDataFrame([(i, text, "") for i, text in enumerate(texts)], DOCS)
    secrets = secret_scan.label_by_format(secret_scan.candidates(docs)).where("label = 1").withColumnRenamed("id", "doc_id")
    assert {r.doc_id: r.value for r in secrets.collect()} == {i: v for i, v in enumerate(texts.values()) if v}
    for row in secrets.collect():
        assert list(texts)[row.doc_id][row.start:row.start + len(row.value)] == row.value
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs, secrets).collect()}
    assert clean[0] == 'password = "[secret]" then' and clean[2] == "pwd: [secret]\ncatalogue" and clean[3] == "secret = '[secret]'"
