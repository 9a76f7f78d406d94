"""Packing of tokenised documents into fixed-length sequences by a grouping genetic algorithm.

Documents are tokenised and cut only where they exceed a sequence. The pieces
are dealt into blocks of bounded size. Each block is packed on a few islands:
every island evolves packings whose genes are whole sequences, and between
epochs each island receives the best packing of its neighbour. A child takes
well-filled sequences from one parent, drops the sequences of the other that
hold the same pieces, and places the displaced pieces by best fit. Poorly
filled sequences of all blocks are then dissolved and packed together again in
fewer blocks, until one block is left. At most the emptier half of a block's
sequences is dissolved, so this ends also where no pieces fill a sequence well.
"""

from __future__ import annotations

import os
import random
import sys
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from intensiva.llm.storage import durable
from intensiva.llm.tasks import map_texts


SIGNS = r"[!-/:-@\[-`{-~]"  # in ASCII


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts`` and have these ``lengths``, one after the other."""
    return values[np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)]


class WordEncoder:
    """Ids of texts by a tokenizer that never joins words across a space or line break."""

    def __init__(self, definition: str, remembered: int = 300_000):
        self.remembered = remembered
        self.seen: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # Normalising or lower-casing splits some letters, such as \u0130, into a letter and a mark.
        split = [letter for letter in map(chr, range(sys.maxunicode + 1)) if letter.isalpha()
                 and not unicodedata.normalize("NFC", letter).lower().isalpha()]
        self.letters = rf"^[^\P{{L}}{''.join(split)}]+"
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct ``words``, and where those of each word start and how many they are."""
        plain = pc.match_substring_regex(words, self.letters + "[.,]?$")
        marks = {mark: self.tokenizer.encode(mark, add_special_tokens=False).ids[0] for mark in ".,"}
        # Plain words share the ids of their stems in lower case; a mark is a word of its own.
        stems = pc.if_else(plain, pc.ascii_lower(pc.utf8_rtrim(words, characters=".,")), words).dictionary_encode()
        stem, stems = stems.indices.to_numpy(), stems.dictionary
        known, starts, lengths = self._stem_ids(stems)
        ends = {number: pc.and_(plain, pc.ends_with(words, mark)).to_numpy(zero_copy_only=False)
                for mark, number in marks.items()}
        sizes = lengths[stem] + sum(ends.values())
        stops = np.cumsum(sizes)
        ids = np.zeros(sizes.sum(), "<u4")
        taken = np.ones(len(ids), bool)
        for number, marked in ends.items():
            ids[stops[marked] - 1] = number
            taken[stops[marked] - 1] = False
        ids[taken] = _gather(known, starts[stem], lengths[stem])
        return ids, stops - sizes, sizes

    def _stem_ids(self, stems: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``_word_ids``; encodes the stems that earlier texts did not hold, and remembers them."""
        if len(self.seen) > self.remembered:
            self.seen.clear()
        found = stems.to_pylist()
        new = [stem for stem in found if stem not in self.seen]
        made, starts, lengths = self._encode_stems(pa.array(new, pa.large_string()))
        cuts = map(slice, (4 * starts).tolist(), (4 * (starts + lengths)).tolist())
        self.seen.update(zip(new, map(made.tobytes().__getitem__, cuts)))
        ids = list(map(self.seen.__getitem__, found))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return np.frombuffer(b"".join(ids), "<u4"), np.cumsum(lengths) - lengths, lengths

    def _encode_stems(self, stems: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, lengths = np.zeros((2, len(stems)), np.int64)
        regular, signed = (pc.match_substring_regex(stems, pattern).to_numpy(zero_copy_only=False)
                           for pattern in (self.letters + SIGNS + "*$", SIGNS + "$"))
        found, total, others = [np.zeros(0, "<u4")], 0, [np.flatnonzero(~regular)]

        def keep(part: np.ndarray, ids: np.ndarray, stops: np.ndarray) -> None:
            nonlocal total
            lengths[part] = np.diff(stops, prepend=0)
            starts[part] = total + stops - lengths[part]
            found.append(ids)
            total += len(ids)

        # Words of letters are encoded as one text and split at word ends; signs behind them are one more word.
        together = np.flatnonzero(regular)
        for at in range(0, len(together), 5000):
            part = together[at:at + 5000]
            text = " ".join(stems.take(part).to_pylist())
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            stops, last = np.flatnonzero(self.ends[ids]) + 1, np.cumsum(1 + signed[part])
            if len(stops) == last[-1]:
                keep(part, ids, stops[last - 1])
            else:
                others.append(part)
        alone = np.concatenate(others)
        for at in range(0, len(alone), 5000):
            part = alone[at:at + 5000]
            made = [np.array(one.ids, "<u4") for one in self.tokenizer.encode_batch_fast(
                stems.take(part).to_pylist(), add_special_tokens=False)]
            keep(part, np.concatenate(made), np.cumsum([len(ids) for ids in made]))
        return np.concatenate(found), starts, lengths

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; each distinct word is looked up once."""
        split = pc.split_pattern(pa.array([(text or "").replace("\n", " ") for text in texts], pa.large_string()), " ")
        occurrences = split.flatten().dictionary_encode()
        known, starts, lengths = self._word_ids(occurrences.dictionary)
        words, bounds = occurrences.indices.to_numpy(), split.offsets.to_numpy()
        for low in range(0, len(texts), 200):
            part = bounds[low:low + 201]
            word = words[part[0]:part[-1]]
            ends = np.concatenate([[0], np.cumsum(lengths[word])])
            ids = _gather(known, starts[word], lengths[word]).tobytes()
            cuts = (4 * ends[part - part[0]]).tolist()
            yield from map(ids.__getitem__, map(slice, cuts, cuts[1:]))


def _by_size(texts: list[str | None], characters: int) -> Iterator[list[str | None]]:
    """``texts`` in order, in lists of at most ``characters`` or a single text."""
    part, held = [], 0
    for text in texts:
        size = len(text or "") + 1
        if part and held + size > characters:
            yield part
            part, held = [], 0
        part.append(text)
        held += size
    if part:
        yield part


_SHARED: dict[str, WordEncoder] = {}


def _worker_encoder(name: str, definition) -> WordEncoder:
    """This Python worker's encoder; it outlives a task, and so do the words it has seen."""
    if name not in _SHARED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        _SHARED.clear()
        _SHARED[name] = WordEncoder(definition.value)
    return _SHARED[name]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: its id, piece, start, length, ids_crc32.

    A document's ids end with ``end_id``, so that a null or empty text is one
    piece of one id. Only documents of more than ``capacity`` ids are cut.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def work(texts: list[str | None]) -> dict:
        out: dict = {"of": [], "piece": [], "start": [], "length": [], "ids_crc32": []}
        encoder = _worker_encoder(tokenizer_file, definition)
        for of, ids in enumerate(ids for part in _by_size(texts, 4_000_000) for ids in encoder.encode(part)):
            ids += end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at:at + 4 * capacity]
                for name, value in zip(out, (of, piece, at // 4, len(part) // 4, zlib.crc32(part))):
                    out[name].append(value)
        return out

    return map_texts(docs, id_col, text_col, {
        "piece": IntegerType(), "start": LongType(), "length": LongType(), "ids_crc32": LongType()}, work)


Packing = list[tuple[int, list[int]]]  # of each sequence: its filling and its pieces


def best_fit(lengths: list[int], pieces: list[int], packing: Packing, capacity: int) -> Packing:
    """``packing`` with ``pieces``, in their order, each where the least room remains."""
    packing = list(packing)
    room = sorted((capacity - filled, at) for at, (filled, _) in enumerate(packing) if filled < capacity)
    for piece in pieces:
        length = lengths[piece]
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, sequence = room.pop(at)
            filled, held = packing[sequence]
            packing[sequence] = (filled + length, [*held, piece])
        else:
            free, sequence = capacity, len(packing)
            packing.append((length, [piece]))
        if free > length:
            insort(room, (free - length, sequence))
    return packing


def crossover(lengths: list[int], one: Packing, other: Packing, capacity: int, chance: random.Random) -> Packing:
    """``one`` after some well-filled sequences of ``other`` have been injected."""
    good = sorted(other, key=lambda s: -s[0])[:max(1, len(other) // 2)]
    injected = [s for s in good if chance.random() < 0.5]
    taken = {piece for _, held in injected for piece in held}
    kept, displaced = [], []
    for sequence in one:
        if taken.isdisjoint(sequence[1]):
            kept.append(sequence)
        else:
            displaced += [piece for piece in sequence[1] if piece not in taken]
    worst = sorted(range(len(kept)), key=lambda at: kept[at][0])[:2 + len(kept) // 50]
    displaced += [piece for at in worst for piece in kept[at][1]]
    kept = [s for at, s in enumerate(kept) if at not in set(worst)]
    displaced.sort(key=lambda piece: -lengths[piece])
    return best_fit(lengths, displaced, injected + kept, capacity)


def fitness(packing: Packing) -> tuple[int, int]:
    """Fewer sequences first; of as many, fuller full ones."""
    return -len(packing), sum(filled * filled for filled, _ in packing)


def fewest(lengths: list[int], capacity: int) -> int:
    """A number of sequences that no packing can go below."""
    return max(-(-sum(lengths) // capacity), sum(2 * length > capacity for length in lengths))


def evolve(lengths: list[int], elites: list[Packing], capacity: int, seed: int,
           population: int = 10, patience: int = 100, enough: float = 1.0) -> Packing:
    """The best packing that an island finds from ``elites`` and fresh best-fit packings.

    It ends when no fewer sequences are possible, when they are filled to
    ``enough`` on average, or after ``patience`` generations that saved none.
    """
    chance = random.Random(seed)
    least = max(fewest(lengths, capacity), int(sum(lengths) / (enough * capacity)))
    tribe = list(elites)
    while len(tribe) < population:
        blur = 0.1 * len(tribe)
        order = sorted(range(len(lengths)), key=lambda p: -lengths[p] * (1 + blur * chance.random()))
        tribe.append(best_fit(lengths, order, [], capacity))
        if len(tribe[-1]) <= least:
            return tribe[-1]
    idle, best = 0, min(map(len, tribe))
    while idle < patience and best > least:
        tribe.sort(key=fitness, reverse=True)
        one, other = chance.sample(tribe[:max(2, population // 2 + 1)], 2)
        tribe[-1] = crossover(lengths, one, other, capacity, chance)
        idle = 0 if len(tribe[-1]) < best else idle + 1
        best = min(best, len(tribe[-1]))
    return max(tribe, key=fitness)


def _groups(packing: Packing, n: int) -> np.ndarray:
    groups = np.zeros(n, np.int32)
    for number, (_, held) in enumerate(packing):
        groups[held] = number
    return groups


def _packing(groups: np.ndarray, lengths: list[int]) -> Packing:
    packing: dict[int, tuple[int, list[int]]] = {}
    for piece, group in enumerate(groups.tolist()):
        filled, held = packing.get(group, (0, []))
        packing[group] = (filled + lengths[piece], [*held, piece])
    return list(packing.values())


def _epoch(islands: DataFrame, capacity: int, seed: int, enough: float) -> DataFrame:
    """``islands`` (block, island, pieces, lengths, elites) with the best packing of each in ``groups``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = []
            for block, island, lengths, elites in zip(*[batch.column(c).to_pylist() for c in (
                    "block", "island", "lengths", "elites")]):
                packing = evolve(lengths, [_packing(np.array(e), lengths) for e in elites], capacity,
                                 seed * 1_000_003 + block * 101 + island, enough=enough)
                best.append(_groups(packing, len(lengths)))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("block", "island", "pieces", "lengths")],
                 pa.array(best, pa.list_(pa.int32()))], ["block", "island", "pieces", "lengths", "groups"])

    kept = islands.select("block", "island", "pieces", "lengths").schema
    return islands.mapInArrow(run, kept.add("groups", ArrayType(IntegerType())))


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length", block_size: int = 2000,
         islands: int = 2, epochs: int = 2, well_filled: float = 0.995) -> DataFrame:
    """``pieces`` with ``sequence_id`` and the gapless ``offset`` in that sequence.

    ``length`` is from 1 to ``capacity``. Columns of these two names are
    replaced; all others, and repeated rows, stay as they are.
    """
    columns = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    loose = durable(pieces.select(F.struct(*columns).alias("record"), F.col(length).cast("int").alias("length")))
    done, level = [], 0
    while True:
        size = loose.agg(F.count("*").alias("pieces"), F.coalesce(F.sum("length"), F.lit(0)).alias("ids")).first()
        # A block fills several sequences, however short its pieces are.
        blocks = max(1, min(round(size.pieces / block_size), size.ids // (8 * capacity)))
        dealt = (loose.select("*", F.floor(F.rand(level) * blocks).cast("long").alias("block"))
                 .groupBy("block").agg(F.collect_list(F.struct("record", "length")).alias("pieces")))
        state = dealt.select("block", "pieces", F.col("pieces.length").alias("lengths"),
                             F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                             F.array().cast("array<array<int>>").alias("elites"))
        ring = Window.partitionBy("block")
        for epoch in range(epochs):
            if epoch:
                everyone = F.collect_list(F.struct("island", "groups")).over(ring)
                near = F.filter(everyone, lambda e: (e["island"] == F.col("island"))
                                | (e["island"] == (F.col("island") + 1) % islands))
                state = state.withColumn("elites", F.transform(near, lambda e: e["groups"]))
            # What a block leaves badly filled is packed again in the next round; the last block has none.
            state = _epoch(state, capacity, 10 * level + epoch, well_filled if blocks > 1 else 1.0)
        sequences = F.size(F.array_distinct("groups"))
        best = (state.groupBy("block").agg(F.min_by(F.struct("pieces", "groups"), sequences).alias("best"))
                .select("block", F.explode(F.arrays_zip("best.pieces", "best.groups")).alias("p")))
        group = Window.partitionBy("block", "group")
        placed = (
            best.select("block", F.col("p.groups").alias("group"), "p.pieces.*")
            .select("record", "length", "block", "group", F.sum("length").over(group).alias("filled"),
                    (F.lit(level << 54) + F.col("block") * (1 << 22) + F.col("group")).alias("sequence_id"),
                    (F.sum("length").over(group.orderBy(F.desc("length"), "record")
                                          .rowsBetween(Window.unboundedPreceding, 0))
                     - F.col("length")).alias("offset")))
        if blocks == 1:
            done.append(durable(placed.select("record", "sequence_id", "offset")))
            break
        block = Window.partitionBy("block")
        emptier = F.dense_rank().over(block.orderBy("filled", "group")) <= F.floor((F.max("group").over(block) + 1) / 2)
        ranked = durable(placed.withColumn("again", emptier & (F.col("filled") < well_filled * capacity)))
        done.append(ranked.where(~F.col("again")).select("record", "sequence_id", "offset"))
        rest = ranked.where("again").select("record", "length")
        if rest.isEmpty():
            break
        loose, level = rest, level + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("record.*", "sequence_id", F.col("offset").cast("long").alias("offset"))
