"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Two permutations make a whole signature: the first scatters a document's
shingles over a circle, the second ranks the places of that circle, and
coordinate k is the lowest rank after a turn by k places. Equal bands of the
signatures put documents into buckets. Documents of a bucket whose signatures
look alike form clusters, and inside a cluster the full shingle sets decide.
Copies with equal sets are represented by one of them from the start. Neither
buckets nor clusters emit their pairs, only a link per document.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType
from pyspark.sql.window import Window

from intensiva.llm.graphs import connected_components, local_roots
from intensiva.llm.storage import durable
from intensiva.llm.tasks import map_texts, pair_blocks, side_by_side, whole_groups

WIDTH = 5
PERCENT = 75
BANDS, ROWS = 40, 5
PLACES = 1 << 20
#: Signatures that agree less than this differ in similarity from PERCENT by five standard deviations.
ALIKE = 0.6
BLOCK = 2000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ numbers >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ numbers >> np.uint64(32)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word sequences of a text.

    Words are what ASCII white space separates, with A to Z lower-cased. A text
    of fewer than ``WIDTH`` words has one sequence, one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WIDTH, len(words))
    if not width:
        return hashed
    total = np.full(len(words) - width + 1, width, np.uint64)
    for place in range(width):
        total += _mixed(hashed[place:len(words) - width + 1 + place] * _ODD[place])
        total *= _ODD[1]
    return np.unique(_mixed(total))


@functools.lru_cache(1)
def _turns() -> np.ndarray:
    """Row p: the ranks of the places from p on around the circle, one for each coordinate."""
    ranks = np.random.default_rng(11).permutation(PLACES).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.append(ranks, ranks[:BANDS * ROWS - 1]), BANDS * ROWS)


def signature(hashes: np.ndarray) -> np.ndarray:
    """All coordinates of the MinHash signature of a non-empty set."""
    places = (_mixed(hashes * _ODD[2]) >> np.uint64(44)).astype(np.int64)
    lowest = np.full(BANDS * ROWS, PLACES, np.uint32)
    for at in range(0, len(places), 1000):
        np.minimum(lowest, _turns()[places[at:at + 1000]].min(0), out=lowest)
    return lowest


def _sketches(texts: list[str | None]) -> dict:
    out: dict = {"n_shingles": [], "content": [], "bands": [], "signature": []}
    for text in texts:
        hashes = shingles(text)
        out["n_shingles"].append(len(hashes))
        if not len(hashes):
            out["content"].append(None), out["bands"].append(None), out["signature"].append(None)
            continue
        lowest = signature(hashes)
        bands = (lowest.reshape(BANDS, ROWS).astype(np.uint64) * _ODD).sum(1) + np.arange(BANDS, dtype=np.uint64)
        out["content"].append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
        out["bands"].append(_mixed(bands).view(np.int64))
        out["signature"].append(lowest.astype(np.uint8).tobytes())
    return out


def _stars(ids: np.ndarray, one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """A link from each node to the smallest that it is connected with; ids are sorted."""
    root = local_roots(len(ids), one, other)
    linked = np.flatnonzero(root != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked], pa.int64()), pa.array(ids[root[linked]], pa.int64())],
                                      ["a", "b"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between rows (key, id, signature) of one key whose signatures agree."""
    for table in whole_groups(batches):
        keys = table.column("key").to_numpy()
        ids, node = np.unique(table.column("id").to_numpy(), return_inverse=True)
        marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(keys), -1)
        one, other = [], []
        for gap in range(1, len(keys)):
            first = np.flatnonzero(keys[gap:] == keys[:-gap])
            if not len(first):
                break
            first = first[(marks[first] == marks[first + gap]).sum(1) >= ALIKE * BANDS * ROWS]
            one.append(node[first])
            other.append(node[first + gap])
        if one:
            yield _stars(ids, np.concatenate(one), np.concatenate(other))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between rows (key, id, hashes) of one key whose full sets are similar enough."""
    for table in whole_groups(batches):
        keys = table.column("key").to_numpy()
        edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        for low, high in zip(edges, np.append(edges[1:], len(keys))):
            part = table.slice(low, high - low)
            ids, node = np.unique(part.column("id").to_numpy(), return_inverse=True)
            sets = [np.frombuffer(s, np.uint64) for s in part.column("hashes").to_pylist()]
            sizes = np.array([len(s) for s in sets])
            values, code = np.unique(np.concatenate(sets), return_inverse=True)
            holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(code, kind="stable")]
            first = np.append(0, np.cumsum(np.bincount(code, minlength=len(values))))
            one, other = [], []
            for at, mine in enumerate(np.split(code, np.cumsum(sizes)[:-1])):
                count = first[mine + 1] - first[mine]
                places = np.arange(count.sum()) + np.repeat(first[mine] - np.cumsum(count) + count, count)
                common = np.bincount(holders[places], minlength=len(sets))
                near = np.flatnonzero(100 * common >= PERCENT * (sizes + sizes[at] - common))
                one.append(np.full(len(near), node[at]))
                other.append(node[near])
            yield _stars(ids, np.concatenate(one), np.concatenate(other))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, n_shingles, component_id, kept.

    Ids are whole numbers. Two documents are linked if their sets of five-word
    shingles have a Jaccard similarity of 0.75 or more; ``component_id`` is the
    smallest id that links lead to, and the document with that id is kept.
    Texts that are null or without words are linked with nothing. Rows that
    repeat an id count as one document. Other columns are ignored.
    """
    sketches = durable(map_texts(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text",
        {"n_shingles": LongType(), "content": BinaryType(), "bands": ArrayType(LongType()),
         "signature": BinaryType()}, _sketches))
    copies = (sketches.where("content is not null").groupBy("content", "n_shingles")
              .agg(F.min("id").alias("first")))
    firsts = sketches.join(copies.select("content", F.col("first").alias("id")), ["content", "id"], "left_semi")

    rows = Window.partitionBy("band")
    buckets = (firsts.select("id", F.explode("bands").alias("band")).distinct()
               .withColumn("n", F.count(F.lit(1)).over(rows)).where("n > 1"))
    looks = firsts.select("id", "signature").dropDuplicates(["id"])
    meeting = side_by_side(pair_blocks(buckets, "band", F.col("n") / BLOCK, "id").select("key", "id").join(looks, "id"))
    clusters = connected_components(meeting.mapInArrow(_alike, "a long, b long"))

    def full_sets(texts: list[str | None]) -> dict:
        return {"hashes": [shingles(text).tobytes() for text in texts]}

    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text")).join(clusters, "node").select(
        F.struct("node", "component").alias("of"), "text")
    sets = map_texts(texts, "of", "text", {"hashes": BinaryType()}, full_sets).select(
        F.col("of.node").alias("id"), "of.component", "hashes")
    sizes = (firsts.select(F.col("id").alias("node"), "n_shingles").join(clusters, "node").groupBy("component")
             .agg((F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / 2_000_000)).alias("blocks")))
    meeting = side_by_side(pair_blocks(sets.join(sizes, "component"), "component", F.col("blocks"), "id")
                           .select("key", "id", "hashes"))
    found = connected_components(meeting.mapInArrow(_similar, "a long, b long"))

    component = F.coalesce("component", "first", "id")
    return (sketches.select("id", "n_shingles", "content").join(copies.drop("n_shingles"), "content", "left")
            .join(found.withColumnRenamed("node", "first"), "first", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns as they were."""
    dropped = near_groups(docs, id_col, text_col).where(~F.col("kept")).select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
