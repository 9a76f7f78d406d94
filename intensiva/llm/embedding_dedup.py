"""Near-duplicate embeddings by product quantisation with an exact cosine at the end.

Vectors of unit length lie in inverted lists around coarse centres; what a
centre leaves over is stored as one code per subspace. Lists are kept in blocks
of bounded size. Each pair of blocks whose lists may hold neighbours meets once:
one side's vectors are multiplied with the coded vectors of the other, and the
survivors are compared exactly. The error of each code is known, so the codes
never reject a true neighbour. Blocks meet where they are read, without a
shuffle, so the disk space grows in proportion to the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType, StructField, StructType

from intensiva.llm.graphs import connected_components, local_roots
from intensiva.llm.storage import durable
from intensiva.llm.tasks import side_by_side, whole_groups

#: About how many vectors a block holds.
BLOCK = 8000
_COLUMNS = ["ids", "n", "vectors", "codes", "error"]  # of a block
_HASHES = ["hash", "second_hash"]


def _centres(points: np.ndarray, k: int, rounds: int, seed: int) -> np.ndarray:
    """At most ``k`` centres of ``points`` by Lloyd's method."""
    centres = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[:k]
    for _ in range(rounds):
        nearest = np.concatenate([(points[at:at + BLOCK] @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
                                  for at in range(0, len(points), BLOCK)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


class Quantiser:
    """Coarse centres and subspace codebooks, fitted on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int, width: int = 8, rounds: int = 6):
        self.centres = _centres(sample, lists, rounds, 1)
        squares = (self.centres ** 2).sum(1)
        self.apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * self.centres @ self.centres.T, 0))
        own = np.concatenate([self.scores(sample[at:at + BLOCK]).argmax(1) for at in range(0, len(sample), BLOCK)])
        rest = sample - self.centres[own]
        self.parts = np.array_split(np.arange(sample.shape[1]), max(1, sample.shape[1] // width))
        self.books = [_centres(rest[:, part], 256, rounds, 2) for part in self.parts]

    def scores(self, units: np.ndarray) -> np.ndarray:
        """Of each vector and centre; the highest belongs to the nearest centre."""
        return units @ self.centres.T - (self.centres ** 2).sum(1) / 2

    def encode(self, units: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of what the lists' centres leave over, and the length of the error of each."""
        rest = units - self.centres[lists]
        codes = np.stack([(rest[:, part] @ book.T - (book ** 2).sum(1) / 2).argmax(1)
                          for part, book in zip(self.parts, self.books)], 1)
        for at, (part, book) in enumerate(zip(self.parts, self.books)):
            rest[:, part] -= book[codes[:, at]]
        return codes.astype(np.uint8), np.sqrt((rest ** 2).sum(1))

    def decode(self, codes: np.ndarray, centre: int) -> np.ndarray:
        """The vectors that ``codes`` stand for in the list of ``centre``."""
        vectors = np.tile(self.centres[centre], (len(codes), 1))
        for at, (part, book) in enumerate(zip(self.parts, self.books)):
            vectors[:, part] += book[codes[:, at]]
        return vectors

    def probes(self, units: np.ndarray, threshold: float) -> np.ndarray:
        """For each vector and list, whether the list may hold a vector that is near enough.

        A neighbour at the threshold differs by a vector of known length. The
        list is left out only where even one that points straight at its centre
        would be too short to get there.
        """
        scores = self.scores(units)
        own = scores.argmax(1)
        lead = scores[np.arange(len(units)), own][:, None] - scores
        return lead <= np.sqrt(2 - 2 * threshold) * self.apart[own] + 1e-7


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def _routed(nodes: DataFrame, quantiser) -> DataFrame:
    """``nodes`` with the list that each vector belongs to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [quantiser.value.scores(_units(_matrix(batch.slice(at, 2000).column("vector")))).argmax(1)
                   for at in range(0, batch.num_rows, 2000)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(own or [np.zeros(0, np.int64)]), pa.int64())],
                [*batch.schema.names, "list"])

    return nodes.mapInArrow(run, StructType([*nodes.schema, StructField("list", LongType())]))


def _packed(quantiser, threshold: float):
    """One row per block: its key and list, the lists near its vectors, and all its columns as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            keys = table.column("key").to_numpy()
            edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            for low, high in zip(edges, np.append(edges[1:], len(keys))):
                part = table.slice(low, high - low)
                own, vectors = part.column("list").to_numpy(), _matrix(part.column("vector"))
                codes, error, near = [], [], np.zeros(len(quantiser.value.centres), bool)
                for at in range(0, len(own), 2000):
                    units = _units(vectors[at:at + 2000])
                    coded, off = quantiser.value.encode(units, own[at:at + 2000])
                    codes.append(coded)
                    error.append(off)
                    near |= quantiser.value.probes(units, threshold).any(0)
                columns = [part.column("id").to_numpy(), part.column("n").to_numpy(), vectors,
                           np.concatenate(codes), np.concatenate(error)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[low]]), pa.array([own[0]]), pa.array([np.flatnonzero(near)], pa.list_(pa.int64())),
                     *[pa.array([column.tobytes()], pa.binary()) for column in columns]],
                    ["key", "list", "near", *_COLUMNS])

    return run


def _compared(quantiser, threshold: float, kind: type):
    """Work on pairs of blocks: counts of linked vectors (a, null, n) and links (a, b, 0)."""
    reach = np.sqrt(2 - 2 * threshold) + 1e-6

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = quantiser.value
        size = model.centres.shape[1]
        for pair in (batch.slice(at, 1) for batch in batches for at in range(batch.num_rows)):
            def column(name: str, of: type) -> np.ndarray:
                return np.frombuffer(pair.column(name)[0].as_buffer(), of)

            same = pair.column("key")[0] == pair.column("other_key")[0]
            ids, other_ids = column("ids", np.int64), column("other_ids", np.int64)
            n, other_n = column("n", np.int64), column("other_n", np.int64)
            units = _units(column("vectors", kind).reshape(len(ids), -1))
            other = units if same else _units(column("other_vectors", kind).reshape(len(other_ids), -1))
            centre = pair.column("other_list")[0].as_py()
            coded = model.decode(column("other_codes", np.uint8).reshape(len(other_ids), -1), centre)
            # A neighbour is at most so far from the coded vector; the products below are in single precision.
            least = (1 + (coded ** 2).sum(1) - (reach + column("other_error", np.float64)) ** 2) / 2 - 1e-6 - size * 2.0 ** -23
            coded, least = coded.astype(np.float32).T, least.astype(np.float32)
            asking = np.concatenate([np.flatnonzero(model.probes(units[at:at + 2000], threshold)[:, centre]) + at
                                     for at in range(0, len(units), 2000)])
            linked, other_linked = np.zeros(len(ids)), np.zeros(len(other_ids))
            # Places in this block, then those in the other one.
            shift = 0 if same else len(ids)
            root = np.arange(shift + len(other_ids))
            for at in range(0, len(asking), 500):
                asked = asking[at:at + 500]
                query, member = np.divmod(np.flatnonzero(units[asked].astype(np.float32) @ coded >= least), len(other_ids))
                query = asked[query]
                step = max(1, 4_000_000 // size)
                cosine = np.concatenate([np.einsum("ij,ij->i", units[query[i:i + step]], other[member[i:i + step]])
                                         for i in range(0, len(query), step)] or [np.zeros(0)])
                true = (cosine >= threshold) & (ids[query] != other_ids[member])
                query, member = query[true], member[true]
                if not len(query):
                    continue
                linked += np.bincount(query, other_n[member], len(ids))
                if not same:
                    other_linked += np.bincount(member, n[query], len(other_ids))
                root = local_roots(len(root), np.append(query, np.arange(len(root))), np.append(member + shift, root))
            if not same:
                ids, linked = np.append(ids, other_ids), np.append(linked, other_linked)
            counted, joined = np.flatnonzero(linked), np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(ids[counted], ids[joined])),
                 pa.array([None] * len(counted) + ids[root[joined]].tolist(), pa.int64()),
                 pa.array(np.append(linked[counted], np.zeros(len(joined))).astype(np.int64))], ["a", "b", "n"])

    return run


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _found(nodes: DataFrame, threshold: float, sample_size: int) -> DataFrame:
    """Links between ``nodes`` (id, n, vector), whose vectors are equally long, as ``_searched`` tells them."""
    drawn = nodes.orderBy(F.xxhash64("id"), "id").limit(sample_size).select("vector").toArrow()
    lists = int(np.clip(nodes.count() / BLOCK, 1, 4096))
    quantiser = nodes.sparkSession.sparkContext.broadcast(Quantiser(_units(_matrix(drawn.column("vector"))), lists))

    routed = _routed(nodes.select("id", "n", "vector"), quantiser)
    # There are at most 4096 lists.
    sizes = F.broadcast(routed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("parts")))
    keyed = routed.join(sizes, "list").select(
        (F.col("list") * (1 << 32) + F.pmod(F.xxhash64("id"), "parts")).alias("key"), "list", "id", "n", "vector")
    columns = ", ".join(f"{name} binary" for name in _COLUMNS)
    blocks = durable(side_by_side(keyed).mapInArrow(
        _packed(quantiser, threshold), f"key long, list long, near array<long>, {columns}"))
    # Each partition of blocks meets each other one in a task of its own.
    blocks = blocks.coalesce(max(8, lists))
    others = blocks.drop("near").select(*[F.col(c).alias(f"other_{c}") for c in blocks.columns if c != "near"])
    meeting = blocks.join(others.hint("shuffle_replicate_nl"),
                          (F.col("key") <= F.col("other_key")) & F.array_contains("near", F.col("other_list")))
    kind = np.float32 if nodes.schema["vector"].dataType.elementType == FloatType() else np.float64
    return durable(meeting.drop("near").mapInArrow(_compared(quantiser, threshold, kind), "a long, b long, n long"))


def near_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9,
                 sample_size: int = 20_000) -> DataFrame:
    """One row per vector: the id, n_links, component_id, kept.

    Ids are whole numbers. Vectors with a cosine of ``threshold`` or more are
    linked; ``n_links`` counts the others that a vector is linked with,
    ``component_id`` is the smallest id that links lead to, and that vector is
    kept. Vectors that are null, empty, zero or not finite are linked with
    nothing. Vectors of different lengths have no cosine; each length is
    searched by itself. Its quantiser is fitted on at most ``sample_size``
    distinct vectors; all vectors are indexed and searched.
    """
    vector = F.col(vector_col)
    if rows.schema[vector_col].dataType not in (ArrayType(FloatType()), ArrayType(FloatType(), False)):
        vector = vector.cast("array<double>")
    # Equal vectors are told by two 64-bit hashes, so that only one row of each carries its vector on.
    given = rows.select(F.col(id_col).cast("long").alias("id"), F.when(_usable(vector), vector).alias("vector")).select(
        "id", "vector", *[F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(salt), "vector")).alias(name)
                          for salt, name in enumerate(_HASHES)])
    nodes = durable(given.where("vector is not null").groupBy(*_HASHES)
                    .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"), F.first("vector").alias("vector")))
    lengths = nodes.groupBy(F.size("vector").alias("size")).count().where("count > 1").orderBy("size").collect()
    found = nodes.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0).cast("long").alias("n")).limit(0)
    for length in lengths:
        found = found.union(_found(nodes.where(F.size("vector") == length.size), threshold, sample_size))
    counts = found.where("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("links"))
    components = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "first")
    copies = (nodes.select(*_HASHES, F.col("id").alias("first"), "n")
              .join(counts, "first", "left").join(components, "first", "left"))
    component = F.coalesce("component", "first", "id")
    return (given.drop("vector").join(copies, _HASHES, "left")
            .select(F.col("id").alias(id_col), (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("n") - 1, F.lit(0)))
                    .cast("long").alias("n_links"), component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))
