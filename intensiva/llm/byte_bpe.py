"""Byte-level BPE encoding and decoding with a rank queue over a linked list.

A pre-token starts as a linked list of bytes. Each adjacent pair that the
vocabulary can merge lies in a heap, ordered by merge rank and place. Merging
changes two neighbours, whose old entries stay behind and are skipped when they
come up. The work grows hardly faster than the length of the pre-token, also
for one of a million bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType

from intensiva.llm.tasks import map_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space beside other white space: there a pre-token can reach over the space.
_JOINED_SPACE = re.compile(r" (?:(?=\s)|(?<=\s ))")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a local file with a base64 token and a rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_by_rank(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: always the leftmost pair of the lowest rank merges next."""
    n, rank_of = len(piece), ranks.get
    after = list(range(1, n + 2))
    before = list(range(-1, n + 1))
    # Of each pair that can merge: its rank, then the place where it starts.
    pairs = [-1 if (rank := rank_of(piece[i:i + 2])) is None else rank << 40 | i for i in range(n - 1)] + [-1]
    queue = [pair for pair in pairs if pair >= 0]
    heapify(queue)
    while queue:
        pair = heappop(queue)
        start = pair & 0xFFFFFFFFFF
        if pairs[start] != pair:
            continue
        middle = after[start]
        end = after[middle]
        pairs[start] = pairs[middle] = -1
        after[start], before[end] = end, start
        if end < n and (rank := rank_of(piece[start:after[end]])) is not None:
            pairs[start] = pair = rank << 40 | start
            heappush(queue, pair)
        if start:
            left = before[start]
            if (rank := rank_of(piece[left:end])) is None:
                pairs[left] = -1
            else:
                pairs[left] = pair = rank << 40 | left
                heappush(queue, pair)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class ByteBPE:
    """Encoder and decoder for one vocabulary, with a bounded memory of seen words."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = 400_000):
        self.ranks, self.remembered = ranks, remembered
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.words: dict[str, bytes] = {}
        self.merged: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = self.merged.get(piece)
        if ids is None:
            raw = piece.encode("utf-8", "replace")
            whole = self.ranks.get(raw)
            ids = array("I", merge_by_rank(raw, self.ranks) if whole is None else [whole]).tobytes()
            if len(piece) < 40:
                if len(self.merged) >= self.remembered:
                    self.merged.clear()
                self.merged[piece] = ids
        return ids

    def _span(self, text: str) -> bytes:
        return b"".join(map(self._piece, self.pieces(text)))

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if _JOINED_SPACE.search(text):
            return self._span(text)
        first, *rest = text.split(" ")
        out, words = [self._span(first)], self.words
        for word in rest:
            ids = words.get(word)
            if ids is None:
                ids = self._span(" " + word)
                if len(word) < 40:
                    if len(words) >= self.remembered:
                        words.clear()
                    words[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I").tolist()))


_SHARED: dict[str, ByteBPE] = {}


def _worker_encoder(name: str, ranks) -> ByteBPE:
    """This Python worker's encoder; it outlives a task, and so do the words it has seen."""
    if name not in _SHARED:
        _SHARED.clear()
        _SHARED[name] = ByteBPE(ranks.value)
    return _SHARED[name]


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                     keep_ids: bool = True) -> DataFrame:
    """One row per document: its id, n_tokens, ids_sha256, decoded_sha256 and, if asked for, ids.

    ``ids`` holds little-endian unsigned 32-bit integers. Null texts count as
    empty and give no ids. The digests are of these bytes and of the text that
    they decode to. Other columns are ignored; repeated rows stay repeated.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def work(texts: list[str | None]) -> dict:
        encoder = _worker_encoder(rank_file, ranks)
        out: dict = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": [], "ids": []}
        for text in texts:
            ids = encoder.encode(text or "")
            out["n_tokens"].append(len(ids) // 4)
            out["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            if keep_ids:
                out["ids"].append(ids)
        return out

    columns = {"n_tokens": LongType(), "ids_sha256": StringType(), "decoded_sha256": StringType()}
    return map_texts(docs, id_col, text_col, columns | ({"ids": BinaryType()} if keep_ids else {}), work)
