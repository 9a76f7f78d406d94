"""Cheapest repair of damaged conversations, computed on a grammar of their turns.

Each turn becomes a symbol for its role and fault, so a conversation is a short
word over nine letters. Re-Pair finds pairs of neighbouring symbols that occur
often in all conversations and gives each a rule. For every rule a min-plus
matrix says what repairing its turns costs between any two states of a
conversation, and which edits do it; it is the product of the matrices of the
rule's two parts. A conversation then takes a few matrix products, however many
turns it has, and conversations share the matrices.

A repaired conversation is empty, or pairs of a user's and the assistant's
turn, after a system turn perhaps. Turns may be kept, given another role (cost
2) or deleted (3), and empty ones of user and assistant inserted (2). Blank and
duplicate turns have to go; a truncated turn that stays costs 1.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from intensiva.llm.storage import durable

_SPACE = " \t\n\x0b\f\r"
#: States: nothing yet, after the system turn, after a user's turn, after the assistant's turn.
_STATES = range(4)
_NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
_INSERTS = {(0, 2): 1, (1, 2): 1, (2, 3): 1, (3, 2): 1, (0, 3): 2, (1, 3): 2}
_BLOCK_BITS = 12

#: The edits of a matrix entry: letters, or two ropes one after the other.
Rope = str | tuple["Rope", "Rope"]
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def letters(rope: Rope) -> str:
    """The edits in ``rope`` as one text: K keep, R change the role, D delete, I insert."""
    found, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            found.append(part)
        else:
            left += (part[1], part[0])
    return "".join(found)


def _better(one: tuple[int, Rope] | None, other: tuple[int, Rope]) -> tuple[int, Rope]:
    """The cheaper entry; of equal ones that whose letters come first."""
    if one is None or other[0] < one[0]:
        return other
    return other if other[0] == one[0] and letters(other[1]) < letters(one[1]) else one


def product(left: Matrix, right: Matrix) -> Matrix:
    """What ``left`` and then ``right`` cost between any two states."""
    made: Matrix = {}
    for (start, middle), (cost, edits) in left.items():
        for (begin, end), (more, others) in right.items():
            if begin == middle:
                made[start, end] = _better(made.get((start, end)), (cost + more, (edits, others)))
    return made


def turn_matrix(symbol: str) -> Matrix:
    """The matrix of one turn: s, u, a or o for its role, upper-case if truncated, or x if it has to go."""
    inserted: Matrix = {(state, state): (0, "") for state in _STATES}
    inserted |= {ends: (2 * n, "I" * n) for ends, n in _INSERTS.items()}
    edited: Matrix = {(state, state): (3, "D") for state in _STATES}
    if symbol != "x":
        for role, steps in _NEXT.items():
            kept = role == symbol.lower()
            for start, end in steps.items():
                if kept or role != "s":
                    entry = (symbol.isupper() + 2 * (not kept), "K" if kept else "R")
                    edited[start, end] = _better(edited.get((start, end)), entry)
    return product(inserted, edited)


#: What is missing at the end of a conversation.
_END: Matrix = {(0, 0): (0, ""), (1, 0): (4, "II"), (2, 0): (2, "I"), (3, 0): (0, "")}


class Grammar:
    """Rules for pairs of symbols, each with its matrix; ``rules`` are pairs in the order they were found."""

    def __init__(self, rules: list[str]):
        self.rules = {pair: chr(0x100 + number) for number, pair in enumerate(rules)}
        self.matrices = {symbol: turn_matrix(symbol) for symbol in "suaoSUAOx"}
        for pair, symbol in self.rules.items():
            self.matrices[symbol] = product(self.matrices[pair[0]], self.matrices[pair[1]])
        self.words: dict[str, Matrix] = {}

    def of_turns(self, turns: str) -> Matrix:
        """The matrix of a sequence of turns; those met before are remembered."""
        if turns not in self.words:
            if len(self.words) > 20_000:
                self.words.clear()
            word = turns
            for pair, symbol in self.rules.items():
                word = word.replace(pair, symbol)
            self.words[turns] = joined([self.matrices[symbol] for symbol in word])
        return self.words[turns]


def joined(parts: list[Matrix]) -> Matrix:
    """The product of ``parts``, which are multiplied in neighbouring pairs to keep ropes shallow."""
    while len(parts) > 1:
        parts = [product(*parts[at:at + 2]) if at + 1 < len(parts) else parts[at] for at in range(0, len(parts), 2)]
    return parts[0]


def learn_rules(turns: DataFrame, rounds: int = 6, per_round: int = 12) -> list[str]:
    """The most frequent neighbouring pairs of symbols in ``turns`` (symbols), rule after rule.

    A round makes rules of the most frequent pairs that share no symbol. What
    the rules leave over costs time only, so their number can stay small.
    """
    words = durable(turns.groupBy("symbols").agg(F.count(F.lit(1)).alias("n")))
    rules: list[str] = []
    for _ in range(rounds):
        places = F.sequence(F.lit(1), F.length("symbols") - 1)
        pairs = (words.where(F.length("symbols") > 1)
                 .select("n", F.explode(F.transform(places, lambda at: F.substring("symbols", at, F.lit(2)))).alias("pair"))
                 .groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1")
                 .orderBy(F.desc("n"), "pair").limit(4 * per_round).collect())
        taken: set[str] = set()
        symbols = F.col("symbols")
        for row in pairs:
            if taken.isdisjoint(row.pair) and len(taken) < 2 * per_round:
                taken |= set(row.pair)
                symbols = F.replace(symbols, F.lit(row.pair), F.lit(chr(0x100 + len(rules))))
                rules.append(row.pair)
        if not taken:
            break
        words = durable(words.select(symbols.alias("symbols"), "n"))
    return rules


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` (id, turn, role, text) with ``place``, a number that rises with id, turn, role and text.

    Null turns come first. Ranges of this order are spread over the tasks, so
    that a conversation of any length is shared between them.
    """
    # A named number of ranges keeps small neighbours from being merged.
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["id", "turn", "role", "text"]
    return durable(turns.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()))


def turn_blocks(placed: DataFrame) -> DataFrame:
    """Up to 4096 neighbouring turns of a conversation as one row: id, place, symbols, faults.

    Both texts have a letter per turn. A turn's fault is b if it is blank, d if
    its role and text came earlier, t if it does not end like a sentence, else -.
    """
    spoken = F.rtrim("text", F.lit(_SPACE))
    marked = placed.select("id", "role", "place", F.md5("text").alias("digest"), (spoken == "").alias("blank"),
                           (~F.right(spoken, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    firsts = (marked.where("not blank").groupBy(F.col("id").alias("_id"), F.col("role").alias("_role"), F.col("digest").alias("_digest"))
              .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    fault = (F.when(F.col("blank"), "b").when(F.col("place") > F.col("first"), "d")
             .when(F.col("cut"), "t").otherwise("-"))
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    known = (marked.join(firsts, F.col("id").eqNullSafe(F.col("_id")) & (F.col("role") == F.col("_role"))
                         & (F.col("digest") == F.col("_digest")), "left").withColumn("fault", fault))
    symbol = F.when(F.col("fault").isin("b", "d"), "x").when(F.col("fault") == "t", F.upper(role)).otherwise(role)
    turns = F.sort_array(F.collect_list(F.struct("place", symbol.alias("symbol"), "fault")))
    return (known.groupBy("id", F.shiftright("place", _BLOCK_BITS).alias("place")).agg(turns.alias("turns"))
            .select("id", "place", F.array_join("turns.symbol", "").alias("symbols"),
                    F.array_join("turns.fault", "").alias("faults")))


class _Conversation:
    """Counts and repairs one conversation while its blocks and then its turns pass in order."""

    def __init__(self, key, grammar: Grammar):
        self.key, self.grammar = key, grammar
        self.blocks: list[Matrix] = []
        self.faults = {"b": 0, "d": 0, "t": 0}
        self.audit: str | None = None
        self.cost = self.at = self.illegal = self.turns = self.state = 0
        self.role = self.first = self.turn = None
        self.digest, self.started = hashlib.sha256(), False

    def count(self, symbols: str, faults: str) -> None:
        self.blocks.append(self.grammar.of_turns(symbols))
        for fault in self.faults:
            self.faults[fault] += faults.count(fault)

    def decide(self) -> None:
        """Chooses the edits, once all blocks have come."""
        if self.audit is None:
            self.cost, edits = product(joined(self.blocks), _END)[0, 0] if self.blocks else (0, "")
            self.audit = letters(edits)

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) * self.started}{role}:{text}".encode("utf-8", "replace"))
        self.started = True
        self.state = _NEXT[role[0]][self.state]

    def insert(self) -> None:
        """Writes the turns that the edits insert at this place."""
        while self.audit[self.at:self.at + 1] == "I":
            self.write("assistant" if self.state == 2 else "user", "")
            self.at += 1

    def read(self, turn: int | None, role: str, text: str) -> None:
        self.decide()
        self.illegal += self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au")
        self.role = role
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            self.write(role if edit == "K" else "assistant" if self.state == 2 else "user", text)

    def result(self) -> tuple:
        self.decide()
        self.insert()
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.turns
        return (self.key, gaps, *self.faults.values(), self.illegal, self.cost, self.audit, self.digest.hexdigest())


def repair(turns: DataFrame, conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation in ``conversations`` or ``turns``: its faults and its cheapest repair.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault;
    ``illegal`` counts neighbours whose roles cannot follow each other.
    ``audit`` has a letter per edit (see ``letters``), of equally cheap repairs
    the one that comes first, and ``repaired_sha256`` is the digest of the
    repaired ``role:text`` lines. Null roles and texts count as one space. A
    conversation without turns has zeros, no edits and the digest of an empty
    text. Other columns are ignored.
    """
    known = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                         F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    placed = in_order(known)
    blocks = durable(turn_blocks(placed))
    grammar = Grammar(learn_rules(blocks))
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def finish(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done))
        kinds = [id_type, *[pa.int64()] * len(names), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          [id_col, *names, "audit", "repaired_sha256"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for key, part, _, symbols, faults, turn, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if current is None or current.key != key:
                    if current:
                        done.append(current.result())
                    current = _Conversation(key, grammar)
                if part == 1:
                    current.count(symbols, faults)
                elif part == 2:
                    current.read(turn, role, text)
            if done:
                yield finish(done)
                done = []
        if current:
            yield finish([current.result()])

    everyone = conversations.select(F.col(id_col).alias("id")).distinct().withColumn("part", F.lit(0))
    stream = (everyone.unionByName(blocks.withColumn("part", F.lit(1)), allowMissingColumns=True)
              .unionByName(placed.withColumn("part", F.lit(2)), allowMissingColumns=True)
              .select("id", "part", "place", "symbols", "faults", "turn", "role", "text")
              .repartition("id").sortWithinPartitions("id", "part", "place"))
    id_type = to_arrow_type(stream.schema["id"].dataType)
    schema = conversations.select(id_col).schema
    for name in names:
        schema = schema.add(name, "long")
    return stream.mapInArrow(run, schema.add("audit", "string").add("repaired_sha256", "string"))
