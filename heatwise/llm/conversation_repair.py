"""Repairs the turn structure of conversations with the cheapest edits.

After the repair, a conversation has at most one system turn, first, and then user and assistant
turns in alternation, ending with the assistant: ``(s?(ua)+)?`` in role initials, or nothing. Each
turn is kept, given another role or deleted, and empty turns may be inserted; ``COSTS`` has the
prices. Blank turns and repeated ones must be deleted, and keeping a truncated turn costs extra.

Finding the cheapest edits is a Viterbi search over four states, from the last turn to the first.
A conversation may be very long, so it is searched in chunks at the same time:

1. Each chunk starts from a guess of the costs behind it. In this kind of search the costs that two
   guesses lead to soon differ by a constant only, and a constant doesn't change which edits are
   best.
2. Fix-up passes compare each chunk's guess with what the next chunk found, and search again where
   they differ by more than a constant, until none does.
3. The state in which each chunk begins is passed on from chunk to chunk, and each traces its edits
   forward, taking the first letter by ASCII among equally cheap ones.

The search reads one letter per turn, not the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwise.session import stored

CHUNK_BITS = 16  # a chunk has up to 2 ** CHUNK_BITS turns
SPACE = " \t\n\v\f\r"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}  # keep, rerole to user or assistant, delete, insert
TRUNCATED = 5  # added to K and R for a truncated turn

# A turn's letter is chr(65 + 4 * role + fault).
ROLES = ("s", "u", "a")  # any other initial comes last
# Faults: 0 none, 1 truncated, 2 duplicate, 3 blank.
LETTERS = "ABCDEFGHIJKLMNOP"
LEGAL = {(0, 1), (1, 2), (2, 1)}

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
KEPT = ({0: 1}, {0: 2, 1: 2, 3: 2}, {2: 3}, {})  # the state after keeping a turn, by its role
WANTED = (2, 2, 3, 2)  # the state after the user or assistant turn that may follow
AT_END = (0, 10, 5, 0)  # inserts still needed
Costs = tuple[int, ...]


class Search:
    """The steps of the search, remembered: few costs occur once a constant is taken off."""

    def __init__(self):
        self.before, self.edits = {}, {}

    def _options(self, behind: Costs, letter: str, state: int) -> dict[str, tuple[int, int]]:
        """The edits of a turn, as cost to the end and state after it."""
        role, fault = divmod(ord(letter) - 65, 4)
        options = {"D": (COSTS["D"] + behind[state], state)}
        if fault < 2:
            extra = TRUNCATED * fault
            options["R"] = (COSTS["R"] + extra + behind[WANTED[state]], WANTED[state])
            if state in KEPT[role]:
                options["K"] = (COSTS["K"] + extra + behind[KEPT[role][state]], KEPT[role][state])
        return options

    def _costs(self, behind: Costs, letter: str) -> Costs:
        """Costs to the end from each state before a turn, given those behind it."""
        own = [min(cost for cost, _ in self._options(behind, letter, s).values()) for s in range(4)]
        one = [COSTS["I"] + own[WANTED[s]] for s in range(4)]
        two = [COSTS["I"] + one[WANTED[s]] for s in range(4)]
        return tuple(map(min, own, one, two))

    def back(self, letters: str, behind: Costs) -> list[Costs]:
        """Costs behind every turn and, last, before the first, less a constant each."""
        out = [behind]
        for letter in reversed(letters):
            found = self.before.get((behind, letter))
            if found is None:
                costs = self._costs(behind, letter)
                found = self.before[behind, letter] = tuple(c - min(costs) for c in costs)
            out.append(behind := found)
        return out

    def edit(self, behind: Costs, letter: str, state: int) -> tuple[str, int]:
        """The best edits up to a turn, inserts before it included, and the state after it."""
        found = self.edits.get((behind, letter, state))
        if found is None:
            costs, text, at = self._costs(behind, letter), "", state
            while True:
                options = self._options(behind, letter, at)
                options["I"] = (COSTS["I"] + costs[WANTED[at]], WANTED[at])
                best = min(edit for edit, (cost, _) in options.items() if cost == costs[at])
                text, at = text + best, options[best][1]
                if best != "I":
                    break
            found = self.edits[behind, letter, state] = (text, at)
        return found

    def trace(self, letters: str, behind: Costs, state: int, last: bool) -> tuple[list[str], int]:
        """The edits of each turn from ``state`` on, and the state after them. The ``last`` turn of a
        conversation also has the inserts that the end still needs."""
        edits = []
        for letter, costs in zip(letters, reversed(self.back(letters, behind)[:-1])):
            text, state = self.edit(costs, letter, state)
            edits.append(text)
        while last and AT_END[state]:
            edits[-1] += "I"
            state = WANTED[state]
        return edits, state


def edited(edits: str, state: int, role: str, text: str) -> tuple[list[tuple[str, str]], int]:
    """The turns (role, text) that the edits of one turn leave, and the state after them."""
    out = []
    for edit in edits:
        if edit == "K":
            state = KEPT[ROLES.index(role[0])][state]
            out.append((role, text))
        elif edit != "D":
            state = WANTED[state]
            out.append(("user" if state == 2 else "assistant", "" if edit == "I" else text))
    return out, state


def _letters(turns: DataFrame) -> DataFrame:
    """One row per chunk of a conversation: conv, chunk and a letter per turn."""
    text = F.rtrim(F.col("text"), F.lit(SPACE))
    same = turns.select("conv", "place", F.xxhash64("role", "text").alias("said"))
    first = same.groupBy("conv", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), 3).when(F.col("first").isNull(), 2).when(F.col("open"), 1).otherwise(0)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rows = turns.select("conv", "chunk", "place", role.alias("role"), (text == "").alias("blank"), (~F.substring(text, -1, 1).isin(*".!?")).alias("open"))
    rows = rows.join(first, "place", "left").select("conv", "chunk", "place", F.substring(F.lit(LETTERS), F.col("role") * 4 + fault + 1, F.lit(1)).alias("letter"))
    in_order = F.sort_array(F.collect_list(F.struct("place", "letter")))
    return rows.groupBy("conv", "chunk").agg(F.array_join(F.transform(in_order, lambda x: x.letter), "").alias("letters"))


def _with(rows: DataFrame, columns: str, compute: Callable[[Search, dict], tuple]) -> DataFrame:
    """Adds ``columns``, which ``compute`` gives for each row."""
    new = T.StructType.fromDDL(columns)
    kinds = [{"int": pa.int32(), "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string())}[f.dataType.simpleString()] for f in new]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search()
        for batch in batches:
            found = [compute(search, row) for row in batch.to_pylist()]
            more = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, *new.names])

    return rows.mapInArrow(added, T.StructType([*rows.schema, *new]))


def _searched(chunks: DataFrame) -> DataFrame:
    """Adds to each chunk the costs ``behind`` and ``before`` it, each less a constant."""
    end = F.array(*map(F.lit, AT_END))
    following = Window.partitionBy("conv").orderBy("chunk")

    def search(steps: Search, row: dict) -> tuple[list[int]]:
        return (list(steps.back(row["letters"], tuple(row["behind"]))[-1]),)

    found = stored(_with(chunks.withColumn("behind", end), "before array<int>", search), "chunk-costs")
    while True:
        found = found.withColumn("next", F.coalesce(F.lead("before").over(following), end))
        if not found.where("next <> behind").head(1):
            return found.drop("next")
        right = found.where("next = behind").drop("next")
        again = found.where("next <> behind").select("conv", "chunk", "letters", F.col("next").alias("behind"))
        found = stored(right.unionByName(_with(again, "before array<int>", search)), "chunk-costs")


def _traced(chunks: DataFrame) -> DataFrame:
    """Adds ``edits``, those of each turn of the chunk, and ``role``, that of the turn before it."""

    def ends(steps: Search, row: dict) -> tuple[list[int]]:
        return ([steps.trace(row["letters"], tuple(row["behind"]), state, False)[1] for state in range(4)],)

    def begin(_, row: dict) -> tuple[list[int], list[int]]:
        states, roles = [0], [-1]
        for chunk in row["chunks"]:
            states.append(chunk["ends"][states[-1]])
            roles.append((ord(chunk["final"]) - 65) // 4)
        return states[:-1], roles[:-1]

    def trace(steps: Search, row: dict) -> tuple[list[str]]:
        return (steps.trace(row["letters"], tuple(row["behind"]), row["state"], row["last"])[0],)

    count = F.count("*").over(Window.partitionBy("conv"))
    chunks = chunks.withColumn("chunks", count)
    # Most conversations are one chunk, which begins in state 0.
    single = chunks.where("chunks = 1").select("conv", "chunk", "letters", "behind", F.lit(0).alias("state"), F.lit(-1).alias("role"), F.lit(True).alias("last"))
    several = chunks.where("chunks > 1").drop("chunks")
    passed = _with(several, "ends array<int>", ends).groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("chunk", "ends", F.right("letters", F.lit(1)).alias("final")))).alias("chunks")
    )
    passed = _with(passed, "states array<int>, roles array<int>", begin)
    passed = passed.select(F.col("conv").alias("of"), F.size("chunks").alias("n"), "states", "roles", F.posexplode("chunks").alias("i", "at"))
    passed = passed.select(
        "of", F.col("at.chunk").alias("at"), F.get("states", F.col("i")).alias("state"), F.get("roles", F.col("i")).alias("role"),
        (F.col("i") == F.col("n") - 1).alias("last"),
    )
    several = several.join(passed, F.col("conv").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("at")))
    return _with(single.unionByName(several.select(single.columns)), "edits array<string>", trace)


@dataclass
class Repairs:
    """Conversations with their edits: ``turns`` in order, and ``chunks`` of them with the letters
    and edits of their turns."""

    id_column: str
    turns: DataFrame
    chunks: DataFrame

    def audits(self) -> DataFrame:
        """One row per conversation: its id, ``gaps`` (turn numbers missing between the first and the
        last), how many turns are ``blank``, ``duplicate`` and ``truncated``, neighbours whose roles
        may not follow each other (``illegal``), the ``cost`` of the repair, and ``audit``, a letter
        of ``COSTS`` for every edit in order."""
        gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
        gaps = self.turns.groupBy("conv").agg(gaps).withColumnRenamed("conv", "of")

        def tell(_, row: dict) -> tuple[int, ...]:
            turns = [divmod(ord(letter) - 65, 4) for letter in row["letters"]]
            roles = [role for role, _ in turns]
            pairs = zip([row["role"], *roles][row["role"] < 0 :], roles[row["role"] < 0 :])
            cost = sum(COSTS[e] for edits in row["edits"] for e in edits)
            cost += TRUNCATED * sum(fault == 1 and "D" not in edits for (_, fault), edits in zip(turns, row["edits"]))
            faults = [fault for _, fault in turns]
            return faults.count(3), faults.count(2), faults.count(1), sum(pair not in LEGAL for pair in pairs), cost

        names = ["blank", "duplicate", "truncated", "illegal", "cost"]
        told = _with(self.chunks, ", ".join(f"{name} int" for name in names), tell)
        in_order = F.sort_array(F.collect_list(F.struct("chunk", F.array_join("edits", "").alias("edits"))))
        found = told.groupBy("conv").agg(*[F.sum(n).alias(n) for n in names], F.array_join(F.transform(in_order, lambda x: x.edits), "").alias("audit"))
        found = found.join(gaps, F.col("conv").eqNullSafe(F.col("of")))
        return found.select(F.col("conv").alias(self.id_column), F.col("gaps").cast("bigint").alias("gaps"), *names, "audit")

    def _edited(self, by: list[str]) -> DataFrame:
        """Turns and, before those of each chunk, its edits, with equal values of ``by`` together."""
        none = F.lit("")
        edits = self.chunks.select("conv", "chunk", F.lit(-1).cast("bigint").alias("place"), none.alias("role"), none.alias("text"), "edits", "state")
        turns = self.turns.select("conv", "chunk", "place", "role", "text", F.lit(None).alias("edits"), F.lit(None).alias("state"))
        return edits.unionByName(turns).repartition(*by).sortWithinPartitions("conv", "chunk", "place")

    def repaired(self) -> DataFrame:
        """The turns after the repair: the conversation's id, ``place`` and ``step``, which order its
        turns, ``role`` and ``text``."""

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, left in _left(batches):
                found = [(i, step, *turn) for i, turns in enumerate(left) for step, turn in enumerate(turns or ())]
                at, steps, roles, texts = zip(*found) if found else ((), (), (), ())
                own = batch.select(["conv", "place"]).take(pa.array(at, pa.int64()))
                columns = [*own.columns, pa.array(steps, pa.int32()), pa.array(roles, pa.string()), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["conv", "place", "step", "role", "text"])

        schema = T.StructType([self.turns.schema["conv"], *T.StructType.fromDDL("place bigint, step int, role string, text string")])
        return self._edited(["conv", "chunk"]).mapInArrow(rows, schema).withColumnRenamed("conv", self.id_column)

    def digests(self) -> DataFrame:
        """Per conversation the SHA-256 of its repaired turns, as ``role:text`` joined by newlines.

        Such a digest is a chain over all turns, so one task reads a whole conversation, but never
        holds more than a batch of it."""

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now, digest, between, kind = None, None, "", None
            for batch, left in _left(batches):
                done, kind = [], batch.column(0).type
                for conv, turns in zip(batch.column(0).to_pylist(), left):
                    if digest is None or conv != now:
                        if digest is not None:
                            done.append((now, digest.hexdigest()))
                        now, digest, between = conv, hashlib.sha256(), ""
                    for role, text in turns or ():
                        digest.update(f"{between}{role}:{text}".encode())
                        between = "\n"
                yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], k) for i, k in enumerate([kind, pa.string()])], ["conv", "digest"])
            if digest is not None:
                yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([digest.hexdigest()])], ["conv", "digest"])

        schema = T.StructType([self.turns.schema["conv"], T.StructField("digest", T.StringType())])
        return self._edited(["conv"]).mapInArrow(rows, schema).withColumnRenamed("conv", self.id_column)


def _left(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Each batch with the repaired turns that every row leaves, or None for a row of edits."""
    edits, state = iter(()), 0
    for batch in batches:
        left = []
        for role, text, own, start in zip(*(batch.column(name).to_pylist() for name in ("role", "text", "edits", "state"))):
            if own is not None:
                edits, state = iter(own), start
                left.append(None)
            else:
                turns, state = edited(next(edits), state, role, text)
                left.append(turns)
        yield batch, left


def find_repairs(turns: DataFrame, id_column: str = "conv_id") -> Repairs:
    """The cheapest repairs of conversations with the columns ``turn``, ``role`` and ``text``.

    A conversation's turns are ordered by ``turn``, nulls first, then by role and text. A null role or
    text is one space. A turn is blank without a character other than white space, duplicate if its
    role and text were there before, and truncated unless it ends with ``.``, ``!`` or ``?``; the
    first of these counts. A null id is one conversation. Other columns are ignored.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col(id_column).alias("conv"), "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
        F.monotonically_increasing_id().alias("row"),  # splits equal rows too
    )
    order = ["conv", "turn", "role", "text", "row"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row").withColumn("place", F.monotonically_increasing_id())
    rows = stored(rows.withColumn("chunk", F.shiftright("place", CHUNK_BITS)), "turns")
    return Repairs(id_column, rows, stored(_traced(_searched(stored(_letters(rows), "turn-letters"))), "turn-edits"))
