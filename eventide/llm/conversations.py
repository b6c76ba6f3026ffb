"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn.  The cheapest edits that give one are found by dynamic
programming over the rows: keep a row (0), give it the role that fits (1), delete it (2) or
insert an empty turn (5).  A row that stays cut off costs 5 more.  Blank and repeated rows
must go, whatever else happens.  Of equally cheap audits, the letters of the edits in
order, the least in ASCII order wins.

A conversation may hold any share of all rows.  The rows that may stay are cut into chunks,
and every chunk first runs backwards from a guessed vector of costs, one for each state
of the conversation.  Passes then give each chunk the vector that really arrives from the
next one.  Only differences within a vector matter for the edits, and these soon stop
depending on where a chunk began.  The passes end when no vector changes by more than a
constant.  Each chunk is then traced from every state in which it might be entered.

The last step writes each conversation in order as one stream.  It keeps one batch of rows
and the audit in memory.  A null role or text is a single blank.  Rows of one turn are ordered by
role and text, null turns come first, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.manifest import number_leaves
from eventide.llm.tables import stored
from eventide.session import new_work_dir

START, SYSTEM, USER, ASSISTANT = range(4)
# For each state: where a row of a role leads, and where the only role that fits next leads.
KEEP = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None)}
FITS = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
CUT_OFF = 5
AT_END = (0, 10, 5, 0)  # inserts that complete a conversation that ends in a state
GUESS = (0, 0, 0, 0)
CHUNK_BITS = 11
BLANKS = " \t\n\r\x0b\x0c"


# ------------------------------------------------------------------ one chunk

def costs_before(initial: str, cut: bool, after: tuple) -> tuple:
    """The costs in each state before a row, from those after it."""
    extra = CUT_OFF * cut
    here = []
    for state in range(4):
        options = [COSTS["D"] + after[state], COSTS["R"] + extra + after[FITS[state]]]
        kept = KEEP.get(initial, (None,) * 4)[state]
        if kept is not None:
            options.append(extra + after[kept])
        here.append(min(options))
    for _ in range(2):  # a turn may be inserted before the row, or two
        here = [min(c, COSTS["I"] + here[FITS[state]]) for state, c in enumerate(here)]
    return tuple(here)


def run_back(initials: str, cuts: str, after: tuple) -> list[tuple]:
    """The cost vectors before each row of a chunk and after the last."""
    vectors = [tuple(after)]
    for initial, cut in zip(reversed(initials), reversed(cuts)):
        vectors.append(costs_before(initial, cut == "1", vectors[-1]))
    return vectors[::-1]


def trace(initials: str, cuts: str, vectors: list[tuple], state: int) -> str:
    """The least of the cheapest audits from ``state``."""
    audit = []
    for i, (initial, cut) in enumerate(zip(initials, cuts)):
        extra, after = CUT_OFF * (cut == "1"), vectors[i + 1]
        while True:
            cost, kept = vectors[i][state], KEEP.get(initial, (None,) * 4)[state]
            if cost == COSTS["D"] + after[state]:
                audit.append("D")
            elif cost == COSTS["I"] + vectors[i][FITS[state]]:
                audit.append("I")
                state = FITS[state]
                continue
            elif kept is not None and cost == extra + after[kept]:
                audit.append("K")
                state = kept
            else:
                audit.append("R")
                state = FITS[state]
            break
    return "".join(audit)


def relative(vector: tuple) -> list[int]:
    return [c - min(vector) for c in vector]


def chunk_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        before = [relative(run_back(i, c, a)[0]) for i, c, a in zip(batch.initials, batch.cuts, batch.after)]
        yield batch[["part", "chunk", "after"]].assign(before=before)


def chunk_audits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        audits = []
        for initials, cuts, after in zip(batch.initials, batch.cuts, batch.after):
            vectors = run_back(initials, cuts, after)
            audits.append([trace(initials, cuts, vectors, state) for state in range(4)])
        yield batch[["part", "place", "places"]].assign(audits=audits)


# ------------------------------------------------------------------ all chunks

def chunks_of(rows: DataFrame, chunk_bits: int) -> DataFrame:
    """The rows that may stay, in chunks of consecutive ones: roles and cuts as text, and places."""
    seen = rows.groupBy("part", "same", "same_too").agg(F.min("place").alias("place")).select("part", "place")
    may_stay = rows.where("not blank").select("part", "place", "initial", "cut").join(seen, ["part", "place"]).withColumnRenamed(
        "place", "at")
    numbered = number_leaves(may_stay, ["at"], new_work_dir(rows.sparkSession, "conversation-rows"))
    ordered = F.sort_array(F.collect_list(F.struct("at", "initial", "cut")))
    chunks = numbered.groupBy("part", F.shiftright("place", chunk_bits).alias("chunk")).agg(
        ordered.alias("found"), F.max(F.col("place") + 1 == F.col("tree_size")).alias("last"))
    return chunks.select("part", "chunk", "last", F.col("found.at").alias("places"), F.col("found.at")[0].alias("place"),
                         F.array_join("found.initial", "").alias("initials"), F.array_join("found.cut", "").alias("cuts"))


def settle(chunks: DataFrame) -> DataFrame:
    """``chunks`` with the costs in each state ``after`` them, up to a constant."""
    def known(vector: tuple):
        return F.array(*map(F.lit, vector))
    run = "part string, chunk long, after array<int>, before array<int>"
    vectors = stored(chunks.withColumn("after", F.when(F.col("last"), known(AT_END)).otherwise(known(GUESS))).select(
        "part", "chunk", "initials", "cuts", "after").mapInPandas(chunk_vectors, run), "cost-vectors")
    while True:
        arrived = vectors.select("part", (F.col("chunk") - 1).alias("chunk"), F.col("before").alias("arrived"))
        joined = vectors.join(arrived, ["part", "chunk"], "left")
        differs = F.coalesce(F.col("arrived") != F.col("after"), F.lit(False))
        changed = joined.where(differs).select("part", "chunk", F.col("arrived").alias("after"))
        if changed.isEmpty():
            return chunks.join(vectors.select("part", "chunk", "after"), ["part", "chunk"])
        again = chunks.select("part", "chunk", "initials", "cuts").join(changed, ["part", "chunk"]).mapInPandas(chunk_vectors, run)
        vectors = stored(joined.where(~differs).select(vectors.columns).unionByName(again), "cost-vectors")


# ------------------------------------------------------------------ writing conversations

EDITED = ("part string, conv_id {key}, turn long, initial string, fault string, edit string, cost long, "
          "role string, text string")


def apply_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edited rows in order; the rows of a chunk follow a row with its audits."""
    part, conv, state, places, letters = None, None, START, {}, iter("")

    def inserted(state: int) -> tuple:
        return part, conv, None, None, None, "I", COSTS["I"], ROLES[state], ""

    def closing() -> list[tuple]:
        rows, last = [], state
        while AT_END[last]:
            last = FITS[last]
            rows.append(inserted(last))
        return rows

    columns = [c.split()[0] for c in EDITED.split(", ")]
    for batch in batches:
        out = []
        for r in batch.itertuples(index=False):
            if r.part != part:
                out += closing()
                part, conv, state, places = r.part, None, START, set()
            if r.audits is not None:
                places, letters = set(r.places), iter(r.audits[state])
                continue
            conv = r.conv_id
            fault = "blank" if r.blank else "duplicate" if r.place not in places else "truncated" if r.cut == "1" else None
            edit, role = "D", r.role
            if fault in (None, "truncated"):
                while (edit := next(letters)) == "I":
                    state = FITS[state]
                    out.append(inserted(state))
                if edit == "R":
                    state = FITS[state]
                    role = ROLES[state]
                elif edit == "K":
                    state = KEEP[r.initial][state]
            cost = COSTS[edit] + CUT_OFF * (edit != "D" and fault == "truncated")
            out.append((part, conv, None if pd.isna(r.turn) else int(r.turn), r.initial, fault, edit, cost, role, r.text))
        yield pd.DataFrame(out, columns=columns)
    yield pd.DataFrame(closing(), columns=columns)


def repair_turns(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Every row of ``turns`` and every inserted one with its ``edit``, in the order of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    Deleted rows are included, with the edit ``D``.  ``fault`` names the first fault of a row and
    ``initial`` the first letter of the role that it came with.
    """
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    bare = F.btrim("text", F.lit(BLANKS))
    rows = turns.select(
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("part"), "conv_id",
        F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).withColumns({
            "initial": F.when(F.substring("role", 1, 1).isin(*KEEP), F.substring("role", 1, 1)).otherwise("-"),
            "blank": bare == "", "cut": F.when(F.right(bare, F.lit(1)).isin(*".!?"), "0").otherwise("1"),
            "same": F.xxhash64("role", "text"), "same_too": F.xxhash64("text", "role"),
            "_copy": F.monotonically_increasing_id()})
    # The number of each row in its input parts equal ones, so that copies spread over tasks.
    rows = number_leaves(rows, ["turn", "role", "text", "_copy"], new_work_dir(turns.sparkSession, "conversations"))

    chunks = stored(chunks_of(rows, chunk_bits), "conversation-chunks")
    audits = settle(chunks).select("part", "place", "places", "initials", "cuts", "after").mapInPandas(
        chunk_audits, "part string, place long, places array<long>, audits array<string>")
    given = rows.select("part", "place", "conv_id", "turn", "role", "text", "initial", "blank", "cut")
    both = given.unionByName(audits, allowMissingColumns=True)
    return (both.repartition("part").sortWithinPartitions("part", "place", F.col("audits").isNull())
            .mapInPandas(apply_edits, EDITED.format(key=turns.schema["conv_id"].dataType.simpleString())))


REPORT = ("conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from its edited rows, which arrive in order."""
    part, found = None, None

    def finished() -> list[tuple]:
        if part is None:
            return []
        gaps = found["turn"] - found["first"] + 1 - found["turns"] if found["turns"] else 0
        return [(found["conv_id"], gaps, *[found[k] for k in ("blank", "duplicate", "truncated", "illegal", "cost")],
                 "".join(found["audit"]), found["hash"].hexdigest())]

    columns = [c.split()[0] for c in REPORT.split(", ")]
    for batch in batches:
        out = []
        for r in batch.itertuples(index=False):
            if r.part != part:
                out += finished()
                part = r.part
                found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "turns"), 0) | {
                    "conv_id": r.conv_id, "audit": [], "hash": sha256(), "turn": None, "first": None, "initial": None, "join": b""}
            found["audit"].append(r.edit)
            found["cost"] += r.cost
            if r.fault:
                found[r.fault] += 1
            if r.initial is not None:
                found["illegal"] += found["initial"] is not None and found["initial"] + r.initial not in ("su", "ua", "au")
                found["initial"] = r.initial
            if not pd.isna(r.turn) and r.turn != found["turn"]:
                found["turns"] += 1
                found["turn"] = int(r.turn)
                found["first"] = found["turn"] if found["first"] is None else found["first"]
            if r.edit != "D":
                found["hash"].update(found["join"] + f"{r.role}:{r.text}".encode())
                found["join"] = b"\n"
        yield pd.DataFrame(out, columns=columns)
    yield pd.DataFrame(finished(), columns=columns)


def repair_report(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Per conversation: its faults, the audit with its cost, and the digest of the repaired text.

    ``gaps`` counts turn numbers missing between the least and the greatest, and ``illegal``
    neighbours whose roles don't follow one another.  The digest is over ``role:text`` lines.
    """
    edited = repair_turns(turns, chunk_bits)
    return edited.mapInPandas(summarise, REPORT.format(key=turns.schema["conv_id"].dataType.simpleString()))
