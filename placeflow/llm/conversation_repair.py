"""Repair of conversations whose turns were lost, emptied, cut off, repeated or given the
wrong role.

The cheapest repair is a shortest path over the turns, found from the last to the first.
Conversations are cut into chunks, so that a very long one is spread over many tasks. Each
chunk of a long conversation starts from the cost vector that it would have if nothing came
after it. A pass from the last chunk to the first then runs chunks again from the right
vectors, each only until old and new vectors differ by a constant, which soon happens. With
the right vectors, all chunks trace their edits side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeflow.llm import turn_costs as costs
from placeflow.llm.common import map_rows, saved

#: Turns, and characters of text, that a chunk holds at most (always at least one turn).
CHUNK_TURNS, CHUNK_CHARS = 4096, 4_000_000
WHITE = " \t\n\x0b\x0c\r"
ROLES = {costs.USER: "user", costs.ASSISTANT: "assistant"}
#: Which chunk a row is; a conversation's chunks in this order hold its turns in order.
PLACE = ["part", "chunk"]

_PLACED = [("conv_id", pa.int64()), ("part", pa.int32()), ("chunk", pa.int32())]
_NUMBERS, _STRINGS = pa.list_(pa.int64()), pa.list_(pa.string())
CHUNKS = pa.schema(
    [*_PLACED, ("turns", _NUMBERS), ("roles", _STRINGS), ("texts", _STRINGS), ("codes", pa.binary())]
)
GUESSED = pa.schema([*_PLACED, ("codes", pa.binary()), ("guess", _NUMBERS)])
FOLLOWED = pa.schema([*_PLACED, ("codes", pa.binary()), ("after", _NUMBERS), ("last", pa.bool_())])
EXITS = pa.schema([*FOLLOWED, ("exits", _NUMBERS)])
LINKS = pa.schema([*FOLLOWED, ("state", pa.int64())])
COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
REPAIRED = pa.schema(
    [
        *_PLACED,
        *((name, pa.int64()) for name in ("first_turn", "last_turn", "n_turns", *COUNTS)),
        ("audit", pa.string()),
        ("roles", _STRINGS),
        ("texts", _STRINGS),
    ]
)


def _text_size(row: dict) -> int:
    return 1000 + sum(map(len, row["texts"]))


def turn_code(role: str, text: str, repeated: bool) -> int:
    """What the costs need to know about a turn, as one byte."""
    shown = text.rstrip(WHITE)
    code = costs.INITIALS.get(role[:1], 0)
    if repeated or not shown:
        return code | costs.MUST_GO
    return code if shown[-1] in ".!?" else code | costs.CUT_OFF


def conversation_chunks(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Conversations as rows of up to ``chunk_turns`` turns in order."""

    def cut(rows: Iterator[dict]) -> Iterator[dict]:
        part, number = TaskContext.get().partitionId(), 0
        for conversation, found in groupby(rows, lambda row: row["conv_id"]):
            chunk: dict | None = None
            for row in found:
                if chunk is None or len(chunk["turns"]) >= chunk_turns or size >= CHUNK_CHARS:
                    if chunk is not None:
                        yield chunk
                    chunk = {"conv_id": conversation, "part": part, "chunk": number, "turns": [],
                             "roles": [], "texts": [], "codes": b""}
                    number, size, said = number + 1, 0, set()
                role, text = row["role"], row["text"]
                chunk["turns"].append(row["turn"])
                chunk["roles"].append(role)
                chunk["texts"].append(text)
                chunk["codes"] += bytes((turn_code(role, text, (role, text) in said),))
                said.add((role, text))
                size += len(text)
            yield chunk

    said = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", "turn", *said)
    # Ranges of turns, not whole conversations, share a task.
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text")
    return map_rows(rows, CHUNKS, cut, _text_size, CHUNK_CHARS)


def _said(role: str, text: str) -> str:
    return md5(f"{role}\0{text}".encode()).hexdigest()


def _said_before(chunks: DataFrame) -> DataFrame:
    """What each chunk says that an earlier chunk of its conversation said (``before``)."""
    said = F.transform(
        F.arrays_zip("roles", "texts"), lambda x: F.md5(F.concat(x["roles"], F.lit("\0"), x["texts"]))
    )
    once = chunks.select("conv_id", *PLACE, F.explode(F.array_distinct(said)).alias("said"))
    nth = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy(*PLACE))
    again = once.withColumn("nth", nth).where("nth > 1")
    return again.groupBy(*PLACE).agg(F.collect_list("said").alias("before"))


def _guess(rows: Iterator[dict]) -> Iterator[dict]:
    """Each chunk's cost vector as if no turn came after it."""
    for row in rows:
        codes = row["codes"]
        if row["before"]:
            before = set(row["before"])
            codes = bytes(
                code | costs.MUST_GO if _said(role, text) in before else code
                for code, role, text in zip(codes, row["roles"], row["texts"], strict=True)
            )
        place = {c: row[c] for c in ("conv_id", *PLACE)}
        yield {**place, "codes": codes, "guess": costs.costs_before(codes, costs.END)[0]}


def _follow(rows: Iterator[dict]) -> Iterator[dict]:
    """The right cost vector after each chunk; chunks come last to first."""
    for _, chunks in groupby(rows, lambda row: row["conv_id"]):
        after = None
        for row in chunks:
            last, after = after is None, after or costs.END
            yield {**row, "after": after, "last": last}
            after, _ = costs.rerun(row["codes"], costs.END, tuple(row["guess"]), after)


def _leave(rows: Iterator[dict]) -> Iterator[dict]:
    """The state in which the cheapest edits leave each chunk, for each state before it."""
    for row in rows:
        after = tuple(row["after"])
        exits = [costs.cheapest_edits(row["codes"], s, after, row["last"])[1] for s in range(4)]
        yield {**row, "exits": exits}


def _enter(rows: Iterator[dict]) -> Iterator[dict]:
    """The state before each chunk; chunks come first to last."""
    for _, chunks in groupby(rows, lambda row: row["conv_id"]):
        state = costs.START
        for row in chunks:
            yield {**row, "state": state}
            state = row["exits"][state]


def chunk_links(chunks: DataFrame) -> DataFrame:
    """What the chunks of conversations with several of them must know of each other."""
    several = chunks.groupBy("conv_id").count().where("count > 1")
    long = chunks.join(several, "conv_id", "left_semi")
    in_order = Window.partitionBy("conv_id").orderBy(*PLACE)
    ends = long.select(
        *PLACE,
        F.lag(F.element_at("roles", -1)).over(in_order).alias("role_before"),
        F.lag(F.element_at("turns", -1)).over(in_order).alias("turn_before"),
    )
    guessed = map_rows(long.join(_said_before(long), PLACE, "left"), GUESSED, _guess)
    back = guessed.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("part"), F.desc("chunk"))
    followed = map_rows(back, FOLLOWED, _follow).repartition(*PLACE)
    left = map_rows(followed, EXITS, _leave).repartition("conv_id").sortWithinPartitions("conv_id", *PLACE)
    return map_rows(left, LINKS, _enter).drop("conv_id").withColumnRenamed("codes", "known").join(ends, PLACE)


def _edited(rows: Iterator[dict]) -> Iterator[dict]:
    """Chunks with their cheapest edits made, and what was wrong with them."""
    for row in rows:
        codes = row["known"] or row["codes"]
        if row["known"] is None:
            state, audit = costs.START, costs.whole_edits(codes)
        else:
            state = row["state"]
            audit, _ = costs.cheapest_edits(codes, state, tuple(row["after"]), row["last"])
        given = list(zip(codes, row["roles"], row["texts"], strict=True))
        left = iter(given)
        roles, texts, cost = [], [], 0
        for edit in audit:
            if edit == "I":
                code, role, text = 0, "", ""
                cost += costs.INSERT
            else:
                code, role, text = next(left)
            if edit == "D":
                cost += costs.DELETE
                continue
            if edit == "K":
                state = costs.kept_state(code, state)
            else:
                state = costs.NEXT[state]
                role = ROLES[state]
                cost += costs.REROLE * (edit == "R")
            cost += costs.TRUNCATED * bool(code & costs.CUT_OFF)
            roles.append(role)
            texts.append(text)
        initials = [role[:1] for role in row["roles"]]
        if row["role_before"] is not None:
            initials.insert(0, row["role_before"][:1])
        known_turns = {t for t in row["turns"] if t is not None}
        blank = sum(not text.strip(WHITE) for text in row["texts"])
        yield {
            **{c: row[c] for c in ("conv_id", *PLACE)},
            "first_turn": min(known_turns, default=None),
            "last_turn": max(known_turns, default=None),
            "n_turns": len(known_turns - {row["turn_before"]}),
            "blank": blank,
            "duplicate": sum(bool(code & costs.MUST_GO) for code in codes) - blank,
            "truncated": sum(bool(code & costs.CUT_OFF) and not code & costs.MUST_GO for code in codes),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost,
            "audit": audit,
            "roles": roles,
            "texts": texts,
        }


def repair_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """The cheapest repair of each conversation, as rows of up to ``chunk_turns`` turns.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Turns are
    taken in order of ``turn`` (nulls first; ties by role, then text); a null role or text
    counts as empty. Blank turns and turns said before must go. What is left must read: an
    optional system turn, then user and assistant by turns, ending with the assistant; or
    nothing. Keeping a turn is free, a new role costs 1, deleting a turn 2, inserting an
    empty one 5, and a text left without an end mark 5.

    ``roles`` and ``texts`` hold the repaired turns, ``audit`` the edits by their initials
    (Keep, Rerole, Delete, Insert), those least in ASCII order where costs are equal.
    ``conversation_audits`` adds chunks up and ``repaired_turns`` gives one row per turn.
    An empty table gives no rows.
    """
    chunks = saved(conversation_chunks(turns, chunk_turns), "conversation-chunks")
    links = saved(chunk_links(chunks), "conversation-links")
    return map_rows(chunks.join(links, PLACE, "left"), REPAIRED, _edited, _text_size, CHUNK_CHARS)


def conversation_audits(repaired: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it and how it was repaired.

    ``gaps``: turn numbers missing between the first and the last; ``blank``,
    ``duplicate``, ``truncated``: turns by their first fault; ``illegal``: neighbours that
    are not system-user, user-assistant or assistant-user; ``cost`` and ``audit``: the edits.
    """
    parts = F.array_sort(F.collect_list(F.struct(*PLACE, "audit")))
    found = F.max("last_turn") - F.min("first_turn") + 1 - F.sum("n_turns")
    return repaired.groupBy("conv_id").agg(
        F.coalesce(found, F.lit(0)).cast("bigint").alias("gaps"),
        *[F.sum(c).alias(c) for c in COUNTS],
        F.array_join(F.transform(parts, lambda x: x["audit"]), "").alias("audit"),
    )


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """One row per turn that is left or was inserted, ordered by part, chunk and pos."""
    said = F.posexplode(F.arrays_zip("roles", "texts")).alias("pos", "said")
    return repaired.select("conv_id", *PLACE, said).select(
        "conv_id", *PLACE, "pos", F.col("said.roles").alias("role"), F.col("said.texts").alias("text")
    )
