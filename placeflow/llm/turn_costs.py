"""Cheapest edits that turn a conversation into `(s?(ua)+)?`: an optional system turn,
then user and assistant by turns.

The state of a repaired conversation is its last role. A cost vector holds, for each
state, what the rest of the conversation costs at least. Vectors are computed from the
last turn to the first.
"""

from __future__ import annotations

from functools import lru_cache

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or an assistant turn is added; each state allows one of them.
NEXT = (USER, USER, ASSISTANT, USER)
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: A turn as one byte: its role's initial, and these two marks.
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
MUST_GO, CUT_OFF = 4, 8

Vector = tuple[int, int, int, int]


def _with_inserts(v: Vector) -> Vector:
    """The costs when turns may also be inserted first."""
    start, system, user, assistant = v
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


NEVER = 1 << 40
#: Costs after the last turn: only nothing at all or an assistant turn may end it.
END: Vector = _with_inserts((0, NEVER, NEVER, 0))


def kept_state(code: int, state: int) -> int | None:
    """The state after keeping a turn as it is; None if it doesn't fit there."""
    role = code & 3
    if role == SYSTEM:
        return SYSTEM if state == START else None
    return role if role and role == NEXT[state] else None


def _before(code: int, v: Vector) -> Vector:
    """The costs before a turn, given those after it."""
    if code & MUST_GO:
        return v[0] + DELETE, v[1] + DELETE, v[2] + DELETE, v[3] + DELETE
    extra = TRUNCATED if code & CUT_OFF else 0
    best = []
    for state in range(4):
        cost = min(v[state] + DELETE, v[NEXT[state]] + REROLE + extra)
        kept = kept_state(code, state)
        best.append(cost if kept is None else min(cost, v[kept] + extra))
    return _with_inserts(tuple(best))


def costs_before(codes: bytes, after: Vector) -> list[Vector]:
    """The cost vector before each turn, and last the one ``after`` all of them."""
    found = [after]
    for code in reversed(codes):
        found.append(_before(code, found[-1]))
    return found[::-1]


def apart(a: Vector, b: Vector) -> int | None:
    """The constant by which two vectors differ; None if they differ by more than one."""
    constant = a[0] - b[0]
    return constant if all(x - y == constant for x, y in zip(a, b)) else None


def rerun(codes: bytes, assumed: Vector, found: Vector, after: Vector) -> tuple[Vector, int]:
    """The cost vector before some turns, given the right one ``after`` them.

    ``found`` is what an earlier run found from an ``assumed`` vector. The turns are gone
    through again only until both runs differ by a constant; from there on, they always
    do. Returns the vector and how many turns were gone through.
    """
    for steps, code in enumerate(reversed(codes)):
        constant = apart(after, assumed)
        if constant is not None:
            return tuple(x + constant for x in found), steps
        after, assumed = _before(code, after), _before(code, assumed)
    return after, len(codes)


def cheapest_edits(codes: bytes, state: int, after: Vector, last: bool) -> tuple[str, int]:
    """The edits from ``state`` on, as initials, and the state they lead to.

    K keeps a turn, R changes its role, D deletes it, I inserts one. Of equally cheap
    edits, those least in ASCII order are taken. ``last``: no more turns follow, so that
    what is missing at the end is inserted here.
    """
    vectors = costs_before(codes, after)
    edits = []
    at = 0
    while at < len(codes) or (last and vectors[at][state] > 0):
        here = vectors[at]
        if at < len(codes):
            code, then = codes[at], vectors[at + 1]
            if here[state] == then[state] + DELETE:
                edits.append("D")
                at += 1
                continue
        if here[state] == here[NEXT[state]] + INSERT:
            edits.append("I")
            state = NEXT[state]
            continue
        extra = TRUNCATED if code & CUT_OFF else 0
        kept = kept_state(code, state)
        if kept is not None and here[state] == then[kept] + extra:
            edits.append("K")
            state = kept
        else:
            edits.append("R")
            state = NEXT[state]
        at += 1
    return "".join(edits), state


@lru_cache(maxsize=1 << 16)
def whole_edits(codes: bytes) -> str:
    """The cheapest edits of a whole conversation; short ones often have equal codes."""
    return cheapest_edits(codes, START, END, True)[0]
