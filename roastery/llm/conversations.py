"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation has the role initials ``(s?(ua)+)?``: an optional system
turn, then user and assistant in turn. Turns are aligned to strings of that
grammar by Wagner-Fischer tables, one for each feasible length, with Ukkonen's
bands from the cheapest repair found so far. Equally cheap repairs are told
apart by their backtraced audits. Long conversations are aligned in blocks of
turns, last block first, so that work grows in proportion to their length.

Conversations stream through tasks in order: first as one letter and one
digest a turn, then as texts with the finished audit ahead of them. No task
holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Turns of a conversation that is aligned whole; longer ones are aligned so many turns at a time.
WHOLE_TURNS, BLOCK_TURNS = 16, 6
BATCH_ROWS = 1024
IMPOSSIBLE = 1 << 40
#: Where the grammar stands between two turns, and what finishing there costs.
START, AFTER_SYSTEM, BEFORE_USER, BEFORE_ASSISTANT = range(4)
FINISH = (0, IMPOSSIBLE, 0, IMPOSSIBLE)

_SPACE = " \t\n\x0b\x0c\r"
_NEXT_ROLE = {"user": "assistant", "assistant": "user"}
REPORT = "gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string"
_REPORT = pa.struct([(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])


def _targets(state: int, length: int) -> Iterator[tuple[str, int]]:
    """The role initials of a length that can follow a state, each with the state behind it."""
    if state == BEFORE_ASSISTANT:
        yield ("au" * length)[:length], BEFORE_USER if length % 2 else BEFORE_ASSISTANT
        return
    turns = ("ua" * length)[:length]
    yield turns, state if not length else BEFORE_ASSISTANT if length % 2 else BEFORE_USER
    if state == START and length:
        yield "s" + turns[:-1], AFTER_SYSTEM if length == 1 else BEFORE_USER if length % 2 else BEFORE_ASSISTANT


def _align(turns: str, target: str, budget: int, last: bool) -> tuple[int, str]:
    """Least cost and least audit that turn ``turns`` into ``target``, or IMPOSSIBLE beyond the budget."""
    n, m = len(turns), len(target)
    surplus, lack = max(n - m, 0), max(m - n, 0)
    detours = (budget - DELETE * surplus - INSERT * lack) // (DELETE + INSERT)
    if detours < 0:
        return IMPOSSIBLE, ""
    cost = [[IMPOSSIBLE] * (m + 2) for _ in range(n + 2)]

    def edits(i: int, j: int) -> Iterator[tuple[int, str, int, int]]:
        if i < n:
            yield DELETE + cost[i + 1][j], "D", i + 1, j
        if j < m and target[j] != "s" and (i < n or last):
            yield INSERT + cost[i][j + 1], "I", i, j + 1
        if i < n and j < m and turns[i] != "x":
            kept = CUT_OFF * turns[i].isupper() + cost[i + 1][j + 1]
            if turns[i].lower() == target[j]:
                yield kept, "K", i + 1, j + 1
            elif target[j] != "s":
                yield REROLE + kept, "R", i + 1, j + 1

    for i in range(n, -1, -1):
        for j in range(min(m, i + lack + detours), max(0, i - surplus - detours) - 1, -1):
            cost[i][j] = 0 if (i, j) == (n, m) else min((e[0] for e in edits(i, j)), default=IMPOSSIBLE)
    if cost[0][0] >= IMPOSSIBLE:
        return IMPOSSIBLE, ""
    i, j, audit = 0, 0, []
    while (i, j) != (n, m):
        _, letter, i, j = min(edits(i, j), key=lambda e: e[:2])
        audit.append(letter)
    return cost[0][0], "".join(audit)


@lru_cache(maxsize=1 << 16)
def _repair_block(turns: str, after: tuple[int, ...], first: bool, last: bool) -> tuple[tuple[int, str, int], ...]:
    """For each state before a block: cost including what follows, audit, and the state behind the block."""
    found = []
    for state in (START,) if first else (START, AFTER_SYSTEM, BEFORE_USER, BEFORE_ASSISTANT):
        best = (IMPOSSIBLE, "", START)
        for step in range(2 * len(turns) + 8):
            longer, shorter = len(turns) + step, len(turns) - step
            if min(INSERT, DELETE) * step > best[0]:
                break
            for length in {longer, shorter}:
                for target, then in _targets(state, length) if length >= 0 else ():
                    if after[then] < IMPOSSIBLE:
                        cost, audit = _align(turns, target, best[0] - after[then], last)
                        if cost < IMPOSSIBLE:
                            best = min(best, (cost + after[then], audit, then))
        found.append(best)
    return tuple(found)


def repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; among equally cheap ones, the first in ASCII order.

    ``turns`` has one letter a turn: ``s``, ``u``, ``a`` or ``o`` (other) by role, upper case if it is cut off,
    or ``x`` if it must go. The audit has K(eep), R(erole), D(elete) and I(nsert).
    """
    after, base, blocks = FINISH, 0, []
    size = BLOCK_TURNS if len(turns) > WHOLE_TURNS else WHOLE_TURNS
    for at in range((max(len(turns), 1) - 1) // size * size, -1, -size):
        blocks.append(_repair_block(turns[at : at + size], after, at == 0, not blocks))
        least = min(cost for cost, _, _ in blocks[-1])
        after, base = tuple(cost - least if cost < IMPOSSIBLE else cost for cost, _, _ in blocks[-1]), base + least
    state, audit = START, []
    for block in reversed(blocks):
        _, letters, state = block[state]
        audit.append(letters)
    return base + after[START], "".join(audit)


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """Conversations of sorted batches with their rows, read as they are asked for."""
    return groupby((row for batch in batches for row in batch.to_pylist()), key=itemgetter("conv_id"))


def _report(turns: Iterator[dict]) -> dict:
    codes, seen, distinct, low, high, before = [], set(), 0, None, None, None
    found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    for turn in turns:
        if turn["fault"] is None:  # names the conversation only
            continue
        fault = "duplicate" if turn["digest"] in seen and turn["fault"] != "blank" else turn["fault"]
        seen.add(turn["digest"])
        if fault != "none":
            found[fault] += 1
        if turn["turn"] is not None and turn["turn"] != high:
            low, high, distinct = turn["turn"] if low is None else low, turn["turn"], distinct + 1
        found["illegal"] += before is not None and before + turn["initial"] not in ("su", "ua", "au")
        before = turn["initial"]
        code = before if before in ("s", "u", "a") else "o"
        codes.append("x" if fault in ("blank", "duplicate") else code.upper() if fault == "truncated" else code)
    cost, audit = repair("".join(codes))
    return {"gaps": high - low + 1 - distinct if distinct else 0, **found, "cost": cost, "audit": audit}


def _audit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind, batches = _first_schema(batches)
    done = ({"conv_id": conv_id, "report": _report(turns)} for conv_id, turns in _by_conversation(batches))
    yield from _in_batches(done, pa.schema([kind.field("conv_id"), ("report", _REPORT)]))


def _repaired(turns: Iterator[dict]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn that a conversation has after its repair; the first row brings the report."""
    due = "user"
    for edit in next(turns)["report"]["audit"]:
        turn = None if edit == "I" else next(turns)
        if edit == "D":
            continue
        role, text = (turn["role"] if edit == "K" else due, turn["text"]) if turn else (due, "")
        yield role, text
        due = _NEXT_ROLE[due] if role[0] != "s" else due


def _hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind, batches = _first_schema(batches)

    def hashed() -> Iterator[dict]:
        for conv_id, turns in _by_conversation(batches):
            head = next(turns)
            digest, gap = hashlib.sha256(), ""
            for role, text in _repaired(chain([head], turns)):
                digest.update(f"{gap}{role}:{text}".encode())
                gap = "\n"
            yield {"conv_id": conv_id, "report": head["report"], "repaired_sha256": digest.hexdigest()}
    yield from _in_batches(hashed(), pa.schema([kind.field("conv_id"), ("report", _REPORT), ("repaired_sha256", pa.string())]))


def _turns_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind, batches = _first_schema(batches)
    rows = ({"conv_id": conv_id, "turn": k, "role": role, "text": text}
            for conv_id, turns in _by_conversation(batches) for k, (role, text) in enumerate(_repaired(turns)))
    yield from _in_batches(rows, pa.schema([kind.field("conv_id"), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]))


def _first_schema(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Schema, Iterator[pa.RecordBatch]]:
    first = next(batches, None)
    return (pa.schema([("conv_id", pa.null())]), iter(())) if first is None else (first.schema, chain([first], batches))


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(part, schema)


def _prepared(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("digest"))


def audit_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row (conv_id, report) for every conversation of ``turns`` (conv_id, turn, role, text).

    The report counts missing turn numbers (``gaps``), each turn's first fault
    (blank, duplicate of an earlier role and text, truncated: not ending in
    ``.``, ``!`` or ``?``) and illegal neighbours, and has the cheapest
    repair's cost and audit. Turns are taken by number, null first; turns with
    the same number by a digest of role and text. Null roles and texts count
    as one space, other columns are ignored. Ids in ``ids`` without a turn get
    a report of zeros.
    """
    end = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(end.isin(".", "!", "?"), "none").otherwise("truncated")
    slim = _prepared(turns).select("conv_id", "turn", "digest", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    if ids is not None:
        slim = slim.unionByName(ids.select("conv_id").distinct(), allowMissingColumns=True)
    return (slim.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
            .mapInArrow(_audit_all, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, report struct<{REPORT}>"))


def _with_reports(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Turns in order behind the report of their conversation, each conversation in one partition."""
    rows = audits.withColumn("part", F.lit(0)).unionByName(_prepared(turns).withColumn("part", F.lit(1)), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "digest").drop("part", "digest")


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) of all conversations after the repairs that their audits tell, numbered from 0."""
    return _with_reports(turns, audits).mapInArrow(_turns_all, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turn long, role string, text string")


def hash_repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``audits`` with the SHA-256 of every repaired conversation, written as one ``role:text`` a turn with line feeds between."""
    return _with_reports(turns, audits).mapInArrow(
        _hash_all, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, report struct<{REPORT}>, repaired_sha256 string")
