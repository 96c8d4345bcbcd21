"""Repair of conversations whose turns are damaged or out of order.

A sound conversation is an optional system turn and then exchanges, each a
user's turn and the assistant's answer.  ``repair`` finds the cheapest edits
that lead there with a generalised LR parser: at every turn it keeps, reroles,
deletes or inserts turns in all ways that the grammar allows.  The stacks that
result share their history, and of stacks with the same top only the cheapest
lives on, ties going to the first audit in ASCII order.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import bound_batches

# Which turn may follow each stack top, by its role's initial, and the top it
# leads to.  A user's turn and its answer are reduced to an exchange at once.
SHIFTS = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"},
          "user": {"a": "exchange"}, "exchange": {"u": "user"}}
ENDS = ("start", "exchange")
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# No stack catches up once it costs this much more than the cheapest, which can
# reach any place in the grammar by two inserted turns and one deleted one.
HOPELESS = 2 * INSERT + DELETE
STEP = 64                 # turns parsed before edits that all stacks share are written out
ROWS = 20_000             # rows of one Arrow batch
BATCH_BYTES = 4 << 20

Stacks = tuple[tuple[str, int, str], ...]     # top, cost and audit of each


def _offer(stacks: dict[str, tuple[int, str]], top: str, cost: int, audit: str) -> None:
    if top not in stacks or (cost, audit) < stacks[top]:
        stacks[top] = cost, audit


def _with_inserts(stacks: Stacks) -> Stacks:
    """``stacks`` and all that inserted turns make of them."""
    found = {top: (cost, audit) for top, cost, audit in stacks}
    for _ in SHIFTS:    # no useful row of insertions is longer than the grammar has tops
        for top, (cost, audit) in list(found.items()):
            for initial, to in SHIFTS[top].items():
                if initial in ROLES:
                    _offer(found, to, cost + INSERT, audit + "I")
    return tuple((top, *found[top]) for top in sorted(found))


@lru_cache(maxsize=1 << 16)
def _parsed(stacks: Stacks, turns: str) -> Stacks:
    """Stacks after ``turns``, each the initial of its role, in upper case if
    the turn is truncated, or ``x`` if it has to go."""
    for turn in turns:
        found: dict[str, tuple[int, str]] = {}
        for top, cost, audit in _with_inserts(stacks):
            _offer(found, top, cost + DELETE, audit + "D")
            if turn == "x":
                continue
            kept = cost + TRUNCATED * turn.isupper()
            for initial, to in SHIFTS[top].items():
                if initial == turn.lower():
                    _offer(found, to, kept, audit + "K")
                if initial in ROLES:
                    _offer(found, to, kept + REROLE, audit + "R")
        limit = min(found.values())[0] + HOPELESS
        stacks = tuple((top, *found[top]) for top in sorted(found) if found[top][0] <= limit)
    return stacks


def _letter(role: str, fault: str | None) -> str:
    """The letter of a turn in ``_parsed``; other roles than the grammar's
    three get one that it doesn't know."""
    if fault in ("blank", "duplicate"):
        return "x"
    letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return letter.upper() if fault == "truncated" else letter


def edits(turns: Iterable[tuple[str, str | None]]) -> Iterator[tuple[str, str | None]]:
    """The cheapest edits of a conversation's ``(role, fault)`` in order, each
    with the role it gives the turn, None for a deleted one.  Turns are held
    only as long as the stacks differ about them."""
    stacks: Stacks = (("start", 0, ""),)
    open_roles: deque[str] = deque()
    top = "start"

    def written(audit: str) -> Iterator[tuple[str, str | None]]:
        nonlocal top
        for edit in audit:
            role = open_roles.popleft() if edit != "I" else ""
            if edit == "D":
                yield edit, None
                continue
            if edit != "K":
                role = "assistant" if top == "user" else "user"
            top = SHIFTS[top][role[0]]
            yield edit, role

    for part in batched(turns, STEP):
        open_roles.extend(role for role, _ in part)
        stacks = _parsed(stacks, "".join(_letter(*turn) for turn in part))
        shared = commonprefix([audit for _, _, audit in stacks])
        least = min(cost for _, cost, _ in stacks)
        yield from written(shared)
        stacks = tuple((top_, cost - least, audit[len(shared):]) for top_, cost, audit in stacks)
    yield from written(min((cost, audit) for end, cost, audit in _with_inserts(stacks) if end in ENDS)[1])


def _records(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size; the last column holds texts."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or "")
        if len(held) >= ROWS or size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


REPAIRED = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("fault", pa.string()),
                      ("edit", pa.string()), ("new_role", pa.string()), ("text", pa.string())])


def repair(turns: DataFrame) -> DataFrame:
    """Every turn with its ``fault``, the ``edit`` that repairs its
    conversation (K keep, R rerole, D delete, I insert) and the ``new_role`` it
    gets, null if deleted.  Inserted turns have no ``turn`` and ``role``, and an
    empty text.  Conversations come whole and in order within a partition.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; its order is
    that of ``turn``, nulls first, then role and text.  A null role or text
    counts as one space.  The first fault that applies is named: ``blank``,
    ``duplicate`` (role and text came before) or ``truncated`` (doesn't end in
    ``.``, ``!`` or ``?``).  No turns give no rows.

    A conversation is read as a stream by one task, so a very long one takes
    time but no memory.
    """
    bound_batches(turns.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    role = F.coalesce(F.col("role").cast("string"), F.lit(" "))
    # The window needs no shuffle of its own: equal turns are already together.
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
             .when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    ordered = (turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role.alias("role"),
                            text.alias("text"))
               .repartition("conv_id").withColumn("copy", F.row_number().over(copies))
               .select("conv_id", "turn", "role", fault.alias("fault"), "text")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))

    def parse(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            read: deque[tuple] = deque()

            def roles() -> Iterator[tuple[str, str | None]]:
                for row in group:
                    read.append(row)
                    yield row[2], row[3]

            for edit, new_role in edits(roles()):
                if edit == "I":
                    yield conv_id, None, None, None, edit, new_role, ""
                else:
                    _, turn, old_role, found, words = read.popleft()
                    yield conv_id, turn, old_role, found, edit, new_role, words

    return ordered.mapInArrow(lambda batches: _records(parse(_rows(batches)), REPAIRED),
                              "conv_id bigint, turn bigint, role string, fault string, edit string, "
                              "new_role string, text string")


REPORT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("repaired_sha256", pa.string()), ("audit", pa.string())])


def _report(conv_id: int | None, rows: Iterable[tuple]) -> tuple:
    count = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    first = last = before = None
    distinct = illegal = cost = 0
    audit, digest, begun = [], hashlib.sha256(), False
    for _, turn, role, fault, edit, new_role, text in rows:
        audit.append(edit)
        cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if fault == "truncated" and edit != "D":
            cost += TRUNCATED
        if edit != "I":
            if fault:
                count[fault] += 1
            illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        if new_role is not None:
            digest.update(f"{chr(10) * begun}{new_role}:{text}".encode())
            begun = True
    gaps = last - first + 1 - distinct if distinct else 0
    return conv_id, gaps, *count.values(), illegal, cost, digest.hexdigest(), "".join(audit)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What ``repair`` found and did in each conversation: missing turn numbers
    (``gaps``), turns by fault, ``illegal`` neighbours, the edits' ``cost`` and
    initials (``audit``), and the digest of the repaired ``role:text`` lines.
    ``conversations`` names every ``conv_id`` to list, also those of which no
    turn is left: they cost nothing."""
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), key=lambda row: row[0])
        return _records((_report(*group) for group in groups), REPORT)

    numbers = [name for name in REPORT.names if REPORT.field(name).type == pa.int64()][1:]
    found = repair(turns).mapInArrow(
        report, "conv_id bigint, " + "".join(f"{name} bigint, " for name in numbers)
        + "repaired_sha256 string, audit string").withColumnRenamed("conv_id", "_found")
    listed = conversations.select(F.col("conv_id").cast("bigint")).distinct()
    return (listed.join(found, F.col("conv_id").eqNullSafe(F.col("_found")), "left")
            .select("conv_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in numbers],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
