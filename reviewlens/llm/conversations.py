"""Repair of conversations whose turns are missing, repeated, empty, cut short or by the wrong speaker.

A sound conversation is an optional system turn and then user and assistant in turn, ending with the
assistant. A Viterbi search finds the cheapest edits that make a conversation sound. It has a survivor
for each speaker that may have spoken last, and survivors share a tree of back pointers in which each edit
counts the edits that follow it. As soon as all survivors share an edit, that edit is final and is
passed on. So memory holds only what is still open, however long a conversation is, and among equally
cheap repairs the whole open endings are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

KEEP, REROLE, DELETE, INSERT = "Keep", "Rerole", "Delete", "Insert"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a turn that is cut short and not deleted.
CUT_SHORT = 3
#: What it costs at most to go on from one survivor as from any other: two inserted turns, or one and a deleted one.
FARTHEST = 7
#: Turns after which finished edits are looked for.
CHECK_TURNS = 64
#: Who may speak after whom, by the first letter of the role; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")
INSERTED = {"u": "user", "a": "assistant"}

EDITS = "conv_id long, place long, edit string, turn long, old_role string, role string, text string, fault string"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
NOT_SPACE, END_MARK = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*\z"


class Edit:
    """One edit on the way to a survivor; ``followers`` counts the edits and survivors that build on it.

    ``counted`` says whether it is among the followers of the edit before.
    """

    __slots__ = ("before", "kind", "speaker", "row", "depth", "followers", "counted")

    def __init__(self, before: Edit | None, kind: str, speaker: str, row: tuple | None):
        self.before, self.kind, self.speaker, self.row = before, kind, speaker, row
        self.depth, self.followers, self.counted = before.depth + 1 if before else 0, 0, False


def reads_earlier(a: Edit, b: Edit) -> bool:
    """Whether the edits up to ``a`` come before those up to ``b`` in the alphabet, judged where they part.

    Of two equally cheap ways through the same turns, neither begins with all of the other: what it had more would cost more.
    """
    x = y = ""
    while a is not b:
        if a.depth >= b.depth:
            x, a = a.kind, a.before
        else:
            y, b = b.kind, b.before
    return x < y


def offer(best: dict[str, tuple[int, Edit]], cost: int, edit: Edit) -> bool:
    known = best.get(edit.speaker)
    if known and (known[0] < cost or known[0] == cost and not reads_earlier(edit, known[1])):
        return False
    best[edit.speaker] = (cost, edit)
    return True


def with_inserts(best: dict[str, tuple[int, Edit]]) -> dict[str, tuple[int, Edit]]:
    """Also reach speakers by inserting turns, cheapest first."""
    done = set()
    while len(done) < len(best):
        speaker = min((s for s in best if s not in done), key=lambda s: best[s][0])
        done.add(speaker)
        cost, edit = best[speaker]
        for new in FOLLOWS[speaker]:
            if new in INSERTED and new not in done:
                offer(best, cost + COST[INSERT], Edit(edit, INSERT, new, None))
    return best


def hold(edit: Edit) -> None:
    """Count a new survivor, and the new edits that lead to it."""
    edit.followers += 1
    while edit.before and not edit.counted:
        edit.counted = True
        edit.before.followers += 1
        edit = edit.before


def release(edit: Edit) -> None:
    """Take away a survivor, and the edits that only it built on."""
    edit.followers -= 1
    while not edit.followers and edit.before:
        edit = edit.before
        edit.followers -= 1


def cheapest_edits(turns: Iterable[tuple]) -> Iterator[Edit]:
    """The cheapest edits that make one conversation sound, in order, each as soon as it is final.

    A turn is ``(turn, role, text, fault)``. Blank and duplicate turns are always deleted. Of equally cheap
    repairs, the one whose edits' first letters come first in the alphabet is taken.
    """
    root = Edit(None, "", "", None)
    root.followers = 1
    survivors = {"": (0, root)}
    survivors = replaced(survivors, with_inserts(dict(survivors)))
    for number, row in enumerate(turns, 1):
        _, role, _, fault = row
        best: dict[str, tuple[int, Edit]] = {}
        for speaker, (cost, edit) in survivors.items():
            offer(best, cost + COST[DELETE], Edit(edit, DELETE, speaker, row))
            if fault in ("blank", "duplicate"):
                continue
            extra = CUT_SHORT if fault == "truncated" else 0
            for new in FOLLOWS[speaker]:
                if role[:1] == new:
                    offer(best, cost + extra, Edit(edit, KEEP, new, row))
                elif new in INSERTED:
                    offer(best, cost + extra + COST[REROLE], Edit(edit, REROLE, new, row))
        best = with_inserts(best)
        limit = min(cost for cost, _ in best.values()) + FARTHEST
        survivors = replaced(survivors, {speaker: held for speaker, held in best.items() if held[0] <= limit})
        if number % CHECK_TURNS == 0:
            final, root = shared_edits(root, next(iter(survivors.values()))[1])
            yield from final
    ends = [survivors[s] for s in SOUND_ENDS if s in survivors]
    cost, last = ends[0]
    for other_cost, other in ends[1:]:
        if other_cost < cost or other_cost == cost and reads_earlier(other, last):
            cost, last = other_cost, other
    yield from path(root, last)


def replaced(old: dict[str, tuple[int, Edit]], new: dict[str, tuple[int, Edit]]) -> dict[str, tuple[int, Edit]]:
    """Let new survivors take the place of the old ones."""
    for _, edit in new.values():
        hold(edit)
    for _, edit in old.values():
        release(edit)
    return new


def path(root: Edit, last: Edit) -> list[Edit]:
    """The edits after ``root`` up to ``last``."""
    out = []
    while last is not root:
        out.append(last)
        last = last.before
    return out[::-1]


def shared_edits(root: Edit, survivor: Edit) -> tuple[list[Edit], Edit]:
    """The edits after ``root`` that all survivors share, and the last of them as the new root."""
    final = []
    for edit in path(root, survivor):
        if root.followers > 1:
            break
        final.append(edit)
        root = edit
    root.before = None
    return final, root


def with_faults(turns: DataFrame) -> DataFrame:
    """Add ``fault``, the first that holds: ``blank``, ``duplicate`` (same role and text earlier), ``truncated``, or null.

    All turns of a conversation come to one task, in order.
    """
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(*order)
    fault = F.when(~F.col("text").rlike(NOT_SPACE), "blank").when(F.col("_earlier") > 1, "duplicate").when(~F.col("text").rlike(END_MARK), "truncated")
    rows = turns.repartition("conv_id").withColumn("_earlier", F.row_number().over(same))
    return rows.withColumn("fault", fault).drop("_earlier").sortWithinPartitions("conv_id", *order)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 1000).columns))


def grouped(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``(conv_id, its rows without it)`` of rows that are sorted by it; rows are read one at a time."""
    row = next(rows, None)
    while row is not None:
        conversation = row[0]

        def own():
            nonlocal row
            while row is not None and row[0] == conversation:
                yield row[1:]
                row = next(rows, None)

        yield conversation, own()


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000, volume: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    part, held = [], 0
    for row in rows:
        part.append(row)
        held += sum(len(v) for v in row if isinstance(v, str))
        if len(part) == size or held > volume:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)
            part, held = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def edited_turns(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation: a row for each edit, in order.

    Takes ``conv_id`` (integer), ``turn``, ``role`` and ``text``, other columns play no part. Returns
    ``conv_id``, ``place`` (from 0), ``edit`` (Keep, Rerole, Delete or Insert), ``turn``, ``old_role``, ``role``,
    ``text`` and ``fault``. The repaired conversation is all rows but the deleted ones. Null roles and texts
    count as one space. Turns go by their number, null ones first, then by role and text. A null ``conv_id``
    is a conversation too, and no rows come from an empty table.
    """
    def run(batches):
        def edits():
            for conversation, rows in grouped(rows_of(batches)):
                for place, edit in enumerate(cheapest_edits(rows)):
                    turn, old, text, fault = edit.row or (None, None, "", None)
                    role = old if edit.kind in (KEEP, DELETE) else INSERTED[edit.speaker]
                    yield conversation, place, edit.kind, turn, old, role, text, fault
        yield from in_batches(edits(), arrow_schema(EDITS))

    return with_faults(turns.withColumn("conv_id", F.col("conv_id").cast("long"))).mapInArrow(run, EDITS)


def summary(conversation: int | None, edits: Iterator[tuple]) -> tuple:
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    first = last = speaker = None
    turns = illegal = cost = 0
    letters, digest, separator = [], sha256(), b""
    for _, edit, turn, old, role, text, fault in edits:
        letters.append(edit[0])
        cost += COST[edit] + (CUT_SHORT if fault == "truncated" and edit != DELETE else 0)
        if edit != DELETE:
            digest.update(separator + f"{role}:{text}".encode())
            separator = b"\n"
        if edit == INSERT:
            continue
        if fault:
            faults[fault] += 1
        illegal += speaker is not None and speaker + old[:1] not in ("su", "ua", "au")
        speaker = old[:1]
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
    gaps = 0 if first is None else last - first + 1 - turns
    return conversation, gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each conversation: what was wrong with it and how it was repaired.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` the turns with that fault;
    ``illegal`` the neighbouring turns whose speakers can't follow each other; ``cost`` and ``audit`` are the
    repair's cost and its edits' first letters; ``repaired_sha256`` is the digest of its turns as ``role:text``
    lines. Conversations that are only in ``conversations`` (``conv_id``) have no turns left: zeros and an empty repair.
    """
    def run(batches):
        yield from in_batches((summary(*group) for group in grouped(rows_of(batches))), arrow_schema(REPORT))

    report = edited_turns(turns).mapInArrow(run, REPORT)  # reads the edits of a task in the order in which they were made
    if conversations is None:
        return report
    ids = conversations.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    empty = dict(zip(report.columns, summary(None, iter(()))))
    columns = [F.coalesce(c, F.lit(empty[c])).alias(c) for c in report.columns[1:]]
    return ids.join(report, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(F.col("_id").alias("conv_id"), *columns)
