"""Repair of logged conversations: the cheapest edits that make their turns alternate.

A conversation should be empty or run ``user, assistant`` any number of times,
perhaps after a ``system`` turn. Each turn may be kept, given the other role or
deleted, and empty turns may be inserted. The turns that need the same
treatment are written as the same letter, so a conversation is a word, its
signature.

What the rest of a conversation costs depends on how it ends, not on how it
began. The signatures therefore share their endings in a DAWG: they are read
from their last letter on, in sorted order, so that an ending is followed once
for all conversations that have it; and endings after which every state of the
grammar has the same cost-to-go, but for a constant, are one node. Costs and
best edits are computed once for each node, letter and state.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraylake.llm.text import text_digest, whole_text
from fraylake.session import Intermediates

RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# States of the grammar: nothing yet, or the role of the last turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {
    "s": {_START: _SYSTEM},
    "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER},
    "a": {_USER: _ASSISTANT},
    "x": {},
}
#: The state after the one turn, user or assistant, that may follow and need not be there already.
_FILLED = (_USER, _USER, _ASSISTANT, _USER)

#: A turn that must go. Others are the initial of their role, x for unknown ones, a capital if truncated.
_UNUSABLE = "#"

_SPACES = " \t\n\x0b\x0c\r"


def _settle(best: list[tuple]) -> tuple[int, tuple, tuple]:
    """Allow insertions before the next turn. Returns the least cost, the costs
    above it (which name a node) and the (edit, next state) of each state.

    Edits of equal cost differ in their letter, and the least letter wins."""
    for _ in range(3):
        best = [min(b, (best[_FILLED[q]][0] + INSERT_COST, "I", _FILLED[q])) for q, b in enumerate(best)]
    least = min(cost for cost, _, _ in best)
    return least, tuple(cost - least for cost, _, _ in best), tuple((edit, q) for _, edit, q in best)


_NEVER = 1 << 60
_END = _settle([(0 if q in (_START, _ASSISTANT) else _NEVER, "", q) for q in range(4)])


@lru_cache(None)
def _before(node: tuple, letter: str) -> tuple[int, tuple, tuple]:
    """The node for an ending with one more turn in front, and what it adds to the cost."""
    best = []
    for q in range(4):
        edits = [(node[q] + DELETE_COST, "D", q)]
        if letter != _UNUSABLE:
            extra = TRUNCATED_COST if letter.isupper() else 0
            kept, filled = _AFTER[letter.lower()].get(q), _FILLED[q]
            edits.append((node[filled] + RELABEL_COST + extra, "R", filled))
            if kept is not None:
                edits.append((node[kept] + extra, "K", kept))
        best.append(min(edits))
    return _settle(best)


def _audit(path: list[tuple]) -> str:
    """Follow the best edits from the first turn to the end."""
    letters, q, at = [], _START, len(path) - 1
    while True:
        edit, q = path[at][2][q]
        if not edit:
            return "".join(letters)
        letters.append(edit)
        at -= edit != "I"


def _best_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of sorted, reversed signatures. ``path`` holds the nodes of the present one."""
    path, costs, last = [_END], [_END[0]], ""
    for batch in batches:
        found = []
        for word in batch["reversed"].to_pylist():
            shared = len(commonprefix([last, word]))
            del path[shared + 1 :], costs[shared + 1 :]
            for letter in word[shared:]:
                path.append(_before(path[-1][1], letter))
                costs.append(costs[-1] + path[-1][0])
            found.append((costs[-1] + path[-1][1][_START], _audit(path)))
            last = word
        cost, audit = zip(*found) if found else ((), ())
        yield pa.record_batch({"reversed": batch["reversed"], "cost": pa.array(cost, pa.int64()), "audit": pa.array(audit, pa.string())})


def _turns(rows: DataFrame) -> DataFrame:
    """The turns with what decides their treatment, but without their texts."""
    said = F.rtrim(whole_text(), F.lit(_SPACES))
    role = F.coalesce(F.col("role"), F.lit(" "))
    turns = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text_digest(whole_text()).alias("digest"),
                        (said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    return turns.withColumn("copy", F.row_number().over(earlier))


_ILLEGAL = {a + b for a in "suax" for b in "suax"} - {"su", "ua", "au"}
_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, reversed string"


class _Summary:
    """What the turns of one conversation, seen in order, add up to."""

    def __init__(self):
        self.first = self.last = None
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.initial, self.letters = "", []

    def add(self, turn, initial, blank, copy, truncated):
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        self.illegal += self.initial + initial in _ILLEGAL
        self.initial = initial
        fault = "blank" if blank else "duplicate" if copy > 1 else "truncated" if truncated else None
        if fault:
            setattr(self, fault, getattr(self, fault) + 1)
        self.letters.append(_UNUSABLE if blank or copy > 1 else initial.upper() if truncated else initial)

    def row(self, conv_id):
        gaps = 0 if self.first is None else min(self.last - self.first + 1 - self.distinct, (1 << 63) - 1)
        return conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, "".join(reversed(self.letters))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each conversation of sorted turns. No conversation is held as a whole, only its signature."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "reversed"]
    types = [pa.int64()] * 6 + [pa.string()]
    to_batch = lambda rows: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    conv_id, summary = None, None
    for batch in batches:
        done = []
        for conv, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "blank", "copy", "truncated"))):
            if summary is None or conv != conv_id:
                if summary:
                    done.append(summary.row(conv_id))
                conv_id, summary = conv, _Summary()
            summary.add(*turn)
        if done:
            yield to_batch(done)
    if summary:
        yield to_batch([summary.row(conv_id)])


def find_repairs(rows: DataFrame, tmp: Intermediates) -> DataFrame:
    """Faults and cheapest edits of each conversation with at least one row.

    ``rows`` has conv_id, turn, role and text. Turns are taken in order of turn
    (nulls first), then role and digest of the text. A null role or text counts
    as a blank. Returns conv_id; gaps (numbers missing between the first and last
    turn); blank, duplicate and truncated, turns by their first fault; illegal,
    neighbours whose roles may not follow each other; cost; and audit, a letter
    for each edit: Keep, Relabel, Delete, Insert. Of equally cheap audits the
    first in the alphabet is taken. Rows without conv_id are one conversation.
    """
    initial = F.left("role", F.lit(1))
    turns = _turns(rows).withColumn("initial", F.when(initial.isin("s", "u", "a"), initial).otherwise("x"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "copy")
    thin = ordered.select("conv_id", "turn", "initial", "blank", "copy", "truncated")
    found = tmp.store(thin.mapInArrow(_summaries, _REPORT), "conversation-faults")
    words = found.select("reversed").distinct().repartitionByRange("reversed").sortWithinPartitions("reversed")
    edits = tmp.store(words.mapInArrow(_best_edits, "reversed string, cost long, audit string"), "edits")
    return tmp.store(found.join(edits, "reversed").drop("reversed"), "repairs")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, bool]]:
    """Replay the edits: batches of (conv_id, edit, role, text), deleted turns left out."""
    conv_id, audit, at, role = None, "", 0, ""
    for batch in batches:
        out = []

        def insert():
            nonlocal at, role
            while audit[at : at + 1] == "I":
                role = "assistant" if role[:1] == "u" else "user"
                out.append((conv_id, "I", role, ""))
                at += 1

        for conv, edits, own_role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if edits is not None:
                # The row with the edits comes before the turns of its conversation.
                conv_id, audit, at, role = conv, edits, 0, ""
                out.append((conv_id, None, None, None))
            else:
                edit = audit[at]
                at += 1
                if edit != "D":
                    role = own_role if edit == "K" else "assistant" if role[:1] == "u" else "user"
                    out.append((conv_id, edit, role, text))
            insert()
        yield out


def _replay(rows: DataFrame, repairs: DataFrame, write, schema: str) -> DataFrame:
    role, text = F.coalesce(F.col("role"), F.lit(" ")), whole_text()
    turns = rows.select("conv_id", F.lit(None).cast("string").alias("audit"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"), text_digest(text).alias("digest"))
    none = lambda t: F.lit(None).cast(t)
    edits = repairs.select("conv_id", "audit", none("long"), none("string"), none("string"), none("binary"))
    ordered = turns.union(edits).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").desc_nulls_last(), "turn", "role", "digest")
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(write, schema)


def _write_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types, place = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()], 0
    for turns in _repaired(batches):
        rows = []
        for conv_id, edit, role, text in turns:
            if edit is None:
                place = 0
            else:
                rows.append((conv_id, place, role, text, edit))
                place += 1
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["conv_id", "turn", "role", "text", "edit"])


def _write_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_id, digest, first = None, None, True
    to_batch = lambda rows: pa.record_batch({"conv_id": pa.array([r[0] for r in rows], pa.int64()), "digest": pa.array([r[1] for r in rows], pa.string())})
    for turns in _repaired(batches):
        done = []
        for conv, edit, role, text in turns:
            if edit is None:
                if digest:
                    done.append((conv_id, digest.hexdigest()))
                conv_id, digest, first = conv, sha256(), True
            else:
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
                first = False
        if done:
            yield to_batch(done)
    if digest:
        yield to_batch([(conv_id, digest.hexdigest())])


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, numbered from 0: conv_id, turn,
    role, text and the edit that put them there. ``repairs`` is the result of
    ``find_repairs`` over the same rows. Turns are streamed in order, so a
    conversation of any length needs no more memory than its audit."""
    return _replay(rows, repairs, _write_turns, "conv_id long, turn long, role string, text string, edit string")


def repaired_digests(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as lines of ``role:text``."""
    return _replay(rows, repairs, _write_digests, "conv_id long, digest string")
