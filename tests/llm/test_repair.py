"""The repairs of made-up conversations are the cheapest there are."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

from fraylake.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        last = (text or "").rstrip(" \t\n\x0b\x0c\r")[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Try edits in order of cost and letters until the roles fit."""
    found = faults(rows)
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, i, said = heapq.heappop(queue)
        initials = "".join(role[:1] for role, _ in said)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, said
        for role in ("user", "assistant"):
            if initials[-1:] != role[0]:
                heapq.heappush(queue, (cost + 2, audit + "I", i, (*said, (role, ""))))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, said))
            if found[i] in ("", "truncated"):
                extra = found[i] == "truncated"
                heapq.heappush(queue, (cost + extra, audit + "K", i + 1, (*said, (role or " ", text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 2, audit + "R", i + 1, (*said, (other, text))))


def expected(rows):
    found, (cost, audit, said) = faults(rows), cheapest(rows)
    turns = [t for t, _, _ in rows if t is not None]
    initials = [(r or " ")[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    digest = sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest()
    return (gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), said, digest


def test_repairs_equal_an_exhaustive_search(spark, tmp):
    rng = random.Random(5)
    # Made-up turns: odd roles, blanks, repeats and cut sentences.
    roles, texts = ["user", "user", "assistant", "assistant", "system", "tool", None], ["Hi.", "Yes!", "No", "é漢?", " \n", "", None, "So \t"]
    chats = {None: [(0, "user", "Hi."), (1, "assistant", "Yes!")]}
    for conv in range(150):
        turns = sorted(rng.sample(range(9), rng.randint(1, 4)))
        if rng.random() < 0.2:
            turns[0] = None
        chats[conv] = [(t, rng.choice(roles), rng.choice(texts)) for t in turns]
    chats[7] = [(None, "user", "Hi.")]
    rows = spark.createDataFrame([(c, *r) for c, turns in chats.items() for r in turns], SCHEMA).repartition(5)
    repairs = repair.find_repairs(rows, tmp)
    digests = dict(repair.repaired_digests(rows, repairs).collect())
    turns = {}
    for r in sorted(repair.repaired_turns(rows, repairs).collect(), key=lambda r: r.turn):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    got = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    assert got.keys() == chats.keys()
    for conv, chat in chats.items():
        want, said, digest = expected(chat)
        assert (got[conv], turns.get(conv, []), digests[conv]) == (want, list(said), digest), chat


def test_a_very_long_conversation_and_none(spark, tmp):
    rows = spark.range(40_000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Line ', id, if(id = 777, '', '.')) text", "'x' audit")
    found = repair.find_repairs(rows, tmp)
    assert [tuple(r) for r in found.collect()] == [(1, 0, 0, 0, 1, 0, 1, "K" * 40_000)]
    assert repair.repaired_turns(rows, found).count() == 40_000
    nothing = repair.find_repairs(rows.limit(0), tmp)
    assert nothing.count() == repair.repaired_digests(rows.limit(0), nothing).count() == 0


def test_endings_are_shared():
    """However many signatures there are, few nodes are worked out."""
    rng = random.Random(1)
    words = sorted("".join(rng.choice("suaxSUAX#") for _ in range(rng.randrange(30))) for _ in range(3000))
    repair._before.cache_clear()
    path = []
    for word in words:
        node = repair._END
        for letter in word:
            node = repair._before(node[1], letter)
        path.append(node[1])
    assert repair._before.cache_info().misses < 300
