"""Mixes against a plain water-filling calculation, on invented sources."""

from __future__ import annotations

import random

import pytest

from fraylake.llm.mixing import fair_mix, in_order
from samples import documents, odd_texts, prose


def _targets(sizes, weights=(5, 2, 1), share=1.5):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, open_ = share * sum(sizes.values()), {}, set(names)
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if rate * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: rate * weight[s] for s in open_}
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return target


def _corpus(spark, rng):
    texts, sources = odd_texts(rng), [None, "é", "Z", "a", None, "empty", "a", "b", "b", "c", "c", "empty2"]
    for _ in range(400):
        texts.append(prose(rng, rng.choice([1, 20, 200])))
        sources.append(rng.choice(["hot"] * 6 + ["a", "b", "c", "Z", None]))
    return documents(spark, texts, sources=sources), texts, sources


def test_every_source_is_taken_to_its_target(spark):
    docs, texts, sources = _corpus(spark, random.Random(5))
    sizes = {}
    for t, s in zip(texts, sources):
        sizes[s] = sizes.get(s, 0) + len((t or "").encode().split())
    want, taken = _targets(sizes), dict.fromkeys(sizes, 0)
    rows = fair_mix(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "taken").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r["size"], r.source_size) == (len((texts[r.doc_id] or "").encode().split()), sizes[r.source])
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)


def test_order_interleaves_sources_and_reruns_agree(spark):
    docs, _, _ = _corpus(spark, random.Random(6))
    first = [tuple(r) for r in in_order(fair_mix(docs)).select("row.doc_id", "row.source", "taken", "finish_time", "size").collect()]
    again = [tuple(r) for r in in_order(fair_mix(docs.repartition(7))).select("row.doc_id", "row.source", "taken", "finish_time", "size").collect()]
    assert first == again
    served = [r for r in first if r[3] is not None]
    half = {s: sum(r[4] for r in served if r[1] == s and r[3] <= 0.25) / max(1, sum(r[4] for r in served if r[1] == s)) for s in ["hot"]}
    assert 0.1 < half["hot"] < 0.5


def test_repeats_are_spread_over_the_whole_order(spark):
    docs = documents(spark, ["one two three four"] * 240, sources=["a"] * 40 + ["b"] * 200)
    schedule = fair_mix(docs, weights=(1, 1), budget_share=0.5)  # "a" is read twice, "b" in part
    assert {(r.source_size, r.target) for r in schedule.collect()} == {(160, 240.0), (800, 240.0)}
    rows = in_order(schedule).select("row.source", "row.doc_id", "taken", "finish_time").collect()
    assert sum(r.taken for r in rows) == 480 and len({r.doc_id for r in rows if r.source == "a"}) == 40
    for part in range(4):
        assert sum(r.taken for r in rows[part * 30 : part * 30 + 30] if r.source == "a") == pytest.approx(60, abs=4)
    assert all(0 < r.finish_time <= 1 for r in rows)


def test_empty_tables_and_texts(spark):
    docs = documents(spark, [None, "", " "], sources=["a", None, "a"])
    assert [(r["size"], r.taken, r.target) for r in fair_mix(docs).collect()] == [(0, 0, 0.0)] * 3
    assert fair_mix(docs.limit(0)).count() == 0
