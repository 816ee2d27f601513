"""Personal data against the plain patterns; every address and number is made up for the test."""

from __future__ import annotations

import random
import re

from fraylake.llm.pii import BASE_KINDS, KINDS, find_personal_data
from samples import documents, odd_texts, prose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
        "card": 14 <= len(digits) <= 19 and _luhn(digits),
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def _expected(text):
    return sorted((m.start(), i, m.end()) for i, k in enumerate(BASE_KINDS) for m in re.finditer(PLAIN[k], text or "") if _valid(k, m.group()))


def test_strict_spans_equal_the_plain_patterns(spark, tmp):
    rng = random.Random(9)
    bits = ["a.b@mail.example.com", "_x@y.co", "a@b.c.d", "@", ".", "..", "1.2.3.4", "300.1.2.3.4", "010.255.0.1.", "4111 1111 1111 1111", "4111-1111-1111-1112",
            "+1 (017) 555-7713", "+33 1 23 45 67 89", "+", "12", " - ", "-", " ", "é𝒳", "00000000000000", "7" * 25, "mail", "x@y", "1 2 3", "(", ")"]
    texts = [t if t is None or len(t) < 1000 else t[:2000] for t in odd_texts(rng)]
    texts += ["".join(rng.choice(bits) + rng.choice(["", "", " "]) for _ in range(rng.randrange(1, 25))) for _ in range(1500)]
    got = {r.doc_id: [tuple(s)[:3] for s in r.found if s.base] for r in find_personal_data(documents(spark, texts), tmp).collect()}
    want = {i: _expected(t) for i, t in enumerate(texts)}
    assert got == want
    assert {k for spans in want.values() for _, k, _ in spans} == set(range(4))


def test_long_texts_take_linear_time(spark, tmp):
    texts = ["a" * 20_000, "1" * 20_000, "a." * 10_000 + "@", "a@b" + ".c" * 5_000, "+1" + " (" * 10_000, "1.2." * 5_000, "log a@b.cd " * 100_000]
    got = {r.doc_id: len(r.found) for r in find_personal_data(documents(spark, texts), tmp).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 1, 4: 0, 5: 2_500, 6: 100_000}


def test_the_classifier_adds_likely_spans_and_leaves_clean_texts_alone(spark, tmp):
    rng = random.Random(10)
    texts = [prose(rng, 30) + " Anbar Thenti. Ore " + prose(rng, 5) for _ in range(300)]
    texts += [f"{prose(rng, 5)} signed Anna Miller{i % 7 * 'x'} on {prose(rng, 5)}" for i in range(40)]
    texts += [f"number {4111111111111112 + i * 10} is no card" for i in range(0, 90, 9) if not _luhn(str(4111111111111112 + i * 10))]
    kinds = {r.doc_id: [KINDS[s.kind] for s in r.found] for r in find_personal_data(documents(spark, texts), tmp).collect()}
    assert sum(kinds[i] == ["name"] for i in range(300, 340)) >= 36
    assert not any(kinds[i] for i in kinds if not 300 <= i < 340)


def test_empty_tables(spark, tmp):
    assert find_personal_data(documents(spark, ["x"]).limit(0), tmp).count() == 0
