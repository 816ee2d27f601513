"""Personal data in texts: strict patterns, plus a weakly supervised classifier.

E-mail and network addresses, card and phone numbers that keep their format are
certain. Looser candidates (spelled-out addresses, numbers that miss a check,
phone numbers without a country, names) are voted on by labelers: the format, a
gazetteer, the words before, and what touches the span. Each labeler may accept,
reject or abstain. Expectation-maximisation estimates from all candidates of the
corpus how far each labeler can be trusted and how likely each candidate is
personal data; a classifier over the candidates' own features is trained on these
estimates and decides.

Spark evaluates everything about texts with built-in functions. The driver only
sees how many candidates share each combination of votes and features, a table
whose size does not depend on the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraylake.llm.text import let, whole_text
from fraylake.session import Intermediates

#: Kinds of the strict patterns, in the order in which equal starts are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "name")

# Possessive quantifiers and look-arounds keep the search linear in long texts
# and find the same leftmost matches as the plain patterns.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
_PHONE = r"\+[0-9](?:[ ().-]*+[0-9]){9,14}+(?![ ().-]*+[0-9])"
_IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"
_LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}+)++",
    "phone": r"(?=[(0-9])(?<![0-9+(.-])(?<![0-9] )\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9]|[ .-][0-9])",
    "name": r"\p{Lu}(?<![\p{L}.]\p{Lu})\p{Ll}{1,20}+\.? \p{Lu}\p{Ll}{1,20}+(?: \p{Lu}\p{Ll}{1,20}+)?+(?!\p{L})",
}

#: Text without any of these has no match, which is cheap to see.
_NEEDS = {_EMAIL: ["@"], _PHONE: ["+"], _LOOSE["email"]: ["at)", "at]"]}

#: Common given names and titles, and endings of mail domains.
NAMES = "Mr Mrs Ms Dr Prof Herr Frau Señor Señora Monsieur Madame Anna David Elena Hans James Jean John José Juan Karl Laura Maria Marie Mary Michael Peter Pierre Robert Sarah Thomas"
DOMAINS = "com org net edu gov info io de fr es uk"
#: Words that announce personal data.
CUES = {
    "email": "mail write contact correo",
    "ip": "ip address server host adresse",
    "card": "card visa mastercard account karte carte tarjeta",
    "phone": "phone tel call mobile fax telefon téléphone teléfono",
    "name": "name by called from signed nom nombre",
}

LABELERS = ("format", "gazetteer", "context", "setting")
#: Sure enough to be reported.
THRESHOLD = 0.9


def _spans(text: Column, pattern: str) -> Column:
    """Leftmost matches with their place in characters, the 20 characters before and the one after."""
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")

    def places(start, run):
        """Start of every piece of a run and of what follows it."""
        add = lambda at, piece: F.concat(at, F.array(F.element_at(at, -1) + F.length(piece["gap"]) + F.length(piece["value"])))
        return F.aggregate(run, F.array(start), add)

    def described(piece, at):
        start = at + F.length(piece["gap"])
        before, after = F.right(piece["gap"], F.lit(20)), F.left(piece["next"], F.lit(1))
        end = start + F.length(piece["value"])
        return F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"), before.alias("before"), after.alias("after"))

    def placed(gaps):
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        pieces = F.transform(matches, lambda m, i: F.struct(F.get(gaps, i).alias("gap"), m.alias("value"), F.get(gaps, i + 1).alias("next")))
        return let(pieces, in_runs)

    def in_runs(pieces):
        # Adding to an array copies it, so places are added up in runs of about the square root of their number.
        size = F.ceil(F.sqrt(F.size(pieces))).cast("int")
        firsts = F.when(F.size(pieces) > 0, F.sequence(F.lit(1), F.size(pieces), F.greatest(size, F.lit(1)))).otherwise(F.array().cast("array<int>"))
        length = lambda run: F.aggregate(run, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.length(p["value"]))
        runs = F.transform(firsts, lambda i: F.slice(pieces, i, size))
        starts = F.aggregate(runs, F.array(F.lit(0)), lambda at, run: F.concat(at, F.array(F.element_at(at, -1) + length(run))))
        each = lambda run, at: F.zip_with(run, F.slice(places(at, run), F.lit(1), F.size(run)), described)
        return F.flatten(F.zip_with(runs, F.slice(starts, F.lit(1), F.size(runs)), each))

    possible = F.regexp_like(text, F.lit(pattern))
    if pattern in _NEEDS:
        possible = reduce(Column.__or__, [F.contains(text, F.lit(n)) for n in _NEEDS[pattern]]) & possible
    return F.when(possible, let(F.split(text, pattern, -1), placed)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _votes(kind: str, span: Column, base: Column) -> list[Column]:
    """Accept (1), reject (-1) or abstain (0), for each labeler."""
    value, before = span["value"], F.lower(span["before"])
    sure = lambda c: F.when(c, 1).otherwise(-1)
    gazetteer = {
        "email": sure(F.regexp_like(F.lower(value), F.lit(rf"\b(?:{'|'.join(DOMAINS.split())})[)\]]?$"))),
        "card": sure(F.regexp_like(value, F.lit("^[3-6]"))),
        "name": sure(F.regexp_like(value, F.lit(rf"^(?:{'|'.join(NAMES.split())})\b"))),
    }
    checked = F.when(base, 1).otherwise(-1 if kind in ("ip", "card") else 0)
    cue = F.when(F.regexp_like(before, F.lit(rf"\b(?:{'|'.join(CUES[kind].split())})\b")), 1).otherwise(0)
    touched = F.regexp_like(span["before"], F.lit(r"[\p{L}0-9_=/#]$")) | F.regexp_like(span["after"], F.lit(r"^[\p{L}0-9_=/#]"))
    return [checked, gazetteer.get(kind, F.lit(0)), cue, F.when(touched, -1).otherwise(0)]


def _features(kind: str, span: Column, base: Column) -> list[Column]:
    """A few coarse values that describe the span itself."""
    value = span["value"]
    digits = F.length(_digits(value)) / F.length(value)
    return [
        F.when(base, "strict").otherwise("loose"),
        F.least(F.floor(F.length(value) / 8), F.lit(4)).cast("string"),
        F.round(digits * 2).cast("int").cast("string"),
        F.when(F.regexp_like(value, F.lit(rf"^(?:{'|'.join(NAMES.split())})\b")), "listed").otherwise("other"),
    ]


def _candidates(text: Column) -> Column:
    """All spans of a text, strict and loose, with votes and features."""

    def described(kind: str, pattern: str, base) -> Column:
        def one(s):
            strict = base(s["value"])
            return F.struct(
                s["start"].alias("start"),
                F.lit(KINDS.index(kind)).alias("kind"),
                s["end"].alias("end"),
                strict.alias("base"),
                F.array(*_votes(kind, s, strict)).alias("votes"),
                F.array(*_features(kind, s, strict)).alias("features"),
            )

        return F.transform(_spans(text, pattern), one)

    always, never = (lambda v: F.lit(True)), (lambda v: F.lit(False))
    return F.concat(
        described("email", _EMAIL, always),
        described("ip", _IP, lambda v: F.regexp_like(v, F.lit(_IP_PARTS))),
        described("card", _CARD, lambda v: F.call_function("luhn_check", _digits(v))),
        described("phone", _PHONE, always),
        *[described(kind, pattern, never) for kind, pattern in _LOOSE.items()],
    )


def _estimate(groups: list, rounds: int = 30) -> list[float]:
    """Probability that the candidates of each group (votes, n) are personal data.

    Where the format decides, it is certain, and anchors the other labelers: strict
    matches are personal data, numbers that miss their check are not. The rest
    start from their votes."""
    certain = [{1: 1.0, -1: 0.0}.get(g.votes[0]) for g in groups]
    start = [min(0.9, max(0.1, 0.3 + 0.2 * sum(g.votes))) for g in groups]
    truth = [p if c is None else c for p, c in zip(start, certain)]
    for _ in range(rounds):
        seen = {c: [defaultdict(lambda: 0.5) for _ in LABELERS] for c in (0, 1)}
        mass = [1.0, 1.0]
        for g, p in zip(groups, truth):
            for c, share in ((1, p), (0, 1 - p)):
                mass[c] += g.n * share
                for labeler, vote in zip(seen[c], g.votes):
                    labeler[vote] += g.n * share
        odds = [
            math.log(mass[1] / mass[0])
            + sum(math.log(yes[v] / (mass[1] + 0.5)) - math.log(no[v] / (mass[0] + 0.5)) for yes, no, v in zip(seen[1], seen[0], g.votes))
            for g in groups
        ]
        truth = [1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) if c is None else c for o, c in zip(odds, certain)]
    return truth


def _train(groups: list) -> dict[str, float]:
    """Evidence (log odds) of each kind and feature value among loose candidates, from the estimated truth."""
    uses = defaultdict(lambda: [0.5, 0.5])  # doubted, believed
    for g, p in zip(groups, _estimate(groups)):
        if "strict" in g.features:
            continue
        for c, share in ((1, p), (0, 1 - p)):
            for i, value in enumerate(g.features[1:]):
                uses[f"{g.kind}/{i}/{value}"][c] += g.n * share
            uses[f"{g.kind}"][c] += g.n * share
    prior = {k: math.log(yes / no) for k, (no, yes) in uses.items() if "/" not in k}
    return prior | {k: math.log(yes / no) - prior[k.split("/")[0]] for k, (no, yes) in uses.items() if "/" in k}


def find_personal_data(docs: DataFrame, tmp: Intermediates) -> DataFrame:
    """Find personal data in every text.

    Returns one row per input row: doc_id and ``found``, an array of (start, kind,
    end, base) ordered by start and kind; places count characters, the end is
    exclusive, ``base`` tells strict matches from classified ones. Strict matches
    always stay; a classified span never overlaps one. Null and empty texts have
    none. Repeated rows get equal results. ``tmp`` holds tables that the result reads.
    """
    spans = tmp.store(docs.select("doc_id", _candidates(whole_text()).alias("spans")), "candidates")
    each = spans.select(F.explode("spans").alias("s")).select("s.*")
    evidence = _train(each.groupBy("kind", "votes", "features").agg(F.count("*").alias("n")).collect())
    known = F.create_map(*[F.lit(x) for pair in evidence.items() for x in pair]) if evidence else F.lit(None).cast("map<string,double>")

    def likely(s):
        kind = s["kind"].cast("string")
        keys = F.concat(F.array(kind), F.transform(F.slice(s["features"], 2, len(LABELERS)), lambda f, i: F.concat(kind, F.lit("/"), i.cast("string"), F.lit("/"), f)))
        odds = F.aggregate(keys, F.lit(0.0), lambda total, k: total + F.coalesce(F.try_element_at(known, k), F.lit(0.0)))
        return odds > math.log(THRESHOLD / (1 - THRESHOLD))

    strict = F.filter("spans", lambda s: s["base"])
    free = lambda s, taken: ~F.exists(taken, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    added = F.filter("spans", lambda s: ~s["base"] & likely(s) & free(s, strict))
    short = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["base"].alias("base"))
    return spans.select("doc_id", F.array_sort(F.transform(F.concat(strict, added), short)).alias("found"))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
