"""Find license notices in texts, also when they are reworded or broken up.

Templates of notices are kept as winnowed fingerprints: of each window of
neighbouring word groups, the one with the least hash goes into an inverted index.
A notice that is changed in a few places still has a run of unchanged words, and
the groups are short enough that every such run holds a fingerprint. Where a text
has one, its template is aligned with the text around it, in both directions and
within a band. Words that tell licenses apart (names, versions, terms like
NonCommercial) must all be there, with no other such word among them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraylake.llm.license_texts import TEMPLATES

#: Words that the text may insert on the way through a template, at most; short templates allow fewer.
BAND = 12
#: Templates of so few words say too little without their form of "license".
SHORT = 5
#: Share of a template that must be found.
COVERAGE = 0.8

#: Words that tell licenses apart, beside versions.
TELLING = frozenset(
    "affero agpl apache artistic boost bsd cc cc0 creative eclipse gnu gpl isc lesser lgpl mit mozilla nc nd sa zlib".split()
)
#: Other spellings of a word.
SAME = {"licence": "license", "licenced": "licensed", "noncommercial": "nc", "commercial": "nc", "sharealike": "sa", "alike": "sa"}
SAME |= dict.fromkeys(["noderivatives", "noderivs", "derivatives", "derivs"], "nd")

_WORD = re.compile(r"[vV]?\d+(?:\.\d+)+|[aAlL]?[gG][pP][lL](?=[vV]?\d)|[^\W_]+")
_VERSION = re.compile(r"v?(\d(?:\.\d+)*?)(?:\.0)*")


def _normal(tokens: list[str]) -> list[str]:
    """Lower-case words with one spelling each; versions as ``v3`` or ``v2.1``."""
    words = []
    for word in tokens:
        if word in SAME:
            word = SAME[word]
        elif word[-1].isdigit():
            if number := _VERSION.fullmatch(word):
                word = f"v{number[1]}"
        elif word == "library" and "gnu" in words[-2:]:
            word = "lesser"  # the former name of the same license
        words.append(word)
    return words


def _tells(word: str) -> bool:
    return word in TELLING or (word[0] == "v" and word[1:2].isdigit())


class _Template(NamedTuple):
    name: str
    words: list[str]
    need: int  # words that must be found
    core: list[str]  # from the first telling word to the version, or to the last telling word
    first: int  # place of the first telling word


def _template(name: str, text: str, coverage: float) -> _Template:
    words = _normal(_WORD.findall(text.lower()))
    need = next((n for n in range(1, len(words)) if n >= coverage * len(words)), len(words))
    telling = [i for i, w in enumerate(words) if _tells(w)]
    while telling and words[telling[0]] not in TELLING:  # numbers before any name, or without one, count items
        del telling[0]
    if not telling:
        return _Template(name, words, need, [], 0)
    end = next((i for i in telling if words[i] not in TELLING and i > telling[0]), telling[-1])
    return _Template(name, words, need, words[telling[0] : end + 1], telling[0])


def _fingerprints(template: _Template) -> dict[int, tuple[str, ...]]:
    """Word groups, by place, of which every notice holds one if it departs from
    the template in no more places than words may be missing (in one, at least)."""
    size = len(template.words)
    breaks = max(1, size - template.need)
    run = max(1, -(-(size - breaks) // (breaks + 1)))  # the longest unchanged run has at least so many words
    group = run if run < 3 else run - 1
    groups = list(zip(*(template.words[i:] for i in range(group))))
    least = lambda i: (crc32(" ".join(groups[i]).encode()), i)
    window = run - group + 1
    return {i: groups[i] for start in range(len(groups) - window + 1) for i in [min(range(start, start + window), key=least)]}


def _extend(template: list[str], words: list[str], band: int) -> tuple[int, int]:
    """Most template words found in order, and the fewest of ``words`` that hold them."""
    at = defaultdict(list)
    for j, word in enumerate(words, 1):
        at[word].append(j)
    reach = [0]  # by number of template words found
    for k, word in enumerate(template, 1):
        for j in reversed(at.get(word, ())):
            if abs(j - k) <= band:
                n = bisect_left(reach, j)
                reach[n : n + 1] = [j]
    return len(reach) - 1, reach[-1]


def _align(template: _Template, words: list[str], at: int, place: int) -> tuple[int, int, int] | None:
    """Template words found around ``at``, where the one of ``place`` stands, the first and the last place."""
    size, core = len(template.words), template.core
    band = max(min(BAND, size - 2), size - template.need, 1)
    if core:
        _, reach = _extend(core[1:], words[at + 1 : at + len(core) + band], band)
        if list(filter(_tells, words[at : at + reach + 1])) != list(filter(_tells, core)):
            return None
    before, after = words[max(0, at - place - band) : at], words[at + 1 : at - place + size + band]
    if len(set(template.words).difference(before, after, [words[at]])) > size - template.need:
        return None
    left, back = _extend(template.words[:place][::-1], before[::-1], band)
    right, on = _extend(template.words[place + 1 :], after, band)
    if left + 1 + right < template.need:
        return None
    first, last = at - back, at + on
    named = lambda found: any(w.startswith("licens") for w in found)
    if size <= SHORT and named(template.words) and not named(words[first : last + 1]):
        return None
    return left + 1 + right, first, last


def _finder(templates: Mapping[str, str], coverage: float, fingerprints=_fingerprints):
    """A function that yields (license, coverage, start, end) of every notice in a text."""
    known = [_template(name, text, coverage) for name, text in templates.items()]
    vocabulary = {t.name: frozenset(t.words) for t in known}
    index = defaultdict(lambda: defaultdict(list))
    for template in known:
        for place, group in fingerprints(template).items():
            index[len(group)][group].append((template, place))

    def anchors(words: list[str]) -> Iterator[tuple[_Template, int, int]]:
        """Places from which a template may be aligned: where its first telling word
        stands near a fingerprint, or the fingerprint itself if it has none."""
        present = set(words)
        possible = {t.name for t in known if present.issuperset(filter(_tells, t.core)) and len(vocabulary[t.name] - present) <= len(t.words) - t.need}
        for size, groups in index.items() if possible else ():
            for at, group in enumerate(zip(*(words[i:] for i in range(size)))):
                for template, place in groups.get(group, ()):
                    if template.name not in possible:
                        continue
                    if not template.core:
                        yield template, at, place
                        continue
                    middle, reach = at - place + template.first, BAND + len(template.words)
                    for i in range(max(0, middle - reach), min(len(words), middle + reach + 1)):
                        if words[i] == template.core[0]:
                            yield template, i, template.first

    def places(text: str) -> Iterator[tuple[str, float, int, int]]:
        words = _normal(_WORD.findall(text.lower()))
        found, tried = set(), set()
        for template, at, place in anchors(words):
            if (template.name, at, place) not in tried:
                tried.add((template.name, at, place))
                if aligned := _align(template, words, at, place):
                    n, first, last = aligned
                    size = len(template.words)
                    found.add((size - 2 * n, -n / size, first, last, template.name))
        tokens = list(_WORD.finditer(text)) if found else []
        taken = set()  # a place belongs to the template with the most words found over those not found
        for _, share, first, last, name in sorted(found):
            if taken.isdisjoint(range(first, last + 1)):
                taken.update(range(first, last + 1))
                yield name, -share, tokens[first].start(), tokens[last].end()

    return places


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """Find every template in every text.

    Returns one row per place: doc_id, license, coverage (share of the template's
    words), start and end (in characters, the end exclusive). A text without a
    notice, a null or an empty one has no row; a repeated row has its places again.
    Templates of fewer than three words are found as a whole.
    """
    places = _finder(templates, coverage)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *p) for i, t in zip(batch.doc_id, batch.text) for p in places(t)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "start", "end"]).astype({"doc_id": "object"})

    return docs.where("text is not null").select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        scan, "doc_id string, license string, coverage double, start long, end long"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))
