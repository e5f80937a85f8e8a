"""Licence notices in documents, told apart by conditional compression.

A candidate block is either a sentence that grants a licence it names, or a run of the words of a
licence text or standard file header. Line breaks and comment signs count as spaces. A block is
compressed alone and with the wordings of each known licence as the compressor's dictionary. The
licences are ranked by what they save, and the first one whose name and version are the words of the
block is reported. Where none is, as with a version that is not listed, the notice is reported as it
states itself. The closest wording is then compared word by word and tells what differs.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from difflib import SequenceMatcher
from pathlib import Path

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.pretokens import MAX_REMEMBERED
from quoteflow.llm.tables import read_table, text_or_empty

_FILLER = (
    r"as published by the free software foundation|either|the|only|international|universal|unported"
    r"|generic|licen[cs]e|version|ver(?: \.)?|v(?: \.)?"
)
_VERSION = rf"(?:(?: (?:{_FILLER}))*? ?v?(?P<version>\d{{1,2}}(?:\.\d+)*)\b)?"
_VERSION_BEFORE = r"(?:version (?P<before>\d{1,2}(?:\.\d+)*) of the )?"


@dataclass(frozen=True)
class Licence:
    """Spellings of a licence's name, the wordings of its notices, and its ids by version.

    Brackets in the title hold what a notice without a version leaves out.
    """

    spellings: str
    title: str
    ids: Mapping[str, str]
    wordings: tuple[str, ...] = ()

    def pattern(self) -> str:
        plain = len(self.ids) == 1 or "(?P<version>" in self.spellings
        return self.spellings if plain else _VERSION_BEFORE + self.spellings + _VERSION

    def wordings_of(self, version: str) -> tuple[list[str], list[str]]:
        """Titles of the licence in one version, and the notices that use them."""
        own = self.ids[version]
        number = own.rsplit("-", 1)[-1] if version and "Clause" not in own else version
        title = re.sub(r"\[(.*?)\]", r"\1" if version else "", self.title).format(
            version=number, short=number.removesuffix(".0"))
        return [title, own], [*self.wordings, *(x.format(title) for x in _PHRASES), f"SPDX-License-Identifier: {own}"]

    def stated(self, name: str, version: str) -> str:
        """The id of a version, written like those of listed versions if it is not among them."""
        if version in self.ids or not version:
            return self.ids.get(version, name)
        if any("Clause" in x for x in self.ids.values()):
            return f"{name}-{version}-Clause"
        return f"{name}-{version}" if "." in version else f"{name}-{version}.0"


def _versions(name: str, *versions: str) -> dict[str, str]:
    """Ids by version, the newest last; a notice that states no version gets the bare name."""
    return {"": name} | {v.removesuffix(".0"): f"{name}-{v}" for v in versions}


def _creative_commons(name: str, short: str, long: str) -> Licence:
    return Licence(
        rf"(?:cc {short}|creative commons {long})(?! (?:nc|nd|sa|non ?commercial|no ?deriv\w*|share ?alike)\b)",
        name.replace("CC-BY", "CC BY") + "[ {version}]", _versions(name, "1.0", "2.0", "2.5", "3.0", "4.0"))


_BY, _NC, _ND, _SA = "attribution", "non ?commercial", "no ?deriv(?:ative)?s?(?: works)?", "share ?alike"
#: Licences whose names are looked for.
NOTICES = {
    "Apache": Licence(r"apache(?: software| public)?(?: licen[cs]e)?", "Apache License[, Version {version}]",
                      _versions("Apache", "2.0")),
    "MIT": Licence(r"(?:mit|expat)(?: x11| expat)?(?: licen[cs]e)?", "MIT License", {"": "MIT"}),
    "BSD": Licence(
        r"(?:(?P<before>two|three|four|\d|simplified|new|revised|modified|original)(?: clause)? )?bsd"
        r"(?: (?P<version>\d) clause)?(?: style| type)?(?: licen[cs]e)?", "BSD[ {version}-Clause] License",
        {"": "BSD", "2": "BSD-2-Clause", "3": "BSD-3-Clause"},
        ("Use of this source code is governed by a BSD-style license.",)),
    "ISC": Licence(r"isc(?: licen[cs]e)?", "ISC License", {"": "ISC"}),
    "AGPL": Licence(r"(?:gnu )?(?:affero general public licen[cs]e|agpl)",
                    "GNU Affero General Public License[, version {short}]", _versions("AGPL", "3.0")),
    "LGPL": Licence(r"(?:gnu )?(?:(?:lesser|library) general public licen[cs]e|lgpl)",
                    "GNU Lesser General Public License[, version {short}]",
                    _versions("LGPL", "2.0", "2.1", "3.0")),
    "GPL": Licence(r"(?:gnu )?(?:general public licen[cs]e|gpl)",
                   "GNU General Public License[, version {short}]", _versions("GPL", "1.0", "2.0", "3.0")),
    "MPL": Licence(r"(?:mozilla public licen[cs]e|mpl)", "Mozilla Public License[, version {version}]",
                   _versions("MPL", "1.1", "2.0"),
                   ("This file is subject to the terms of the Mozilla Public License, version 2.0.",)),
    "EPL": Licence(r"(?:eclipse public licen[cs]e|epl)", "Eclipse Public License[, version {version}]",
                   _versions("EPL", "1.0", "2.0")),
    "CC-BY-NC-SA": _creative_commons("CC-BY-NC-SA", "by nc sa", f"{_BY} {_NC} {_SA}"),
    "CC-BY-NC-ND": _creative_commons("CC-BY-NC-ND", "by nc nd", f"{_BY} {_NC} {_ND}"),
    "CC-BY-NC": _creative_commons("CC-BY-NC", "by nc", f"{_BY} {_NC}"),
    "CC-BY-ND": _creative_commons("CC-BY-ND", "by nd", f"{_BY} {_ND}"),
    "CC-BY-SA": _creative_commons("CC-BY-SA", "by sa", f"{_BY} {_SA}"),
    "CC-BY": _creative_commons("CC-BY", "by", _BY),
    "CC0": Licence(r"(?:cc0|creative commons zero)(?: 1\.0)?", "CC0 1.0", {"": "CC0-1.0"},
                   ("Dedicated to the public domain under CC0 1.0.",)),
    "proprietary": Licence(r"all rights reserved", "All rights reserved.", {"": "proprietary"}),
}
_PHRASES = ("Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "{}",
            "This work is licensed under the {}.", "This library is licensed under the {}.")
#: What a text must speak of to be looked at.
MARKERS = (
    r"(?i)licen[cs]|copyright|rights\s+reserved|public\s+domain|\bCC[ -]?(BY|0)\b|creative\s+commons"
    r"|GPL|under\s+(the\s+)?(MIT|BSD|ISC|Apache|MPL|EPL)\b|hereby\s+granted|redistribution"
)
#: Share of a licence text's words that must occur.
MIN_COVERAGE = 0.85
#: Words in a row that point to a licence text, and words without any such run that end it.
RUN_WORDS, MAX_GAP = 6, 80
#: Words around a name that its notice may span.
AROUND = 15

FOUND = (
    "array<struct<license:string,start:int,end:int,saved:double,coverage:double,"
    "missing:array<string>,added:array<string>>>"
)
#: Words, and the ends of sentences and paragraphs.
_TOKEN = re.compile(r"[^\W_]+(?:\.\d+)*|[.!?](?=\s|$)|\n[^\S\n]*\n")
_ENDS = frozenset(".!?")
#: Words that grant a licence, up to its name or to the name before it.
_GRANT = re.compile(
    r"\b(?:licen[cs]\w*|released|distributed|available|published|dedicated|governed)"
    r"(?: (?:identifier|is|are|under|by|the|a|an|terms|of|either|both|dual|and|or))* $"
)
_LISTED = re.compile(r"(?: (?:and|or|the|a|an|later|only|with|licen[cs]e|under|either|at|your|option))* ")
_NUMBERS = {"two": "2", "simplified": "2", "three": "3", "new": "3", "revised": "3", "modified": "3",
            "four": "4", "original": "4"}
#: Words of a name that do not tell licences apart.
_PLAIN = frozenset("gnu the version ver v license licence".split())


def licence_texts() -> dict[str, str]:
    """Full licence texts and standard file headers, by file name: the licence's id comes first."""
    return {x.stem: x.read_text("utf-8") for x in sorted(Path(__file__).with_name("licence_texts").glob("*.txt"))}


def _tokens(text: str) -> list[str]:
    return ["." if x[0] in ".!?\n" else x.lower() for x in _TOKEN.findall(text)]


def _compressor(wording: str) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=19, dict_data=zstandard.ZstdCompressionDict(
        wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


def _closeness(wording: list[str], block: list[str]) -> int:
    """Words of a wording that the block has in the same order, less those that it lacks."""
    steps = SequenceMatcher(None, wording, block, autojunk=False).get_matching_blocks()
    return 2 * sum(x.size for x in steps) - len(wording)


def _telling(words: list[str]) -> list[str]:
    """The words that tell a licence and its version: v2, 2 and 2.0 are the same."""
    numbers = (re.sub(r"^v(?=\d)|(?<=\d)\.0$", "", x) for x in words)
    return [x for x in numbers if x not in _PLAIN and x != "."]


class Scanner:
    """Finds the notices of texts and remembers the sentences it has judged."""

    def __init__(self, notices: Mapping[str, Licence], texts: Mapping[str, str] | None = None):
        self.notices = notices
        self.marker = re.compile(MARKERS)
        self.names = [(name, re.compile(rf"\b{x.pattern()}(?= |$)")) for name, x in notices.items()]
        self.alone = zstandard.ZstdCompressor(level=19)
        #: By licence id: its name, the words of its titles, its wordings, and a compressor that knows them.
        self.templates: dict[str, tuple[str, list[list[str]], list[list[str]], zstandard.ZstdCompressor]] = {}
        for name, notice in notices.items():
            for version, own in notice.ids.items():
                titles, phrases = notice.wordings_of(version)
                words = [[x for x in _tokens(phrase) if x != "."] for phrase in phrases]
                known = _compressor(" . ".join(" ".join(x) for x in words))
                self.templates[own] = name, [_telling(_tokens(x)) for x in titles], words, known
        self.judged: dict[tuple[str, str], dict] = {}
        self.texts = licence_texts() if texts is None else texts
        self.text_words = {name: [x for x in _tokens(text) if x != "."] for name, text in self.texts.items()}
        self.runs: dict[tuple[str, ...], list[tuple[str, int]]] = defaultdict(list)
        for name, words in self.text_words.items():
            for i, run in enumerate(zip(*(words[j:] for j in range(RUN_WORDS)))):
                self.runs[run].append((name, i))
        self.runs = dict(self.runs)

    def scan(self, text: str) -> list[dict]:
        if not self.marker.search(text):
            return []
        tokens = _tokens(text)
        named, long = self._named(tokens), self._long(tokens)
        if not named and not long:
            return []
        spans = [x.span() for x in _TOKEN.finditer(text)]
        found = []
        for name, first, last, verdict in long:
            title = next((x for x in named if first <= x[2] < first + 2 * AROUND and x[1][-1].isdigit()), None)
            start, end = spans[first][0], spans[last - 1][1]
            data = text[start:end].encode("utf-8", "surrogatepass")
            saved = 1 - len(_compressor(self.texts[name]).compress(data)) / len(self.alone.compress(data))
            found.append({"license": title[1] if title else name.split(".header")[0], "start": start,
                          "end": end, "saved": saved, **verdict})
        for i, (name, own, first, last) in enumerate(named):
            # "All rights reserved" just before a licence text takes nothing back from it.
            if any(a <= first < b or name == "proprietary" and 0 <= a - last <= 3 for _, a, b, _ in long):
                continue
            low = max(first - AROUND, named[i - 1][3] if i else 0)
            high = min(last + AROUND, named[i + 1][2] if i + 1 < len(named) else len(tokens))
            low = max([low, *(j + 1 for j in range(low, first) if tokens[j] == ".")])
            high = min([high, *(j for j in range(last, high) if tokens[j] == ".")])
            verdict = dict(self.judge(name, own, tokens[low:high], first - low, last - low))
            start, end = spans[low + verdict.pop("first")][0], spans[low + verdict.pop("last") - 1][1]
            found.append({**verdict, "start": start, "end": end + (text[end : end + 1] in _ENDS)})
        return sorted(found, key=lambda x: x["start"])

    def _named(self, tokens: list[str]) -> list[tuple[str, str, int, int]]:
        """Licence names that are granted: name, id and the tokens from first to before last."""
        joined, hits = " ".join(tokens), []
        for name, pattern in self.names:
            for match in pattern.finditer(joined):
                hits.append((match.start(), -match.end(), name, match))
        found, done = [], 0
        for start, end, name, match in sorted(hits, key=lambda x: x[:2]):
            if start < done:
                continue
            granted = (
                re.search("licen[cs]e|cc0|creative commons|reserved", match[0])
                or re.match(" licen[cs]e", joined[-end:])
                or _GRANT.search(joined[max(0, start - 100) : start])
                or found and _LISTED.fullmatch(joined[done:start])
            )
            if granted:
                done = -end
                first = joined.count(" ", 0, start)
                found.append((name, self._id(name, match), first, first + match[0].count(" ") + 1))
        return found

    def _id(self, name: str, match: re.Match) -> str:
        stated = match.groupdict()
        version = stated.get("version") or stated.get("before") or ""
        return self.notices[name].stated(name, _NUMBERS.get(version, version).removesuffix(".0"))

    def _long(self, tokens: list[str]) -> list[tuple[str, int, int, dict]]:
        """Licence texts and headers: name, tokens from first to before last, and differences."""
        at = [i for i, x in enumerate(tokens) if x != "."]
        words = [tokens[i] for i in at]
        hits: dict[str, list[list[tuple[int, int]]]] = defaultdict(list)
        for i, run in enumerate(zip(*(words[j:] for j in range(RUN_WORDS)))):
            if run not in self.runs:
                continue
            places = defaultdict(list)
            for name, place in self.runs[run]:
                places[name].append(place)
            for name, own in places.items():
                parts, size = hits[name], len(self.text_words[name])
                before = parts[-1][-1] if parts else (-MAX_GAP - 1, 0)
                later = bisect_left(own, before[1])
                place = own[later] if later < len(own) else own[0]
                again = before[1] > size / 2 and place < size / 4
                if i - before[0] > max(MAX_GAP, size // 10) or again or not parts:
                    parts.append([])
                    place = own[0]
                parts[-1].append((i, place))
        found = []
        for name, parts in hits.items():
            wording = self.text_words[name]
            for part in parts:
                first, last = part[0][0], part[-1][0] + RUN_WORDS
                known = {p + j for _, p in part for j in range(RUN_WORDS)}
                same = {i + j for i, _ in part for j in range(RUN_WORDS)}
                coverage = len(known) / len(wording)
                if coverage >= MIN_COVERAGE:
                    fit = 2 * len(same) / (len(wording) + last - first)
                    found.append((fit, name, at[first], at[last - 1] + 1, {
                        "coverage": coverage,
                        "missing": [x for i, x in enumerate(wording) if i not in known],
                        "added": [words[i] for i in range(first, last) if i not in same]}))
        # A header inside a full text is part of it; of texts that share words the closer one counts.
        kept: list[tuple[str, int, int, dict]] = []
        for _, name, first, last, verdict in sorted(found, key=lambda x: (".header" in x[1], -x[0])):
            if all(last <= a or b <= first for _, a, b, _ in kept):
                kept.append((name, first, last, verdict))
        return kept

    def judge(self, name: str, own: str, block: list[str], first: int, last: int) -> dict:
        """How a block of words that names a licence differs from the closest of its wordings."""
        key = own, f"{first} {last} {' '.join(block)}"
        if key not in self.judged:
            if len(self.judged) > MAX_REMEMBERED // 10:
                self.judged.clear()
            self.judged[key] = self._judge(name, own, block, first, last)
        return self.judged[key]

    def _judge(self, name: str, own: str, block: list[str], first: int, last: int) -> dict:
        data = " ".join(block).encode("utf-8", "surrogatepass")
        size = len(self.alone.compress(data))
        saved = {x: 1 - len(known.compress(data)) / size for x, (*_, known) in self.templates.items()}
        ranked = sorted(saved, key=saved.get, reverse=True)
        mention = _telling(block[first:last])
        own = next((x for x in ranked if mention in self.templates[x][1]), own)
        closest = own if own in saved else next(x for x in ranked if self.templates[x][0] == name)
        wording = max(self.templates[closest][2], key=lambda x: _closeness(x, block))
        steps = SequenceMatcher(None, wording, block, autojunk=False).get_opcodes()
        equal = [x for x in steps if x[0] == "equal"]
        first = min([first, *(x[3] for x in equal)])
        last = max([last, *(x[4] for x in equal)])
        missing, added = [], []
        for kind, a, b, c, d in steps:
            if kind != "equal":
                missing += wording[a:b]
                added += [x for x in block[max(c, first) : min(d, last)] if x != "."]
        return {"license": own, "saved": saved[closest], "coverage": 1 - len(missing) / len(wording),
                "missing": missing, "added": added, "first": first, "last": last}


def find_notices(text: Column, notices: Mapping[str, Licence] = NOTICES) -> Column:
    """Licence notices in a text column with their offsets and differences; null has none."""
    texts = licence_texts()

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(notices, texts)
        for batch in batches:
            yield batch.map(scanner.scan)

    return found(text)


def notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents: where it stands and how its wording differs."""
    text = text_or_empty("text")
    return (
        read_table(spark, tables_dir, "documents").filter(text.rlike(MARKERS))
        .select("doc_id", F.explode(find_notices(text)).alias("notice"))
        .select("doc_id", "notice.*")
    )
