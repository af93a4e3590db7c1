"""Recognises licences by their sentences.

Texts are cut into pieces at line breaks and sentence ends and normalised to lower-case words, which also
drops comment marks. A known licence sentence may lie anywhere in the pieces and run over several of them,
so that wrapped notices are found too. Each known sentence becomes one character, so that a document turns
into a short sequence; what lies between the sentences is left out. Ordered rules then name the licence of
a run of characters. A longer notice is named before the shorter ones that it holds.

Everything runs as built-in column expressions on single rows; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences are patterns over lower-case words; one space separates words, and * stands for 1 to 12 words.
_GRANT = "(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?"
_GNU = {"GPL": "gnu general public license", "LGPL": "gnu (?:lesser|library) general public license", "AGPL": "gnu affero general public license"}
_GNU_VERSIONS = [("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")]


def _gnu_notices() -> dict[str, list[str]]:
    """The notices of each version: those that allow later versions stand before those that do not."""
    found = {}
    for family, version in _GNU_VERSIONS:
        title, number = _GNU[family], version.removesuffix(".0").replace(".", " ")
        later = "(?: of the license)?(?: or at your option any later version| or any later version| or later)"
        found[f"{family}-{version}-or-later"] = [
            f"under the terms of the {title} as published by the free software foundation (?:either )?version {number}{later}",
            f"{_GRANT}{title} (?:version |v )?{number}(?: 0)?{later}"]
        found[f"{family}-{version}-only"] = [
            f"under the terms of the {title} version {number}(?: only)? as published by the free software foundation",
            f"under the terms of the {title} as published by the free software foundation version {number}(?: of the license)?",
            f"{_GRANT}{title} (?:version |v )?{number}(?! [0-9])"]
    return found


# Sentences that name a licence by themselves.
NOTICES = _gnu_notices() | {
    "Apache-2.0": [_GRANT + "apache license (?:version |v )?2 0", "apache license version 2 0 january 2004"],
    "MIT": [_GRANT + "mit license"],
    "ISC": [_GRANT + "isc license",
            "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted "
            "provided that the above copyright notice and this permission notice appear in all copies"],
    "BSD-2-Clause": [_GRANT + "(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: license)?"],
    "BSD-3-Clause": [_GRANT + "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: license)?"],
    "MPL-2.0": ["subject to the terms of the mozilla public license (?:version |v )?2 0", _GRANT + "mozilla public license (?:version |v )?2 0"],
    "CC0-1.0": ["to the extent possible under law * waived all copyright and related or neighboring rights to",
                _GRANT + "(?:cc0|creative commons zero)", "cc0 1 0 universal"],
    "Unlicense": ["this is free and unencumbered software released into the public domain"],
} | {
    f"CC-BY{''.join('-' + p.upper() for p in parts)}-4.0": [
        _GRANT + " ".join(["cc by", *parts, "4 0"]),
        _GRANT + " ".join(["(?:a )?creative commons attribution", *(long[p] for p in parts), "4 0 international"])]
    for long in [{"nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s"}]
    for parts in ([], ["nc"], ["sa"], ["nd"], ["nc", "sa"], ["nc", "nd"])
}

# Sentences that name a licence only together with others.
PARTS = {
    "permission": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "inclusion": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
              "disclaimer in the documentation and or other materials provided with the distribution",
    "advertising": "all advertising materials mentioning features or use of this software must display the following acknowledge?ment",
    "endorsement": "(?:neither the names? of * nor the names? of * may|the names? of * may not) be used to endorse or promote products "
                   "derived from this software without (?:specific )?prior written permission",
}

# Sentences in their order, and the licence that they name; the first rule that fits takes its sentences.
RULES = [
    (["source", "binary", "advertising", "endorsement"], "BSD-4-Clause"),
    (["source", "binary", "endorsement"], "BSD-3-Clause"),
    (["source", "binary"], "BSD-2-Clause"),
    (["permission", "inclusion"], "MIT"),
    (["inclusion"], "MIT"),
]

# A text without any of these words has no licence sentence; most texts are left at this test.
CUES = "(?i)licen[sc]e|redistribut|copyright|public domain|cc0"
# A line that names licences by their identifiers, which may be joined.
_DECLARED = r"SPDX-License-Identifier:[ \t(]*([A-Za-z0-9.+-]+(?:[ \t()]+(?:AND|OR|WITH)[ \t()]+[A-Za-z0-9.+-]+)*)"


def _pattern(sentence: str) -> str:
    """A sentence in pieces joined by bars. One that says "not" before it is none."""
    words = "(?:[a-z0-9]+ ){0,11}?[a-z0-9]+"
    return r"(?<![a-z0-9])(?<!not )(?:" + sentence.replace("*", words).replace(" ?", "[ |]*").replace(" ", "[ |]+") + ")(?![a-z0-9])"


def _sentences() -> dict[str, str]:
    """The pattern of each known sentence, by the character that stands for it: parts of notices, then each licence's own."""
    patterns = [*PARTS.values(), *("|".join(s) for s in NOTICES.values())]
    return {chr(0x100 + i): _pattern(p) for i, p in enumerate(patterns)}


def _rules() -> list[tuple[str, str]]:
    """All rules, as characters and the licence that they name."""
    known = dict(zip([*PARTS, *NOTICES], _sentences()))
    return [*(("".join(map(known.get, parts)), name) for parts, name in RULES), *((known[name], name) for name in NOTICES)]


def _declared(text: str) -> Column:
    """The identifiers on the text's declaring lines; an exception after WITH is no licence."""
    lines = F.regexp_extract_all(text, F.lit(_DECLARED), 1)
    names = F.flatten(F.transform(lines, lambda x: F.split(F.regexp_replace(x, r"[ \t()]+WITH[ \t()]+[^ \t()]+", ""), r"[ \t()]+(?:AND|OR)[ \t()]+")))
    return F.transform(names, lambda x: F.regexp_replace(x, r"[.]+$", ""))


def scan(docs: DataFrame) -> DataFrame:
    """The licences that each text of ``docs`` (doc_id, text) names, one row for each row.

    Returns doc_id, licenses (distinct names, sorted) and sentences (the numbers of the pieces of the text
    in which recognised sentences begin, from 0; declaring lines are not counted). A null or empty text names
    none. Other columns are ignored.
    """
    cut = docs.select("doc_id", F.when(F.col("text").rlike(CUES), F.col("text")).alias("_text"))
    pieces = cut.select("doc_id", _declared("_text").alias("_declared"), F.array_join(F.transform(
        F.split("_text", r"(?<=[.!?;:])\s+|\n+"), lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " "))), "|").alias("_pieces"))
    letters = F.col("_pieces")
    for letter, pattern in _sentences().items():
        letters = F.regexp_replace(letters, pattern, letter)
    found = pieces.select("*", F.coalesce(F.regexp_replace(letters, "[a-z0-9 |]+", ""), F.lit("")).alias("_left"))
    starts = F.split(F.regexp_replace("_pieces", "(?=" + "|".join(_sentences().values()) + ")", "!"), r"\|")
    found = found.withColumn("_starts", F.when(F.col("_left") != "", starts))
    names = []
    for i, (rule, name) in enumerate(_rules()):
        found = found.withColumns({f"_rule{i}": F.when(F.contains("_left", F.lit(rule)), F.lit(name)),
                                   "_left": F.replace("_left", F.lit(rule), F.lit("."))})
        names.append(f"_rule{i}")
    none = F.expr("CAST(array() AS array<string>)")
    return found.select(
        "doc_id", F.array_sort(F.array_distinct(F.concat(F.array_compact(F.array(*names)), F.coalesce("_declared", none)))).alias("licenses"),
        F.coalesce(F.expr("filter(transform(_starts, (x, i) -> IF(contains(x, '!'), i, NULL)), i -> i IS NOT NULL)"),
                   F.expr("CAST(array() AS array<int>)")).alias("sentences"))
