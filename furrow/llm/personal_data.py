"""Finds personal data in texts by anchors.

One Aho-Corasick pass over a text finds the few places where personal data can lie: at-signs, plus
signs, digits, address schemes and words that introduce an account or a secret. At each anchor a
small parser for its kind expands to both sides and validates what it found. Text without anchors is
never looked at again.

Kinds: ``email``; ``ip`` (four numbers up to 255); ``card`` (14 to 19 digits with a valid check
digit); ``phone`` (international, 10 to 15 digits); ``url`` (a web address that carries a user name or
an e-mail address); ``account`` (the value that follows a word such as "password" or "account", and
access keys with a known beginning).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from furrow.llm.batches import text_slices, texts_of

KINDS = ("email", "ip", "card", "phone", "url", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"

# Words that introduce an account number or a secret, in lower case; a text may also capitalize them.
CUES = ("password", "passwd", "api_key", "apikey", "secret", "token", "account", "iban", "passport")
# The beginnings of access keys that carry no such word.
KEY_STARTS = ("AKIA", "ghp_")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[^\s\"'<>]+")
_VALUE = re.compile(r"(?:[ _-]?(?:id|key|number|no\.?))?[ ]?[=:#][ ]?[\"']?([A-Za-z0-9_+/.-]{6,})")
_KEY = re.compile(r"[A-Za-z0-9]{12,}")


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its check digit."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in {"email": ["@"], "phone": ["+"], "digit": "0123456789", "url": ["://"],
                        "account": [w for c in CUES for w in (c, c.capitalize(), c.upper())], "key": KEY_STARTS}.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """All personal data of a text as (kind, start, end) in code points, by start and then kind."""
    spans, done, address = [], dict.fromkeys((*KINDS, "key"), 0), 0
    for last, (kind, size) in anchors.iter(text):
        at = last + 1 - size
        if kind == "digit":
            if at >= done["ip"]:
                match = _IP.match(text, at)
                done["ip"] = match.end() if match else _DIGITS.match(text, at).end()
                if match and all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in match[0].split(".")):
                    spans.append(("ip", at, match.end()))
            if at >= done["card"]:
                match = _CARD.match(text, at)
                done["card"] = match.end() if match else at + 1
                if match and 14 <= match.end() - at <= 37:
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and luhn(digits):
                        spans.append(("card", at, match.end()))
        elif kind == "email":
            start, match = at, _DOMAIN.match(text, at + 1)
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if match and start < at:
                done["email"] = match.end()
                spans.append(("email", start, match.end()))
        elif kind == "phone" and at >= done["phone"]:
            if match := _PHONE.match(text, at):
                done["phone"] = match.end()
                if 10 <= sum(map(str.isdigit, match[0])) <= 15:
                    spans.append(("phone", at, match.end()))
        elif kind == "url" and at >= done["url"]:
            if at >= address:  # else the anchor lies in a run of characters whose end is known
                address = _URL.match(text, at).end()
            start = at
            while start > done["url"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and address > at + 3:
                end = at + len(text[at:address].rstrip(".,;:!?)"))
                done["url"] = end
                if "@" in text[at:end]:
                    spans.append(("url", start, end))
        elif kind == "account" and at >= done["account"]:
            if (match := _VALUE.match(text, last + 1)) and any(map(str.isdigit, match[1])):
                value = match[1].rstrip(".")
                done["account"] = match.start(1) + len(value)
                spans.append(("account", match.start(1), match.start(1) + len(value)))
        elif kind == "key" and at >= done["account"] and not (at and text[at - 1].isalnum()):
            if (match := _KEY.match(text, last + 1)) and any(map(str.isdigit, match[0])):
                done["account"] = match.end()
                spans.append(("account", at, match.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find(docs: DataFrame, column: str = "text", name: str = "spans") -> DataFrame:
    """Add the personal data of each text as an array of (kind, start, end), in code points.

    A null or empty text has none. All rows and other columns stay; an existing column ``name`` is replaced.
    """
    docs = docs.drop(name)
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(f"{name} {SPANS}").fields])
    arrow = to_arrow_schema(schema)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = automaton()
        for batch in text_slices(batches, column):
            spans = [find_spans(t, anchors) for t in texts_of(batch, column).to_pylist()]
            counts = np.fromiter(map(len, spans), np.int32, len(spans))
            flat = [s for row in spans for s in row]
            kinds, starts, ends = zip(*flat) if flat else ((), (), ())
            items = pa.StructArray.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["kind", "start", "end"])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), items)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists.cast(arrow.field(name).type)], schema=arrow)

    return docs.mapInArrow(found, schema)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with a marker such as <EMAIL> for each span; spans that overlap share the first one's."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def remove(docs: DataFrame, column: str = "text") -> DataFrame:
    """Replace the personal data of each text by markers. Rows, columns and null texts stay."""
    arrow = to_arrow_schema(docs.schema)

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, place = automaton(), arrow.get_field_index(column)
        for batch in text_slices(batches, column):
            texts = [t and redact(t, find_spans(t, anchors)) for t in batch.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, arrow.field(place).type) if i == place else c for i, c in enumerate(batch.columns)], schema=arrow)

    return docs.mapInArrow(redacted, docs.schema)


def joined(spans: str) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")
