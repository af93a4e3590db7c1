"""Byte-pair encoding of lower-cased words by speculation and verification.

A vocabulary's merges say in which order neighbouring tokens of a word join. Merging step by step is
slow, so each new word is first cut greedily into the longest tokens of the vocabulary. That proposal
is what the merges yield exactly if every pair of neighbours is compatible: undoing the merges of
both, latest first, never meets a moment at which the two at the border would have joined. The test
runs for all pairs of many words at once. Only words with a failing pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.batches import remembered, text_slices, texts_of
from furrow.llm.encoding import Runs, encode_by_chunk

NEVER = np.iinfo(np.int64).max
SLICE = 16 << 20
PUNCTUATION = tuple(".,;:!?")
LONG = 256  # letters of a word that is merged alone


@remembered
def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself where it is
    printable in Latin-1, else the next one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


def token_names(tokenizer_json: str) -> pa.Array:
    """The name of each id of a vocabulary file, special tokens included: first all with a space behind them, then all without."""
    spec = json.loads(tokenizer_json)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    names = [""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        names[i] = token
    return pa.array([f"{n} " for n in names] + names, pa.string())


class WordPieces:
    """The encoder of one vocabulary file: byte-level words in lower case that end with a suffix."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = dict(model["vocab"])
        self.longest: dict[str, int] = {}  # token by its first three letters
        for t in self.ids:
            self.longest[t[:3]] = max(self.longest.get(t[:3], 0), len(t))
        size = max(self.ids.values()) + 1
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.rank = np.full(size, -1, np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([[self.ids[a], self.ids[b], self.ids[a + b]] for a, b in merges])
        keys = pairs[:, 0] * size + pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks, self._size = keys[order], order, size
        self._ranked: dict[int, int] | None = None  # the same by pair, once a long word needs it
        self.result = last = pairs[:, 2]
        self.left[last], self.right[last], self.rank[last] = pairs[:, 0], pairs[:, 1], np.arange(len(pairs))
        # a token is sound if its own text merges into it alone, through the merge recorded for it
        whole = self.compatible(pairs[:, 0], pairs[:, 1], np.arange(len(pairs)))
        self.sound = np.ones(size, bool)
        unique = np.bincount(last, minlength=size)[last] == 1
        ordered = (self.rank[pairs[:, 0]] < np.arange(len(pairs))) & (self.rank[pairs[:, 1]] < np.arange(len(pairs)))
        for t, a, b, good in zip(last.tolist(), pairs[:, 0].tolist(), pairs[:, 1].tolist(), (whole & unique & ordered).tolist()):
            self.sound[t] = good and self.sound[a] and self.sound[b]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self._words = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self._letters = byte_letters()

    def _joins(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair, or NEVER."""
        keys = a * self._size + b
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether a and b stay apart in all merges that come before a rank."""
        a, b = np.array(a), np.array(b)
        good, active = np.ones(len(a), bool), np.arange(len(a))
        until = np.broadcast_to(before, a.shape).copy()
        while len(active):
            x, y = a[active], b[active]
            apart = self._joins(x, y) >= until[active]
            good[active[~apart]] = False
            more = apart & (np.maximum(self.rank[x], self.rank[y]) >= 0)
            active, x, y = active[more], x[more], y[more]
            undo_left = self.rank[x] > self.rank[y]
            # of two equal merges the one further left comes first: the border's own wins over one in b
            until[active] = np.where(undo_left, self.rank[x], self.rank[y] + 1)
            a[active] = np.where(undo_left, self.right[x], x)
            b[active] = np.where(undo_left, y, self.left[y])
        return good

    def propose(self, word: str) -> list[int]:
        """The longest tokens from left to right; letters of bytes always have one."""
        ids, at, n, get, whole = [], 0, len(word), self.ids.get, word + self.end
        while at < n:
            stop = min(n, at + self.longest.get(word[at:at + 3], 2))
            token = get(whole[at:]) if stop == n else get(word[at:stop])
            while token is None:
                stop -= 1
                token = get(word[at:stop])
            ids.append(token)
            at = stop
        return ids

    def merge(self, words: list[str]) -> list[list[int]]:
        """Join the earliest-ranked neighbours of each word, leftmost first, until none are left; one
        join of every word at a time."""
        ids = np.array([i for w in words for i in (*map(self.ids.__getitem__, w[:-1]), self.ids[w[-1] + self.end])])
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ranks = np.where(np.append(owner[1:] == owner[:-1], False), self._joins(ids, np.append(ids[1:], 0)), NEVER)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(ids)))
            first = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            still = first != NEVER
            done.append((owner[~still], ids[~still]))
            ids, owner, ranks, first = ids[still], owner[still], ranks[still], first[still]
            at = np.flatnonzero(ranks == first)
            at = at[np.append(True, owner[at][1:] != owner[at][:-1])] if len(at) else at
            ids[at] = self.result[ranks[at]]
            ranks[at] = NEVER
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            at -= np.arange(len(at))  # their places once the right-hand neighbours are gone
            ids, owner, ranks = ids[kept], owner[kept], ranks[kept]
            for x in (at[at > 0] - 1, at[at < len(ids) - 1]):
                ranks[x] = np.where(owner[x] == owner[x + 1], self._joins(ids[x], ids[x + 1]), NEVER)
        order = np.argsort(np.concatenate([o for o, _ in done]), kind="stable")
        flat = np.concatenate([i for _, i in done])[order].tolist()
        ends = np.cumsum(np.bincount(np.concatenate([o for o, _ in done]), minlength=len(words))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def merge_long(self, word: str) -> list[int]:
        """What ``merge`` gives for one word, in time that hardly grows faster than the word: waiting joins stand in a heap."""
        ids = [*map(self.ids.__getitem__, word[:-1]), self.ids[word[-1] + self.end]]
        before, after = [*range(-1, len(ids) - 1)], [*range(1, len(ids)), -1]
        ranks = self._joins(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        waiting = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(ranks) if rank != NEVER]
        heapq.heapify(waiting)
        if self._ranked is None:
            self._ranked = dict(zip(self._keys.tolist(), self._ranks.tolist()))
        while waiting:
            rank, i, a, b = heapq.heappop(waiting)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue  # one of the two has joined another since
            ids[i], ids[j], after[i] = int(self.result[rank]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (rank := self._ranked.get(ids[x] * self._size + ids[y])) is not None:
                    heapq.heappush(waiting, (rank, x, ids[x], ids[y]))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of words in byte letters."""
        found = [self.propose(w) for w in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(found)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failing = sorted({*owner[inner[~self.compatible(flat[inner], flat[inner + 1])]].tolist(), *owner[~self.sound[flat]].tolist()})
        short = [i for i in failing if len(words[i]) <= LONG]
        for i, ids in zip(short, self.merge([words[i] for i in short]) if short else [], strict=True):
            found[i] = ids
        for i in failing:
            if len(words[i]) > LONG:
                found[i] = self.merge_long(words[i])
        return found

    def _normal(self, text: str) -> str:
        return "".join(map(str.lower, unicodedata.normalize("NFC", text)))

    def _spelt(self, word: str) -> str:
        return word if word.isascii() and word.isprintable() else "".join(map(self._letters.__getitem__, word.encode()))

    def encode(self, texts: pa.Array) -> Runs:
        """The ids of distinct short texts that begin and end at white space."""
        cut: list[str | list] = []  # a word, or parts: lists of words, and special tokens between them
        for text in texts.to_pylist():
            if text.isascii():
                if text.isalpha():
                    cut.append(text.lower())
                    continue
                if text[-1:] in PUNCTUATION and text[:-1].isalpha():
                    cut.append([[text[:-1].lower(), text[-1]]])
                    continue
                if not any(map(text.__contains__, self.special)):
                    cut.append([list(map(self._spelt, self._words.findall(text.lower())))])
                    continue
            parts = self._special.split(text) if self._special else [text]
            cut.append([p if i % 2 else [self._spelt(w) for w in self._words.findall(self._normal(p))]
                        for i, p in enumerate(parts)])
        new = list(dict.fromkeys(chain.from_iterable((c,) if type(c) is str else chain.from_iterable(c[::2]) for c in cut)))
        known = {w: array("I", ids).tobytes() for w, ids in zip(new, self.encode_words(new), strict=True)}
        found = [known[c] if type(c) is str else b"".join(self.special[p].to_bytes(4, "little") if i % 2 else b"".join(map(known.__getitem__, p))
                                                          for i, p in enumerate(c)) for c in cut]
        return np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4


def packed(runs: Runs) -> pa.Array:
    """The ids of each text as little-endian unsigned 32-bit integers."""
    offsets = np.append(0, 4 * np.cumsum(runs[1])).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(runs[1]), [None, pa.py_buffer(offsets), pa.py_buffer(runs[0].astype("<u4"))])


def texts_from(ids: pa.Array, names: pa.Array) -> pa.Array:
    """The decoded texts of packed ids: their tokens, special ones too, with spaces between."""
    flat = np.frombuffer(b"".join(x or b"" for x in ids.to_pylist()), "<u4").astype(np.int64)
    counts = pc.fill_null(pc.binary_length(ids), 0).to_numpy(zero_copy_only=False) // 4
    ends = np.append(0, np.cumsum(counts))
    flat[ends[1:][counts > 0] - 1] += len(names) // 2
    text = names.take(pa.array(flat))
    offsets = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1)[ends]
    return pa.StringArray.from_buffers(len(ids), pa.py_buffer(offsets), text.buffers()[2])


def encode(docs: DataFrame, tokenizer_json: str, decoded: bool = False) -> DataFrame:
    """The ids of each text of ``docs`` (doc_id, text): little-endian unsigned 32-bit integers.

    A null or empty text has no ids. Repeated rows stay; other columns are ignored. With ``decoded``, the same
    tasks also decode the ids, as ``decode`` does, so that each core needs one worker for both.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, names = WordPieces(tokenizer_json).encode, token_names(tokenizer_json) if decoded else None
        for batch in text_slices(batches, most=SLICE):
            ids = packed(encode_by_chunk(texts_of(batch), encode))
            found = {"doc_id": batch.column("doc_id"), "ids": ids} | ({"decoded": texts_from(ids, names)} if decoded else {})
            yield pa.record_batch([*found.values()], names=[*found])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(encoded, "doc_id long, ids binary" + ", decoded string" * decoded))


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add the decoded text to rows of ``encode``."""
    def with_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = token_names(tokenizer_json)
        for batch in text_slices(batches, "ids", SLICE):
            yield pa.record_batch([*batch.columns, texts_from(batch.column("ids"), names)], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(with_text, "doc_id long, ids binary, decoded string")
