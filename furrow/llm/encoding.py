"""Token ids of many texts, with each distinct chunk between spaces encoded once for a batch."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words sent to the library in one line.
WORDS_A_LINE = 500

# Ids of consecutive texts, and how many each has.
Runs = tuple[np.ndarray, np.ndarray]


def gather(runs: Runs, order: np.ndarray) -> Runs:
    """The runs in another order, each as often as it is named."""
    ids, counts = runs
    starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    before = np.cumsum(sizes) - sizes
    return ids[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))], sizes


def joined(*parts: Runs) -> Runs:
    return np.concatenate([ids for ids, _ in parts]), np.concatenate([counts for _, counts in parts])


def runs_of(found: list) -> Runs:
    """Runs from a list of id lists."""
    counts = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter((i for ids in found for i in ids), np.uint32, int(counts.sum())), counts


def encode_by_chunk(texts: pa.Array, encode: Callable[[pa.Array], Runs],
                    encode_first: Callable[[pa.Array], Runs] | None = None) -> Runs:
    """Encode texts by their chunks: what stands between two single spaces.

    ``encode`` gets the distinct chunks. If the space before a chunk belongs to it, ``encode_first``
    encodes the chunks that begin a text, which have none.
    """
    lists = pc.split_pattern(texts, " ")
    chunks = lists.flatten().dictionary_encode()
    places, offsets = chunks.indices.to_numpy().astype(np.int64), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    runs = encode(chunks.dictionary)
    if encode_first and len(texts):
        first = lists.flatten().take(pa.array(offsets[:-1])).dictionary_encode()
        places[offsets[:-1]] = len(runs[1]) + first.indices.to_numpy()
        runs = joined(runs, encode_first(first.dictionary))
    ids, sizes = gather(runs, places)
    ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
    return ids, np.diff(ends)


def library_encoder(tokenizer_json: str) -> Callable[[pa.Array], Runs]:
    """An encoder over the tokenizers library for a byte-level vocabulary, without added special tokens.

    Such a vocabulary never merges a letter with the punctuation after it. So a chunk that is a plain
    Latin word with a tail of punctuation goes to the library as a word and a tail, each only once.
    The words are sent in long lines; in their ids, each token that begins with a space begins a word.
    Texts with runs of white space that a chunk would cut go to the library whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    begins = np.zeros(max(vocabulary.values()) + 1, bool)
    begins[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
    plain_word = "(?s)^(?P<word>[A-Za-zÀ-ÖØ-öø-ɏ]+)(?P<tail>(?:[.,;:!?\n].*)?)$"

    def plain(texts: pa.Array | list[str]) -> Runs:
        texts = texts if isinstance(texts, list) else texts.to_pylist()
        found = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.fromiter(map(len, found), np.int64, len(found))

    def words(texts: list[str]) -> Runs:
        ids, _ = plain([" " + " ".join(texts[i:i + WORDS_A_LINE]) for i in range(0, len(texts), WORDS_A_LINE)])
        return ids, np.diff(np.append(np.flatnonzero(begins[ids]), len(ids)))

    def chunks(distinct: pa.Array) -> Runs:
        found = pc.extract_regex(distinct, plain_word)
        odd = found.is_null().to_numpy(zero_copy_only=False)
        word, tail = (pc.fill_null(found.field(i), "").dictionary_encode() for i in (0, 1))
        others = distinct.filter(pa.array(odd)).to_pylist()
        parts = joined(words([w for w in word.dictionary.to_pylist() if w]), plain(tail.dictionary),
                       plain([" " + c for c in others]), (np.zeros(0, np.uint32), np.zeros(1, np.int64)))
        # words are numbered without the empty one
        there = np.array([bool(w) for w in word.dictionary.to_pylist()], bool)
        number = np.where(there, np.cumsum(there) - 1, len(parts[1]) - 1)
        pairs = np.stack([number[word.indices.to_numpy()], there.sum() + tail.indices.to_numpy()], axis=1)
        pairs[odd] = np.stack([np.full(len(others), len(parts[1]) - 1),
                               there.sum() + len(tail.dictionary) + np.arange(len(others))], axis=1)
        ids, sizes = gather(parts, pairs.ravel())
        return ids, sizes[::2] + sizes[1::2]

    def encode(texts: pa.Array) -> Runs:
        ids, counts = encode_by_chunk(texts, chunks, plain)
        unsure = np.flatnonzero(pc.match_substring_regex(texts, CUT_SPACE).to_numpy(zero_copy_only=False))
        if len(unsure):
            order = np.arange(len(texts))
            order[unsure] = len(texts) + np.arange(len(unsure))
            return gather(joined((ids, counts), plain(texts.take(pa.array(unsure)))), order)
        return ids, counts

    return encode


# A space that is followed by more white space or ends the text.
CUT_SPACE = "[ ](?:[\\s\\v\\x{85}\\p{Z}\\x{1c}-\\x{1f}]|$)"


def split_ids(runs: Runs) -> list[np.ndarray]:
    """The ids of each text."""
    return np.split(runs[0], np.cumsum(runs[1])[:-1]) if len(runs[1]) else []


def read_vocabulary(path: str) -> str:
    """A tokenizer's JSON text, read on the driver; tasks get the text and need no file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
