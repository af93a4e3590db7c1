"""Source comparison, source mix and token alignment against plain Python, on made-up and odd rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from furrow.llm import alignment, divergence, mixing
from furrow.llm.batches import stored
from furrow.llm.encoding import read_vocabulary
from furrow.llm.word_pieces import byte_letters

SCHEMA = "doc_id long, text string, lang string, source string, size string"
# Made up for these tests: nulls, empty texts, repeated rows, odd spaces and letters, and a column with a clashing name.
WORDS = "The the CAT cat sat, on É é mat-mat 東京 x9y a_b".split()
ODD = [(None, None, None, None, "x"), (1, "", "en", "a", None), (1, "", "en", "a", None), (2, "  \t two  words ", "en", None, ""),
       (3, "<|endoftext|> <s> a▁b", "", "", "y"), (4, "<|endoftext|> <s>\r\n\x00 　 end ", "en", "b", "z")]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    made = [(10 + i, " ".join(rng.choice(WORDS, int(rng.integers(1, 60)))), ("en", "de")[i % 5 == 0], "abcde"[int(rng.integers(5))], None) for i in range(150)]
    return made + made[:3] + ODD


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def expected_divergences(rows, least: int, top: int) -> set[tuple]:
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    groups: dict[str, dict[str, list[list[str]]]] = {}
    for _, text, lang, source, _ in rows:
        found = [t.translate(small) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.setdefault(lang or "", {}).setdefault(source or "", []).append(found)
    out = set()
    for lang, sources in groups.items():
        in_docs = Counter(t for texts in sources.values() for text in texts for t in set(text))
        kept = [t for t, n in in_docs.items() if n >= least]
        uses = {s: Counter(t for text in texts for t in text if in_docs[t] >= least) for s, texts in sources.items()}

        def shares(c: Counter) -> dict[str, int]:
            return {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}

        q, p = shares(sum(uses.values(), Counter())), {s: shares(c) for s, c in uses.items()}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept if uses[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return out


@pytest.mark.parametrize(("sources", "terms"), [(32, 4096), (2, 3)])
def test_divergences_equal_plain_sums(docs, rows, monkeypatch, sources, terms):
    """Also when sources and terms are dealt to many blocks."""
    monkeypatch.setattr(divergence, "SOURCES", sources)
    monkeypatch.setattr(divergence, "TERMS", terms)
    found = [tuple(r) for r in divergence.audit(docs, least_docs=4, top=3).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_divergences(rows, 4, 3)


def test_mix_comes_near_its_targets(docs, rows):
    counts = Counter()
    for _, text, _, source, _ in rows:
        counts[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    names = sorted(counts, key=lambda s: (s is None, s or ""))
    weights, targets = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, {}
    while len(targets) < len(names):  # sources that cannot reach their share leave the rest to others
        level = (sum(counts.values()) - sum(targets.values())) / sum(w for s, w in weights.items() if s not in targets)
        full = {s: 3 * counts[s] for s in names if s not in targets and weights[s] * level >= 3 * counts[s]}
        targets |= full or {s: weights[s] * level for s in names if s not in targets}
    sized = stored(docs.select("doc_id", "source", *mixing.measures()), "sizes")
    found = mixing.take(sized, mixing.plan(sized)).groupBy("source").agg(
        F.first("target"), F.sum(F.col("size") * F.col("times")), F.max(F.when(F.col("size") > 0, F.col("times"))))
    assert found.count() == len(names)
    for source, target, taken, most in found.collect():
        assert target == pytest.approx(targets[source]) and (most or 0) <= 3
        assert abs(taken - target) <= 12 or source is None


def test_mix_repeats_whole_rows(docs):
    first, again = (sorted(map(repr, mixing.mix(docs).collect())) for _ in range(2))
    assert first == again and mixing.mix(docs).columns == docs.columns
    assert max(Counter(r for r in first if "text=''" not in r and "text=None" not in r).values()) <= 3 * 2  # repeated rows are in the table twice


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert divergence.audit(none).count() == 0 and mixing.mix(none).count() == 0


def expected_alignment(rows, folder: str) -> set[tuple]:
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters, names = {c: i for i, c in enumerate(byte_letters())}, {i: t for t, i in library.get_vocab().items()}

    def piece_bytes(i: int) -> bytes:
        p = pieces.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()

    found, common = [], Counter()
    for doc_id, text, *_ in rows:
        ids = [library.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)] if text else [[], []]
        spelt = [[bytes(map(letters.get, names[i])) for i in ids[0]], [piece_bytes(i) for i in ids[1]]]
        if not text or any(b"".join(s) != f" {text}".encode() for s in spelt):
            found.append((doc_id, [], [], "", []))
            continue
        ends = [{int(e): i for i, e in enumerate(np.cumsum([len(t) for t in s]))} for s in spelt]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        places = [[0, *(e[c] + 1 for c in cuts)] for e in ends]
        groups = ";".join("|".join(",".join(map(str, x[p[k]:p[k + 1]])) for x, p in zip(ids, places)) for k in range(len(cuts)))
        links = [(ids[0][ends[0][c]], ids[1][ends[1][c]]) for c in cuts]
        common.update(links)
        found.append((doc_id, *ids, groups, links))
    most = Counter()
    for (_, b), n in common.items():
        most[b] = max(most[b], n)
    return Counter((d, len(a), len(b), g.count("|"), len(x), g, sum(common[y] == most[y[1]] for y in x), sum(common[y] for y in x)) for d, a, b, g, x in found)


def test_alignment_equals_the_libraries(docs, rows, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    monkeypatch.setattr(alignment, "SLICE", 2000)  # many blocks
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    blocks = stored(alignment.align(docs, read_vocabulary(os.path.join(folder, "byte_bpe_50k.json")), model), "alignment")
    found = Counter(tuple(r) for r in alignment.weigh_links(blocks).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").collect())
    assert found == expected_alignment(rows, folder)


def test_products_link_tokens_by_bytes_and_groups():
    rng = np.random.default_rng(2)
    for _ in range(50):
        cut = [np.diff(np.unique(np.append(rng.integers(1, 40, int(rng.integers(1, 20))), [0, 40]))) for _ in range(2)]
        both = alignment.aligned(tuple(cut))
        owner = [np.repeat(np.arange(len(c)), c) for c in cut]
        dense = np.zeros((len(cut[0]), len(cut[1])), int)
        np.add.at(dense, tuple(owner), 1)
        for found, wanted in ((both.overlaps(), dense), (both.together(), both.groups[0][:, None] == both.groups[1])):
            table = np.zeros_like(dense)
            table[np.repeat(np.arange(len(cut[0])), np.diff(found.starts)), found.columns] = found.values
            assert (table == wanted).all()
