"""Each operator against a brute-force reading, an exact round trip or labelled rows, on made-up texts."""

from __future__ import annotations

import itertools
import os
import random
import re
import textwrap
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.dataset import dataset

from furrow.llm import (
    batches,
    conversations,
    edit_fingerprints,
    license_scan,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    similarity_join,
    token_files,
    word_pieces,
)
from furrow.llm.encoding import encode_by_chunk, library_encoder, read_vocabulary, split_ids

ODD = ["", " ", "a  b   \n c ", "x \n\n y", "<|endoftext|> a<|endoftext|>", "don't 'S it's ΑΣ İ", "é é 　 x", "aaaa " * 40,
       "\x1ca \x1c", "hahahaha 12345 ......!!!"]


def vocabulary(name: str) -> str:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def made_up(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "no", "ti", "re", "lo", "s"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with odd ones, a null text, a repeated text and a column whose name clashes."""
    texts = [*ODD, None, *(made_up(i, 5 * i) for i in range(20)), made_up(7, 35)]
    return spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def texts(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_encoders_match_the_library(texts):
    from tokenizers import Tokenizer
    values = list(texts.values())
    for name, encode in (("byte_bpe_50k.json", library_encoder(vocabulary("byte_bpe_50k.json"))),
                         ("word_bpe_49k.json", lambda t: encode_by_chunk(t, word_pieces.WordPieces(vocabulary("word_bpe_49k.json")).encode))):
        library = Tokenizer.from_str(vocabulary(name))
        found = split_ids(encode(pa.array(values, pa.string())))
        for text, ids in zip(values, found, strict=True):
            assert library.encode(text, add_special_tokens=False).ids == ids.tolist(), text


def test_packed_words_round_trip():
    for ids in ([], [0] * 500, [1 << 60, 5, 1 << 63, (1 << 64) - 1, 15 << 60, 0], list(range(0, 1 << 20, 999))):
        assert token_files.unpack(token_files.pack(np.array(ids, np.uint64))).tolist() == ids


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    token_files.write_token_files(docs, vocabulary("byte_bpe_50k.json"), str(tmp_path / "ids"), end_id=2)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect())
    ids = split_ids(library_encoder(vocabulary("byte_bpe_50k.json"))(pa.array([texts[r["doc_id"]] for r in rows])))
    start = 0
    for row, expected in zip(rows, ids, strict=True):
        assert np.frombuffer(row["ids"], "<u4").tolist() == [*expected.tolist(), 2] and row["start"] == start
        start += len(expected) + 1
    assert len(rows) == len(texts)


def test_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 100, 400)
    for rule in ("norm", "dot"):
        numbers, offsets = packing.best_fit(lengths, packing.Capacity(100, documents=4, attention=6000, rule=rule))
        for name in set(numbers.tolist()):
            mine = np.flatnonzero(numbers == name)
            mine = mine[np.argsort(offsets[mine])]
            assert offsets[mine].tolist() == (np.cumsum(lengths[mine]) - lengths[mine]).tolist()
            assert len(mine) == 1 or (lengths[mine].sum() <= 100 and len(mine) <= 4 and (lengths[mine] ** 2).sum() <= 6000)
    # with tokens alone, as many sequences as plain best fit over falling lengths
    left: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        fits = [(room - length, i) for i, room in enumerate(left) if room >= length]
        if fits:
            left[min(fits)[1]] -= length
        else:
            left.append(100 - length)
    assert len({*packing.best_fit(lengths, packing.Capacity(100))[0].tolist()}) == len(left)


def test_fingerprints_follow_edits(docs, texts):
    rows = {r["doc_id"]: r for r in edit_fingerprints.compare_with_edits(docs).collect()}
    order = sorted(texts)
    assert sorted(rows) == order
    for at, doc_id in enumerate(order):
        assert rows[doc_id]["edited"] == edit_fingerprints.half_replaced(texts[doc_id], texts[order[(at + 1) % len(order)]])
    a, b = made_up(1, 900), made_up(2, 900)
    edited = a[:2000] + "oh" + a[2000:]
    one, near, far = edit_fingerprints.fingerprints([a, edited, b])
    assert edit_fingerprints.likeness(one, near) > 0.85 > 0.3 > edit_fingerprints.likeness(one, far)


def test_similar_fingerprints_are_grouped_as_all_pairs_are(spark):
    rng, rows = random.Random(8), [(1, made_up(1, 300)), (2, made_up(1, 300)), (3, ""), (4, None), (None, made_up(1, 300)), (5, "a"), (6, "b")]
    for base in range(4):
        text = made_up(20 + base, 40 * 4 ** (base % 3))
        for i in range(30):
            edited = text
            for _ in range(i % 9):
                at = rng.randrange(len(edited))
                edited = edited[:at] + rng.choice(["", "x", "yz" * (len(text) // 40)]) + edited[at + 1:]
            rows.append((100 * (base + 1) + i, edited))
    rows.append((7, rows[-1][1]))
    known = {i: edit_fingerprints.fingerprints([t or ""])[0] for i, t in rows if i is not None}
    group = {i: i for i in known}
    similar = [(a, b) for a, b in itertools.combinations(known, 2) if known[a][0] and known[b][0] and edit_fingerprints.likeness(known[a], known[b]) >= 0.8]
    for _ in range(len(known)):
        before = dict(group)
        for a, b in similar:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    found = edit_fingerprints.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == group and len(found) == len(group)
    assert 10 < len({*group.values()}) < 100


def test_fingerprint_bands_of_a_single_text_are_not_stored(spark, tmp_path, monkeypatch):
    folders = (str(tmp_path / str(i)) for i in itertools.count())
    monkeypatch.setattr(batches, "new_work_dir", lambda *_: next(folders))
    texts = [made_up(seed, 60) for seed in range(200)]
    prints = spark.createDataFrame([*enumerate(map(bytearray, edit_fingerprints.fingerprints(texts)))], "doc_id long, fingerprint binary")
    assert edit_fingerprints.group_similar(prints).count() == len(texts)
    assert len(texts) <= sum(dataset(folder, exclude_invalid_files=True).count_rows() for folder in tmp_path.iterdir()) < 20 * len(texts)


def test_personal_data_matches_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
    rng, anchors = random.Random(3), personal_data.automaton()
    for _ in range(3000):
        text = "".join(rng.choice("0123456789..--  @@+()ab%") for _ in range(80))
        found = personal_data.find_spans(text, anchors)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in found if s[0] == "phone"] == [
            m.span() for m in phone.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]


def test_long_runs_take_no_longer_for_each_character():
    """Made-up texts on which a search that starts anew at each anchor, or a merge that rewrites its word, takes minutes."""
    start = time.perf_counter()
    assert personal_data.find_spans("://" * 200_000, personal_data.automaton()) == []
    assert personal_data.find_spans("://" * 9 + "ftp://jo@a.example.", personal_data.automaton())[0][0] == "url"
    encoder, rng = word_pieces.WordPieces(vocabulary("word_bpe_49k.json")), random.Random(1)
    words = ["".join(rng.choice("aehinorst") for _ in range(n)) for n in (1, 2, 9, 300, 2000)]
    assert [encoder.merge_long(w) for w in words] == encoder.merge(words)
    assert len(encoder.merge_long("hah" * 50_000)) > 1000
    assert time.perf_counter() - start < 30


def test_personal_data_is_replaced(spark):
    # invented contact data and an invented secret
    text = "Write to jo@mail.example.com or +1 (555) 555-0100; password=abc123def456, card 4111 1111 1111 1111, host 10.0.0.1."
    frame = spark.createDataFrame([(1, text, 5), (2, None, 6), (3, "", 7)], "doc_id long, text string, spans int")
    clean = {r["doc_id"]: r["text"] for r in personal_data.remove(frame).collect()}
    assert clean == {1: "Write to <EMAIL> or <PHONE>; password=<ACCOUNT>, card <CARD>, host <IP>.", 2: None, 3: ""}
    assert {r["doc_id"]: len(r["spans"]) for r in personal_data.find(frame).collect()} == {1: 5, 2: 0, 3: 0}


def test_similar_groups_match_all_pairs(spark):
    base, rng, rows = made_up(5, 120).split(" "), random.Random(4), []
    for i in range(60):
        words = list(base)
        for _ in range(i % 7):
            words[rng.randrange(len(words))] = "edit"
        rows.append((i, " ".join(words)))
    rows += [(100 + i, t) for i, t in enumerate([None, "", " \n", "one two", "one  two", made_up(8, 50)])]
    runs = {i: similarity_join.word_runs(t or "") for i, t in rows}
    group = {i: i for i in runs}
    for _ in rows:
        for a, b in itertools.combinations(runs, 2):
            if runs[a] and runs[b] and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: r["class_id"] for r in similarity_join.link_similar(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == group


def test_similar_texts_far_from_every_hub_are_linked(spark):
    """All texts share bands, but only the last two are similar, and they meet fewer others than the rest."""
    base, rng, rows = made_up(6, 300).split(" "), random.Random(2), []
    for i in range(82):
        words = list(base)
        for place in rng.sample(range(300), 5) if i < 80 else range(11, 300, 50):
            words[place] = f"edit{i}"
        rows.append((i, " ".join(words)))
    similar = {(a, b) for (a, x), (b, y) in itertools.combinations(rows, 2) if similarity_join.jaccard(x, y) >= 0.8}
    assert similar == {(80, 81)}
    found = similarity_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["class_id"], r["n_links"]) for r in found} == {
        *((i, i, 0) for i in range(80)), (80, 80, 1), (81, 80, 1)}


def test_every_link_of_a_large_group_is_counted(spark, monkeypatch):
    """Near copies of made-up texts, dealt to several blocks; half of the pairs are close to the threshold."""
    monkeypatch.setattr(similarity_join, "BLOCK", 64)
    rng, rows = random.Random(9), []
    for i in range(300):
        words = made_up(30 + i % 2, 200).split(" ")
        for place in rng.sample(range(200), i % 6):
            words[place] = f"edit{i}"
        rows.append((i, " ".join(words)))
    rows += [(400 + i, rows[5 * i][1]) for i in range(20)]
    runs, same = {i: similarity_join.word_runs(t) for i, t in rows}, {}
    for i, t in rows:
        same.setdefault(t, []).append(i)
    links = {i: len(same[t]) - 1 for i, t in rows}
    for x, y in itertools.combinations(same.values(), 2):
        if len(runs[x[0]] & runs[y[0]]) >= 0.8 * len(runs[x[0]] | runs[y[0]]):
            for i in x + y:
                links[i] += 1
    found = similarity_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_links"] for r in found} == links and len(found) == len(links)
    assert max(links.values()) > 100


def test_classifier_tells_held_out_texts_apart():
    good = [made_up(i, 80) for i in range(120)]
    bad = [" ".join(w + "%%%" for w in made_up(1000 + i, 80).split(" ")) for i in range(60)] + [made_up(i, 80).upper() for i in range(60)]
    found, counts = quality_classifier.features(pa.array(good + bad))
    examples = np.split(found, np.cumsum(counts)[:-1])
    labels = np.array([1] * 120 + [0] * 120)
    model = quality_classifier.fit(examples[::2], labels[::2])
    right = (model.scores(pa.array((good + bad)[1::2])) >= 0.7) == labels[1::2]
    assert right.mean() > 0.97
    assert 0 <= model.scores(pa.array([""]))[0] <= 1
    assert quality_classifier.fit([], np.array([])).scores(pa.array(["a"]))[0] > 0.9


def test_scores_keep_rows_and_replace_a_clashing_column(docs, texts):
    scored = quality_classifier.score(docs, quality_classifier.fit([], np.array([])))
    assert scored.count() == len(texts) and dict(scored.dtypes)["score"] == "double"


def test_measures_match_a_plain_count(spark, docs, texts):
    extra = spark.createDataFrame([(900, "a b c d e f a b c d e g\nx\nx\n \nA | b", "y")], docs.schema)
    for row in quality_rules.measure(docs.select("doc_id", "text").unionAll(extra.select("doc_id", "text"))).collect():
        text = row["text"] or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len({*lines}), len(repeated))


def test_votes_outweigh_each_other():
    share, added = quality_rules.estimate({"ggggggg": 850, "gbggggg": 24, "ggbgggb": 20, "gg--ggg": 20, "bgggggg": 15})
    odds = {v: share + sum(a[x] for a, x in zip(added, v)) for v in ("ggggggg", "gbggggg", "ggbgggb", "gg--ggg")}
    assert odds["ggggggg"] > 0 < odds["gg--ggg"] and odds["gbggggg"] < 0 > odds["ggbgggb"]
    assert quality_rules.estimate({})[0] == 0


def test_rules_keep_rows_whatever_their_columns_are_called(docs):
    kept = quality_rules.keep_good(docs.withColumnRenamed("score", "votes"))
    assert kept.columns == ["doc_id", "text", "votes"] and 0 < kept.count() < docs.count()


def test_licences_need_their_sentences_in_order(spark):
    source, binary = (license_scan.PARTS[p].capitalize() + ". " for p in ("source", "binary"))
    advertising = "All advertising materials mentioning features or use of this software must display the following acknowledgement: made by Jo. "
    endorsement = ("Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived "
                   "from this software without specific prior written permission.")
    gnu = "This file is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; {}"
    later = "either version {} of the License, or (at your option) any later version."
    texts = {
        "Some text.\nReleased under the MIT License.": ["MIT"], "This software is released under the MIT License.": ["MIT"],
        "This is not released under the MIT License.": [], "A licence is a text.": [], None: [], "": [], binary + source: [],
        source + binary: ["BSD-2-Clause"], source + binary + endorsement: ["BSD-3-Clause"],
        source + binary + advertising + endorsement: ["BSD-4-Clause"],
        "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        gnu.format("General Public License", later.format("2")): ["GPL-2.0-or-later"],
        gnu.format("General Public License", "version 2."): ["GPL-2.0-only"],
        gnu.format("Lesser General Public License", later.format("2.1")): ["LGPL-2.1-or-later"],
        gnu.format("Affero General Public License", later.format("3")): ["AGPL-3.0-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.": ["MPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to this work.": ["CC0-1.0"],
        "Licensed under CC BY-NC 4.0, not CC BY 4.0": ["CC-BY-NC-4.0"],
        "// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT\nint a;": ["GPL-2.0-only", "MIT"],
        "# SPDX-License-Identifier: MIT.": ["MIT"],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["licenses"] for r in license_scan.scan(rows).collect()}
    assert found == dict(enumerate(texts.values()))


def test_full_wrapped_notices_are_named(spark):
    gpl = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""
    apache = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS."""
    names = {"GPL-3.0-or-later": gpl, "MIT": mit, "BSD-3-Clause": bsd, "Apache-2.0": apache}
    rows, expected = [], {}
    for name, notice in names.items():
        for width, mark in itertools.product((70, 80), ("", "# ", " * ", "// ")):
            lines = [line for part in notice.split("\n\n") for line in [*textwrap.wrap(part, width), ""]]
            expected[len(rows)] = [name]
            rows.append((len(rows), "\n".join(mark + line for line in lines)))
    expected[len(rows)] = ["MIT"]
    rows.append((len(rows), "A heading\nReleased under the MIT License\nAnother line"))
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["licenses"] for r in found} == expected
    assert found[-1]["sentences"] == [1]


def test_only_maximal_conversations_are_rendered(spark):
    # invented chat turns
    talk = [("user", "Hi"), ("assistant", "Hello"), ("user", None)]
    rows = [(c, i, r, t) for c, n in ((1, 1), (2, 3), (3, 2), (4, 3)) for i, (r, t) in enumerate(talk[:n])]
    rows += [(5, 0, "user", "Hi"), (5, 1, None, "Bye"), (5, 1, None, "Bye"), (None, 0, "user", "lost")]
    found = {r["conv_id"]: (r["n_turns"], r["n_copies"], r["text"]) for r in conversations.render_maximal(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found == {2: (3, 2, "<|user|>\nHi\n<|assistant|>\nHello\n<|user|>\n"), 5: (2, 1, "<|user|>\nHi\n<|unknown|>\nBye")}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert similarity_join.link_similar(none).count() == 0
    assert quality_rules.keep_good(none).count() == 0
    assert edit_fingerprints.compare_with_edits(none).count() == 0
    assert packing.place(packing.cut(none, vocabulary("byte_bpe_50k.json"), 0, 2048)).count() == 0
    assert personal_data.find(none).count() == license_scan.scan(none).count() == 0
