"""Functions that run in Spark's Python workers reach them by value: a process without this package can run them."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

import furrow
from furrow.llm import edit_fingerprints, ngrams, similarity_join, word_pieces


def test_workers_need_no_copy_of_the_package(tmp_path):
    cloudpickle.register_pickle_by_value(furrow)
    texts = pa.array(["made up for this test", "a b c d e f"])
    jobs = [lambda: similarity_join.signatures(ngrams.Words(texts)).shape, lambda: len(word_pieces.byte_letters()),
            lambda: len(edit_fingerprints.sampled(4)), lambda: edit_fingerprints.stays().ndim]
    ngrams.Words(texts)  # kept results stay here
    data = cloudpickle.dumps(jobs)
    assert len(data) < 200_000
    (tmp_path / "jobs").write_bytes(data)
    run = "import pickle, sys; sys.path = [p for p in sys.path if 'repo' not in p]; print([f() for f in pickle.load(open('jobs', 'rb'))])"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if "site-packages" in p or "pyspark" in p)}
    done = subprocess.run([sys.executable, "-c", run], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
    assert done.stdout.strip() == str([f() for f in jobs])


def test_decoded_words_equal_the_library(spark):
    from tokenizers import Tokenizer

    from furrow.llm.encoding import read_vocabulary
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library = Tokenizer.from_str(vocabulary)
    library.no_truncation()
    library.no_padding()
    texts = [None, "", " Made UP  for\n this test! ", "<|endoftext|>x<|startoftext|>", "É 東京 don't " * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["decoded"] for r in word_pieces.encode(docs, vocabulary, decoded=True).collect()}
    assert found == {i: library.decode(library.encode(t or "", add_special_tokens=False).ids, skip_special_tokens=False) for i, t in enumerate(texts)}
    assert found == {r["doc_id"]: r["decoded"] for r in word_pieces.decode(word_pieces.encode(docs, vocabulary), vocabulary).collect()}
