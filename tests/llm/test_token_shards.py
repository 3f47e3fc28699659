"""Wavelet matrices against plain lists, and token shards against direct encoding."""

import gc
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import token_shards
from cohortlens.llm.wavelet import WaveletMatrix, planes_of

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("n, width", [(0, 4), (1, 1), (700, 3), (5000, 17), (512, 16)])
def test_wavelet_matrix_equals_a_list(n, width):
    values = np.random.default_rng(n).integers(0, 1 << width, n)
    values[n // 2:] = values[: n - n // 2] // 4
    found = WaveletMatrix(n, planes_of(values, width))
    assert found.all().tolist() == values.tolist() == found.access(np.arange(n)).tolist()
    for value in [0, 1, *values[:5].tolist(), (1 << width) - 1, 1 << width]:
        for first, last in [(0, n), (n // 3, n // 2), (n, n)]:
            where = [k for k in range(first, last) if values[k] == value]
            assert found.find(value, first, last).tolist() == where and found.count(value, first, last) == len(where)


def made_up_texts():
    """Random runs of letters, marks and every kind of white space, and the text of a special token."""
    rnd = random.Random(1)
    bits = ["a", "the", "The", " ", "  ", "\n", "\t", "\x1c", " ", "　", "é", "1", "2024", "'s", "'", "...", "!", "\r\n", "日本", "😀", "<|endoftext|>", "_", "​"]
    return ["".join(rnd.choices(bits, k=rnd.randint(0, 30))) for _ in range(3000)]


@pytest.mark.parametrize("known", [0, 500, 10 ** 6])
def test_pieces_encode_like_whole_texts(monkeypatch, known):
    monkeypatch.setattr(token_shards, "KNOWN_CHARS", known)
    plain = Tokenizer.from_file(MODEL)
    plain.encode_special_tokens = True
    with open(MODEL, "rb") as file:
        encoder = token_shards.Encoder(file.read())
    texts = made_up_texts()
    got = [e.tolist() for k in range(0, len(texts), 100) for e in encoder.encode(texts[k:k + 100])]
    assert got == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_words_beside_marks_and_wide_spaces_encode_like_whole_texts():
    """Made-up texts of words, accented letters, signs, line ends and wide spaces without plain spaces between them."""
    rnd = random.Random(2)
    bits = ["word", "Öl", "né", "×", "÷", "ß", "\n", "\n", " ", " ", ".", ",", "***", "-", "'", "'re", "7", "\u00a0", "\u2003", "\u3000", "\u0085", "“", "слово", "e\u0301", "ª"]
    texts = ["".join(rnd.choices(bits, k=rnd.randint(1, 12))) for _ in range(5000)]
    plain = Tokenizer.from_file(MODEL)
    with open(MODEL, "rb") as file:
        encoder = token_shards.Encoder(file.read())
    got = [e.tolist() for k in range(0, len(texts), 50) for e in encoder.encode(texts[k:k + 50])]
    assert got == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_an_encoder_remembers_many_words_in_little_memory():
    with open(MODEL, "rb") as file:
        encoder = token_shards.Encoder(file.read())
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdefghij", k=8)) for _ in range(200_000)]
    gc.collect()
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    for k in range(0, len(words), 20_000):
        encoder.encode([" ".join(words[k:k + 20_000])] * 2)
    gc.collect()
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 80 * len(words)


def test_shards_give_every_token_back(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_TOKENS", 400)
    texts = ["", None, "word " * 20_000, "same", "same", *made_up_texts()[:300]]
    rows = [(5 * k % 997 - 300, t, 1, "x") for k, t in enumerate(texts)] + [(None, "no id", 1, "x"), (-300, "again", 1, "x")]
    path = f"{scratch_dir}/shards"
    token_shards.write(spark.createDataFrame(rows, "doc_id long, text string, start int, planes string").repartition(3), MODEL, path)
    plain = Tokenizer.from_file(MODEL)
    plain.encode_special_tokens = True
    ids = {r: plain.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in rows}
    got = sorted(token_shards.documents(spark, path).collect(), key=lambda r: r.start)
    start = 0
    for r in got:
        assert r.start == start
        start += r.n_tokens
    assert [r.doc_id for r in got] == [None, *sorted(r[0] for r in rows if r[0] is not None)]
    crc = lambda x: zlib.crc32(np.array(x, "<u4").tobytes())
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in got) == sorted((str(r[0]), len(x), crc(x)) for r, x in ids.items())
    shards = [s.asDict(recursive=True) for s in spark.read.parquet(path).collect()]
    token = plain.encode(" word").ids[0]
    assert len(shards) > 3 and sum(token_shards.opened(s).count(token) for s in shards) == sum(x.count(token) for x in ids.values())


def test_empty_table(spark, scratch_dir):
    token_shards.write(spark.createDataFrame([], "doc_id long, text string"), MODEL, f"{scratch_dir}/none")
    assert token_shards.documents(spark, f"{scratch_dir}/none").count() == 0
