"""Encoding, decoding and token files against the tokenizers library itself."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from gridpulse.llm import bpe, elias_fano, token_files
from gridpulse.llm.word_pieces import WordEncoder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made-up texts with odd white space, marks, special tokens and long unsplit runs.
TEXTS = [
    None,
    "",
    " ",
    "It's what  they\n\nsaid, don't\tthey?",
    "été ΑΣ ΑΣ. İx   a b",
    "a<|endoftext|>b <|startoftext|>",
    "abcdefgh" * 900,
    "##'story" * 300,
    "the same text",
    "the same text",
]


def noise(rng: random.Random, n: int) -> str:
    return "".join(rng.choice("ab theinr'sS.,#&12\n\t éßΣ́") for _ in range(n))


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_tree_of_any_leaf_size_equals_the_library(path):
    encoder = WordEncoder(open(path, encoding="utf-8").read())
    rng = random.Random(5)
    texts = [t or "" for t in TEXTS] + [noise(rng, rng.randrange(400)) for _ in range(300)]
    texts += ["".join(rng.choice("theinras") for _ in range(700)) for _ in range(20)]
    for text in texts:
        want = encoder.library.encode(text, add_special_tokens=False).ids
        for leaf in (7, 64, 4096):
            assert bpe.encode_text(encoder, text, leaf).tolist() == want, (text[:60], leaf)


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_joins_are_exact_at_every_cut(path):
    encoder = WordEncoder(open(path, encoding="utf-8").read())
    encode = lambda text: np.array(encoder.library.encode(text, add_special_tokens=False).ids, "<u4")
    rng = random.Random(7)
    scripts = [(0x4E00, 0x9FFF), (0xAC00, 0xD7A3), (0x400, 0x4FF), (0x600, 0x6FF), (0x900, 0x97F), (0x1F300, 0x1F6FF), (0x3040, 0x30FF), (0x300, 0x345), (0x1100, 0x11FF)]
    letters = [chr(c) for script in scripts for c in rng.sample(range(*script), 30)] + list("似域가") * 10
    letters += list("abcdefghij'sstmre  \n\t\xa0\x85\x1c\u202f.-_0123456789ABÉéß") * 4 + ["'s", "\r\n", "ΑΣ"]
    for kinds in (2, 5, 40, 300) * 5:
        some = rng.sample(letters, kinds)
        text = "".join(rng.choice(some) for _ in range(90))
        want = encode(text).tolist()
        for cut in range(1, len(text)):
            left, right = text[:cut], text[cut:]
            assert bpe.join_encodings(encoder, left, encode(left), right, encode(right), 4).tolist() == want, (left[-9:], right[:9])


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_documents_and_digests(spark):
    library = WordEncoder(open(WORDS, encoding="utf-8").read()).library
    docs = frame(spark, TEXTS)
    docs = docs.unionByName(docs.where("doc_id = 6"))
    rows = bpe.encode_documents(docs, WORDS, part_chars=1000).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(TEXTS)), 6])
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
    for row in bpe.encoded_digests(docs, WORDS).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


@pytest.mark.parametrize("values", [[], [0], [7, 7, 7], [3, 3, 2**63, 2**64 - 1], list(range(0, 9000, 3))])
def test_coded_sequences_return_their_values(values):
    data = b"xx" + elias_fano.encode(np.array(values, dtype=np.uint64)) + b"yy"
    sequence = elias_fano.Sequence(data, 2)
    assert sequence.select(0, len(values)).tolist() == values
    assert [sequence[i] for i in range(0, len(values), 7)] == values[::7]
    for first in range(0, len(values), 311):
        assert sequence.select(first, min(first + 700, len(values))).tolist() == values[first : first + 700]
    assert data[sequence.end :] == b"yy"


def test_token_files_return_all_documents_in_order(spark, scratch_dir):
    library = WordEncoder(open(BYTES, encoding="utf-8").read()).library
    docs = spark.createDataFrame([(None if i == 3 else 50 - 7 * i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch_dir}/files", BYTES, file_chars=3000)
    start = 0
    got = {r.doc_id: r for r in token_files.token_offsets(spark, f"{scratch_dir}/files").collect()}
    order = [3, *reversed([i for i in range(len(TEXTS)) if i != 3])]
    for i in order:
        ids = library.encode(TEXTS[i] or "", add_special_tokens=False).ids + [0]
        row = got.pop(None if i == 3 else 50 - 7 * i)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not got


def test_empty_tables(spark, scratch_dir):
    docs = frame(spark, [])
    assert bpe.encoded_digests(docs, WORDS).count() == 0
    token_files.write_token_files(docs, f"{scratch_dir}/none", BYTES)
    assert token_files.token_offsets(spark, f"{scratch_dir}/none").count() == 0
