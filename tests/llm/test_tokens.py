"""Packing and byte-level BPE against the tokenizer libraries, on odd texts that these tests make up."""

import base64
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from edumart.llm import byte_bpe, packing
from edumart.llm.parts import RUN, SPACE, may_have_runs, split_parts

DOCS = "doc_id long, text string, ids string, length long"  # the last two clash with names of the results
TEXTS = [
    None, "", " ", "\n", "one", "a  b", "a\n b", "a \n b ", "don't 's 't\t\tq", "  lead", "trail \n", "x \x1c y", "a\x00b c",
    "日本語 テキスト 123", "é" * 3000, "<|endoftext|> is plain text", "def f():\n    return 1\n\n\n  y = 2 ", "word " * 5000,
    "a b  c", "one",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i % 18, t, "x", 7) for i, t in enumerate(TEXTS)] + [(None, "no id", "x", 7)], DOCS)


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_parts_make_up_the_text():
    assert all("".join(split_parts(t or "")) == (t or "") for t in TEXTS)


def test_no_run_of_white_space_is_overlooked():
    spaces = re.findall(f"[{SPACE}]", "".join(map(chr, range(0x10000))))
    texts = [f"a{x}{y}b" for x in spaces for y in spaces] + ["a\0b"]
    assert all(RUN.search(t) and may_have_runs(t) for t in texts)
    assert not may_have_runs("plain words\nand lines, é 日本語")


def test_pieces_cover_every_token_once(docs, folder):
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    want = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in [*TEXTS, "no id"])
    rows = packing.decompose(docs, f"{folder}/byte_bpe_50k.json", longest=256).orderBy("sequence_id").collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    got, open_ids = [], []
    for r in rows:
        assert r.length & (r.length - 1) == 0 and r.length <= 256 and r.start == len(open_ids)
        open_ids += np.frombuffer(r.ids, "<u4").tolist()
        if len(open_ids) == r.doc_tokens:
            got.append(open_ids)
            open_ids = []
    assert sorted(got) == want


def test_piece_report_has_checksums_and_offsets(docs, folder):
    pieces = packing.decompose(docs.limit(3), f"{folder}/byte_bpe_50k.json")
    report = packing.piece_digests(pieces).collect()
    assert {r.ids_crc32 for r in report} == {zlib.crc32(p.ids) for p in pieces.collect()}
    assert {r.offset for r in report} == {0}


def test_lengths_are_binary_digits():
    assert packing.piece_lengths(5000, 2048) == [2048, 2048, 512, 256, 128, 8]
    assert packing.piece_lengths(0, 8) == []


def test_ids_are_those_of_the_ranks_and_decode_back(docs, folder):
    path = f"{folder}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert sorted(r.ids for r in rows) == sorted(own.encode_ordinary(t or "") for t in [*TEXTS, "no id"])
    assert sorted(bytes(r.decoded) for r in rows) == sorted((t or "").encode() for t in [*TEXTS, "no id"])


def test_empty_table(docs, folder):
    none = docs.limit(0)
    assert packing.decompose(none, f"{folder}/byte_bpe_50k.json").count() == 0
    assert byte_bpe.encode(none, f"{folder}/byte_bpe_50k.tiktoken").count() == 0
