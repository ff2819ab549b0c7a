"""Byte-level BPE by a sentencepiece model that is written straight from a rank file.

Each byte stands for one printable character, so every token of the vocabulary
is a piece of ordinary text.  A piece's score is its negative rank: sentencepiece
merges the pair with the best score first, which is the merge order of the
ranks.  The model normalises nothing.  Texts are split by the vocabulary's
pattern, each match is encoded by itself, and ids turn back into bytes by the
inverse mapping.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.llm.parts import PartEncoder
from edumart.llm.texts import keyed_text, read_table, slices, texts_of

# The split pattern of the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes 0 to 255 stand for 256 letters that have no case, composition or white space of their own.
FIRST_LETTER = 0x4E00
BYTE_LETTERS = {b: FIRST_LETTER + b for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in the order of their ranks, which must be gapless from 0."""
    with open(path, "rb") as file:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, file))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must be gapless from 0")
    return [token for _, token in ranked]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the ranks; the unknown piece comes after them.

    Field numbers are those of the published model format: pieces 1 (text 1,
    score 2, type 3), trainer 2 (BPE 3, size 4, ids of unknown, begin, end and
    padding 40 to 43) and normaliser 3 (name 1; spaces untouched 3 to 5).
    """
    pieces = [
        _block(1, _block(1, t.decode("latin-1").translate(BYTE_LETTERS).encode()) + b"\x15" + struct.pack("<f", -rank))
        for rank, t in enumerate(tokens)
    ]
    unknown = _block(1, _block(1, b"<unk>") + _number(3, 2))
    none = (1 << 64) - 1
    trainer = _number(3, 2) + _number(4, len(tokens) + 1) + _number(40, len(tokens))
    trainer += _number(41, none) + _number(42, none) + _number(43, none)
    normaliser = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + unknown + _block(2, trainer) + _block(3, normaliser)


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PartEncoder:
    """An encoder that splits by the pattern and encodes every match by itself; a worker keeps it."""
    import regex
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pattern = regex.compile(SPLIT)

    def encode_many(parts: list[str]) -> list[bytes]:
        out: list[bytes] = []
        for i in range(0, len(parts), 20_000):
            split = [pattern.findall(p) for p in parts[i : i + 20_000]]
            letters = [m.encode().decode("latin-1").translate(BYTE_LETTERS) for ms in split for m in ms]
            ids = iter(processor.encode(letters, num_threads=1) if letters else [])
            out += [b"".join([array("I", next(ids)).tobytes() for _ in ms]) for ms in split]
        return out

    return PartEncoder(encode_many, limit=400_000)


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id and ids (array of int) of every whole text.

    A null or empty text has no ids.  Repeated rows and null doc_ids are encoded
    like any other row, and other columns are left out.
    """
    model = sentencepiece_model(read_ranks(ranks_file))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in slices(batches):
            found = encoder.encode(texts_of(batch))
            ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype("i4")
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), ids], names=["doc_id", "ids"])

    return keyed_text(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id, ids and decoded (binary), the bytes that the ids stand for; null ids give no bytes."""
    tokens = read_ranks(ranks_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            texts = [b"".join([tokens[i] for i in ids[row].values.to_pylist()]) if ids[row].is_valid else b""
                     for row in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text of ``documents`` and report digests of the ids and of the decoded bytes."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    done = decode(encode(read_table(spark, folder, "documents"), ranks_file), ranks_file)
    return done.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
