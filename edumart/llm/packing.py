"""Packing documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into as many pieces of the largest length as fit,
and the rest into one piece for each binary digit of what remains.  Each piece
is a sequence of its own, so no sequence crosses documents and none is padded.
Pieces of equal length form a bucket, from which batches of one shape are drawn.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.llm.parts import PartEncoder
from edumart.llm.texts import keyed_text, read_table, slices, texts_of
from edumart.session import new_run_dir

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def piece_lengths(n: int, longest: int) -> list[int]:
    """Lengths of the pieces of n tokens, longest first; ``longest`` is a power of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


@lru_cache(maxsize=1)
def file_encoder(tokenizer_file: str, remembered: int = 1_000_000, together: int = 200) -> PartEncoder:
    """An encoder by a byte-level tokenizer's JSON file; names of special tokens in a text are ordinary text.

    Words that a space starts are encoded ``together`` as one text, since a call
    costs more than a word, and told apart by the bytes that their ids stand for.
    A worker keeps the encoder, and with it up to ``remembered`` parts, from task to task.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    n_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        n_bytes[i] = len(token)

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_many(parts: list[str]) -> list[bytes]:
        out = [b""] * len(parts)
        words = [i for i, p in enumerate(parts) if p[:1] == " " and len(p) > 1 and not p[1].isspace()]
        rest = sorted(set(range(len(parts))).difference(words))
        for i, ids in zip(rest, ids_of([parts[i] for i in rest]), strict=True):
            out[i] = ids.tobytes()
        for at in range(0, len(words), 50 * together):
            groups = [words[k : k + together] for k in range(at, min(at + 50 * together, len(words)), together)]
            for group, ids in zip(groups, ids_of(["".join([parts[i] for i in g]) for g in groups]), strict=True):
                ends = np.cumsum([len(parts[i].encode()) for i in group])
                cuts = (4 * np.searchsorted(np.cumsum(n_bytes[ids]), ends) + 4).tolist()
                raw, start = ids.tobytes(), 0
                for i, end in zip(group, cuts, strict=True):
                    out[i] = raw[start:end]
                    start = end
        return out

    return PartEncoder(encode_many, remembered)


def decompose(docs: DataFrame, tokenizer_file: str, longest: int = 2048, end_id: int = 1, remembered: int = 1_000_000) -> DataFrame:
    """Cut the tokens of every document, closed by ``end_id``, into pieces of power-of-two lengths.

    Returns doc_id, start (tokens of the document before the piece), length,
    doc_tokens (of the whole document), ids (little-endian unsigned 32-bit) and
    sequence_id, which no two pieces share.  A null or empty text is the closing
    id alone.  Repeated rows and null ids are packed like any other row, and
    other columns are left out.  The work is one pass without a shuffle.  Fewer
    ``remembered`` parts take less of a worker's memory, also in later jobs, and more time.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest piece must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file_encoder(tokenizer_file, remembered)
        for batch in slices(batches):
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts_of(batch)), strict=True):
                ids += end
                start, n = 0, len(ids) // 4
                for length in piece_lengths(n, longest):
                    rows.append((doc_id, start, length, n, ids[4 * start : 4 * (start + length)]))
                    start += length
            columns = zip(*rows, strict=True)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return keyed_text(docs).mapInArrow(cut, PIECES).withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the pieces with one folder for each length, so a reader draws batches of one shape."""
    pieces.write.partitionBy("length").parquet(path)


def in_buckets(pieces: DataFrame) -> DataFrame:
    """The same pieces, written to buckets in the cluster's shared folder and read from there."""
    path = new_run_dir(pieces.sparkSession, "buckets")
    write_buckets(pieces, path)
    return pieces.sparkSession.read.schema(pieces.schema).parquet(path).select(*pieces.columns)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """One row for each piece: where it stands in its document and its sequence, and a checksum of its ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the table ``documents`` into sequences of at most 2048 tokens and report every piece."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return piece_digests(decompose(read_table(spark, folder, "documents"), tokenizer_file))
