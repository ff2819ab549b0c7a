"""Finding secrets by patterns and by character models of random and ordinary strings.

Patterns find assignments to telling names, access keys and long hexadecimal
strings.  Any other long string is judged by two Markov models of its
characters, one trained on random strings and one on ordinary words and
identifiers: it is a secret when the random model explains it far better.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.llm.texts import bytes_of, keyed_text, read_table, slices, texts_of

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
NAMES = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Spans that start together come in this order.
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SIZE = len(ALPHABET) + 1
# Each byte's place in the alphabet; all others share the last place.
PLACE = bytes(ALPHABET.find(chr(b)) % SIZE if chr(b) in ALPHABET else SIZE - 1 for b in range(256))
# Letters, digits and the rest: ordinary words and numbers stay within one group.
GROUP = np.array([0] * 52 + [1] * 10 + [2] * (SIZE - 62))

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
FOUND = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"


def ordinary_identifiers() -> list[str]:
    """Names and URL paths from public source code and documentation, many with digits or inner capitals."""
    return files("edumart.llm").joinpath("data/identifiers.txt").read_text("ascii").split()


def labelled_samples(docs: DataFrame, n_random: int = 20_000) -> DataFrame:
    """Training strings with the label ``random``: digests in four notations, and the words of all texts.

    The random side is ``n_random`` digests of numbers, in hexadecimal and base 64
    and each in the other case too, so it is the same at every run and every input
    size.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    notation = F.when(F.col("id") % 4 == 0, digest).when(F.col("id") % 4 == 1, base64).when(
        F.col("id") % 4 == 2, F.upper(digest)).otherwise(F.lower(base64))
    made = docs.sparkSession.range(n_random).select(notation.alias("text"), F.lit(True).alias("random"))
    return made.unionByName(docs.select(F.col("text").cast("string").alias("text"), F.lit(False).alias("random")))


def pairs_in(text: bytes) -> np.ndarray:
    """How often each pair of neighbouring characters stands in a text in UTF-8."""
    at = np.frombuffer(text.translate(PLACE), np.uint8).astype(np.int64)
    return np.bincount(at[:-1] * SIZE + at[1:], minlength=SIZE * SIZE)


def shares(counts: np.ndarray) -> np.ndarray:
    """P(next | character) within a string; a character never seen has all others after it alike."""
    inside = counts.reshape(SIZE, SIZE)[:-1, :-1]
    totals = inside.sum(axis=1, keepdims=True)
    return np.where(totals > 0, inside / np.maximum(totals, 1), 1 / (SIZE - 1))


def train(samples: DataFrame, flat: float = 0.001) -> np.ndarray:
    """log P(next | character) under the random model less that under the ordinary one.

    Pairs of neighbouring characters are counted over all samples.  In ordinary
    texts, pairs of a letter and a digit don't count: that mixture marks the
    strings looked for, which the texts may hold.  They are learnt from ordinary
    identifiers, which make up half of the ordinary model.  All is in shares, and
    ``flat`` is the share of each model in which any character follows any other,
    so a string's score doesn't depend on how large the corpus is.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, SIZE * SIZE), np.int64)
        for batch in slices(batches):
            for random, text in zip(batch.column("random").to_pylist(), bytes_of(batch), strict=True):
                totals[int(random)] += pairs_in(text)
        random, pair = totals.nonzero()
        yield pa.RecordBatch.from_arrays(
            [pa.array(random, pa.int64()), pa.array(pair, pa.int64()), pa.array(totals[random, pair])],
            names=["random", "pair", "n"])

    rows = samples.mapInArrow(count, "random long, pair long, n long").groupBy("random", "pair").agg(F.sum("n").alias("n"))
    counts = np.zeros((2, SIZE, SIZE))
    for random, pair, n in rows.collect():  # at most two rows for each pair of the alphabet
        counts[random].flat[pair] += n
    counts[0][(GROUP[:, None] != GROUP[None, :]) & (GROUP[:, None] < 2) & (GROUP[None, :] < 2)] = 0
    identifiers = sum(pairs_in(name.encode()) for name in ordinary_identifiers())
    ordinary = (shares(counts[0]) + shares(identifiers)) / 2
    chance = [np.log((1 - flat) * p + flat / (SIZE - 1)) for p in (ordinary, shares(counts[1]))]
    return np.pad(chance[1] - chance[0], (0, 1))


def randomness(text: str, ratio: np.ndarray) -> float:
    """The log-likelihood ratio of a string: above 0, it looks random rather than ordinary."""
    at = np.frombuffer(text.encode().translate(PLACE), np.uint8)
    return float(ratio[at[:-1], at[1:]].sum())


def secret_spans(text: str, ratio: np.ndarray, threshold: float) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of the secrets in a text, sorted; ends are exclusive."""
    found = []
    low = text.encode().lower()
    if any(name in low for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    runs = list(LONG.finditer(text))
    for run in runs:  # a long hexadecimal string lies within a long run
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text, run.start(), run.end())]
    known = list(found)
    for run in runs:
        start, end = run.span()
        if all(b <= start or end <= a for a, _, b in known) and randomness(run[0], ratio) > threshold:
            found.append((start, 3, end))
    return sorted(found)


def find_secrets(docs: DataFrame, ratio: np.ndarray, threshold: float = 14.0) -> DataFrame:
    """doc_id and spans (kind, start, end in code points) of every whole text.

    ``threshold`` is in natural logarithms: 14 asks for odds of a million to one.
    A string that a pattern has found is not reported again as random.  A null or
    empty text has no spans; repeated rows and null ids are scanned like any
    other row; other columns are left out.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(t, ratio, threshold)]
                     for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(spans, SPANS)], names=["doc_id", "spans"])

    return keyed_text(docs).mapInArrow(scan, FOUND)


def mask_secrets(docs: DataFrame, ratio: np.ndarray, threshold: float = 14.0, mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mask``; a null text stays null."""

    @F.pandas_udf("string")
    def masked(texts):
        def one(text):
            if text is None:
                return None
            out, done = [], 0
            for start, _, end in secret_spans(text, ratio, threshold):
                if end > done:
                    out += [text[done:start], mask] if start >= done else []
                    done = end
            return "".join([*out, text[done:]])

        return texts.map(one)

    return docs.withColumn("text", masked(F.col("text").cast("string")))


def secret_report(found: DataFrame) -> DataFrame:
    """Per document: finds of each pattern, a digest of their places, and all places as text."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s.kind != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text of ``documents``, by models trained on the words of all of them."""
    docs = read_table(spark, folder, "documents")
    return secret_report(find_secrets(docs, train(labelled_samples(docs))))
