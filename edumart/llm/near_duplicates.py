"""Near-duplicate documents by tensored banding, with every link verified on full shingle sets.

Each document gets two small collections of hashes, each made of a few minimum
hashes.  A table key combines one hash of the first collection with one of the
second, so m + m hashes serve m * m tables.  Two texts of similarity s share a
key with probability (1 - (1 - s^3)^16)^2 by the defaults: all but 2 in 100,000
at s = 0.8, and hardly any below 0.3.

Copies with equal sets are one class, whose first document stands for it.  In a
table's group no pair list is made at first: each member is compared with one
hub, found links join components, and new hubs follow as long as they link
much.  What then still shares a key across components is compared pair by pair.

Texts of a pair are only fetched where parity sketches allow the similarity.  A
sketch has one bit for each of 1,024 parts of the hash range: whether a set has
an odd number of shingles there.  Two sets differ in at least as many shingles as
their sketches differ in bits, so this rules out no link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.llm.texts import bytes_of, keyed_text, read_table, slices, stored

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SIGNED = "doc_id long, n_shingles long, set_key binary, parity array<long>, first array<long>, second array<long>"
PARITY_LONGS = 16


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of ``width`` words; a shorter text is one run."""
    words = text.translate(LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(words) - width + 1)
    total = np.zeros(runs if words else 0, np.uint64)
    for k in range(min(width, len(words))):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + runs]
    return np.unique(total ^ (total >> np.uint64(32)))


def parity(values: np.ndarray) -> np.ndarray:
    """The parity sketch of a set of 64-bit hashes, as whole numbers of 64 bits."""
    odd = np.bincount((values >> np.uint64(54)).astype(np.int64), minlength=64 * PARITY_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of their union."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common) > 0


def signatures(docs: DataFrame, width: int, hashes: int = 16, joined: int = 3) -> DataFrame:
    """Per row: the size, a digest and the parity sketch of its shingle set, and two collections of ``hashes`` hashes.

    Each hash is made of ``joined`` minimum hashes.  A text without words has an
    empty set and no hashes.
    """
    factors = np.random.default_rng(7).integers(1, 1 << 63, 2 * hashes * joined, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def minima(values: np.ndarray) -> np.ndarray:
        low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(values), 2048):
            np.minimum(low, (values[at : at + 2048, None] * factors).min(axis=0), out=low)
        parts = low.reshape(-1, joined)
        out = np.zeros(len(parts), np.uint64)
        for k in range(joined):
            out = (out ^ (out >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + parts[:, k]
        return out.view(np.int64)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(t, width) for t in bytes_of(batch)]
            signs = [minima(s) if len(s) else None for s in sets]
            halves = [[None if s is None else s[part] for s in signs] for part in (slice(hashes), slice(hashes, None))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array(map(parity, sets), pa.list_(pa.int64())),
                 *(pa.array(half, pa.list_(pa.int64())) for half in halves)],
                names=["doc_id", "n_shingles", "set_key", "parity", "first", "second"])

    return keyed_text(docs).mapInArrow(sign, SIGNED)


def key_table(classes: DataFrame) -> DataFrame:
    """(key, doc_id) for the keys of all pairs of hashes that can have company.

    A key needs its first half in common, so only halves that several documents
    share are combined with the second collection.
    """
    halves = classes.select("doc_id", F.posexplode("first").alias("place", "half"))
    shared = halves.groupBy("place", "half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("place", "half")
    met = halves.join(shared, ["place", "half"], "left_semi")
    wide = met.join(classes.select("doc_id", "second"), "doc_id")
    keys = wide.select("doc_id", "place", "half", F.posexplode("second").alias("other_place", "other"))
    return keys.select(F.xxhash64("place", "half", "other_place", "other").alias("key"), "doc_id")


def verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share at least ``percent`` of their union."""
    texts = docs.select("doc_id", "text")
    both = pairs.join(texts.toDF("a", "a_text"), "a").join(texts.toDF("b", "b_text"), "b").select("a", "b", "a_text", "b_text")

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=64)(lambda text: shingles(text, width))  # a hub meets many others in turn
        for batch in slices(batches, "a_text"):
            keep = [similar(known(a), known(b), percent)
                    for a, b in zip(bytes_of(batch, "a_text"), bytes_of(batch, "b_text"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(check, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Every node in turn points its neighbours to the smallest one in reach, until
    nothing changes.  Only minima are gathered, never lists of neighbours.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        outward = both.join(least, "node").where("low > node").select(
            F.col("low").alias("node"), F.least("least", "node").alias("low")).distinct()
        least = outward.groupBy("node").agg(F.min("low").alias("least"))
        inward = outward.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        edges = stored(inward.unionByName(least.select("node", F.col("least").alias("low"))).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("low").alias("component"))
        state = now


def _can_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether sizes and parity sketches of two sets allow the similarity; each side has n_shingles and parity."""
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    near_in_size = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    bits = [F.bit_count(F.col(f"{a}.parity")[k].bitwiseXOR(F.col(f"{b}.parity")[k])) for k in range(PARITY_LONGS)]
    return near_in_size & ((100 + percent) * sum(bits[1:], bits[0]) <= (100 - percent) * (sizes[0] + sizes[1]))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row.

    Documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` of their union; component_id is the smallest doc_id that
    links reach, and the document of that id is kept.  A null or empty text has
    an empty set and is linked with nothing.  Rows that repeat with their id are
    one document and get the same values; a row without an id is kept.
    """
    docs = keyed_text(docs)
    signed = stored(signatures(docs, width), "signatures")
    sets = signed.where("n_shingles > 0 and doc_id is not null")
    first = sets.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    classes = sets.join(first, ["set_key", "doc_id"]).dropDuplicates(["set_key", "doc_id"])
    table = stored(key_table(classes), "keys")
    labels = stored(table.select("doc_id", F.col("doc_id").alias("label")).distinct(), "labels")
    sketches = classes.select("doc_id", "n_shingles", "parity")
    texts = docs.join(labels.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    texts = stored(texts, "texts")

    def joined_by(pairs: DataFrame) -> tuple[DataFrame, int]:
        """The labels after the links among ``pairs``, and the number of links."""
        links = stored(verified(pairs, texts, width, percent), "found")
        n = links.count()
        if not n:
            return labels, 0
        named = links.join(labels.toDF("a", "a_label"), "a").join(labels.toDF("b", "b_label"), "b")
        moved = components(named.select(F.col("a_label").alias("a"), F.col("b_label").alias("b")))
        renamed = labels.join(moved.withColumnRenamed("node", "label"), "label", "left")
        return stored(renamed.select("doc_id", F.coalesce("component", "label").alias("label")), "labels"), n

    nodes, turn = labels.count(), 0
    while True:
        members = table.join(labels, "doc_id")
        hub = F.min(F.struct(F.xxhash64("doc_id", F.lit(turn)).alias("order"), "doc_id", "label")).alias("hub")
        groups = members.groupBy("key").agg(hub, F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        pairs = members.join(groups.select("key", "hub"), "key").where(F.col("label") != F.col("hub.label"))
        pairs = pairs.select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b")).distinct()
        pairs = pairs.join(sketches.alias("x"), F.col("a") == F.col("x.doc_id")).join(
            sketches.alias("y"), F.col("b") == F.col("y.doc_id")).where(_can_be_similar("x", "y", percent))
        labels, found = joined_by(pairs.select("a", "b"))
        turn += 1
        if found <= nodes // 100:
            break
    members = table.join(labels, "doc_id")
    split = members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    members = stored(members.join(split.select("key", "low"), "key").join(sketches, "doc_id"), "rest")
    # The component of the smallest label is often the largest by far: its members only wait for others.
    a, b = members.where("label > low").alias("a"), members.alias("b")
    rest = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.label") > F.col("b.label")) & _can_be_similar("a", "b", percent))
    labels, _ = joined_by(rest.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())

    named = first.join(labels, "doc_id", "left").select("set_key", F.coalesce("label", "doc_id").alias("found"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("found", "doc_id")).otherwise(F.col("doc_id"))
    return signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of the documents that are kept, with all their columns.

    The other ids are stored first, so that Spark knows whether they are few enough to
    leave the texts where they are.
    """
    gone = stored(near_duplicates(docs, width, percent).where(~F.col("kept")).select("doc_id").distinct(), "gone")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` by shingles of four words and a similarity of 0.8."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4)
