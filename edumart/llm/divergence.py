"""How far the sources of a corpus diverge in their words.

Every task folds whole documents into stripes: for one language, a term with the
number of documents that hold it and its count in each source.  A task that has
gathered many terms spills its stripes and starts anew, so its memory is bounded.
Spark merges the stripes of a term, and each merged stripe gives its part of every
divergence: of a source from the other sources of its language, and of a source
from the whole language, term by term.

A source gives each of the V kept terms of its language the probability
p = 1 + floor(10^9 * (count + 1) / (N + V)), in billionths, N being its count of all
kept terms.  A divergence is the sum of floor((p - q)^2 / q).  All of it is computed
in whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edumart.llm.texts import bytes_of, read_table, slices, stored

FOLDED = "lang string, term string, source string, documents long, count long"
REPORT = ["lang", "source", "part", "item", "value", "rank"]
# Letters stay, capitals become small, all bytes of other scripts stay, and the rest parts terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def blocks_of_terms(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The terms of a text in lists, so that a very long text isn't split up all at once."""
    letters, start = text.translate(TERM_BYTES), 0
    while start < len(letters):
        end = letters.find(b" ", start + size)
        end = len(letters) if end < 0 else end
        yield letters[start:end].split()
        start = end


class Stripes:
    """The stripes of one task: per language, the documents of each term and its count in each source."""

    def __init__(self) -> None:
        self.documents: dict[str, Counter[bytes]] = defaultdict(Counter)
        self.counts: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)

    def fold(self, lang: str, source: str, text: bytes) -> None:
        distinct: set[bytes] = set()
        counts = self.counts[lang, source]
        for terms in blocks_of_terms(text):
            counts.update(terms)
            distinct.update(terms)
        self.documents[lang].update(distinct)

    def size(self) -> int:
        """About how many bytes the stripes take."""
        held = [*self.documents.values(), *self.counts.values()]
        return sum(120 * len(terms) for terms in held) + sum(sum(map(len, terms)) for terms in self.documents.values())

    def spill(self) -> Iterator[pa.RecordBatch]:
        """One row for each language, term and source.  A term's documents stand on its first row only."""
        for (lang, source), counts in self.counts.items():
            documents = self.documents[lang]
            terms = list(counts)
            for at in range(0, len(terms), 50_000):
                part = terms[at : at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part), pa.string()), pa.array(part, pa.binary()).cast(pa.string()),
                     pa.array([source] * len(part), pa.string()), pa.array([documents.pop(t, 0) for t in part], pa.int64()),
                     pa.array([counts[t] for t in part], pa.int64())],
                    names=["lang", "term", "source", "documents", "count"])


def _folder(limit: int):
    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = Stripes()
        for batch in slices(batches):
            langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
            for lang, source, text in zip(langs, sources, bytes_of(batch), strict=True):
                stripes.fold(lang, source, text)
            if stripes.size() > limit:
                yield from stripes.spill()
                stripes = Stripes()
        yield from stripes.spill()

    return fold


def term_stripes(docs: DataFrame, least_documents: int = 3, limit: int = 128 << 20) -> DataFrame:
    """The merged stripe of every term that stands in ``least_documents`` documents of its language.

    Returns lang, term and counts, a map from source to the term's count there.
    A task spills its stripes when they take about ``limit`` bytes.
    """
    texts = docs.select(*_named(docs), F.col("text").cast("string").alias("text"))
    folded = texts.mapInArrow(_folder(limit), FOLDED).repartition("lang", "term")
    by_source = folded.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"))
    stripes = by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("counts"))
    return stripes.where(F.col("documents") >= least_documents).select("lang", "term", "counts")


def _named(docs: DataFrame) -> list[Column]:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]


def _whole(a: Column, b: Column) -> Column:
    """a / b without its fraction, exact for decimals and longs."""
    return F.call_function("div", a, b)


def _billionths(count: Column, total: Column) -> Column:
    """The probability of a term in billionths.  A decimal holds the product at any size of the corpus."""
    return 1 + _whole((count + 1).cast("decimal(20,0)") * 1_000_000_000, total.cast("decimal(20,0)"))


def language_totals(docs: DataFrame, stripes: DataFrame) -> DataFrame:
    """One row per language: sources, an array of each source with its N + V, and the language's own ``total``.

    A row holds all sources of a language.  The report has a row for each pair of
    them, so this table is far smaller than what it helps to make.
    """
    counts = stripes.select("lang", F.explode("counts").alias("source", "count")).groupBy("lang", "source").agg(F.sum("count").alias("n"))
    terms = stripes.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = docs.select(*_named(docs)).distinct().join(counts, ["lang", "source"], "left").join(terms, "lang", "left")
    groups = groups.select("lang", "source", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("terms", F.lit(0)).alias("terms"))
    return groups.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", (F.col("n") + F.col("terms")).alias("total")))).alias("sources"),
        (F.sum("n") + F.max("terms")).alias("total"))


def term_shares(stripes: DataFrame, languages: DataFrame) -> DataFrame:
    """Per stripe, the term's count and probability p in every source of its language, and q in the language."""
    def share(of: Column) -> Column:
        count = F.coalesce(F.col("counts")[of["source"]], F.lit(0))
        return F.struct(of["source"].alias("source"), count.alias("count"), _billionths(count, of["total"]).alias("p"))

    whole = F.aggregate(F.map_values("counts"), F.lit(0).cast("long"), lambda a, b: a + b)
    return stripes.join(languages, "lang").select(
        "lang", "term", F.transform("sources", share).alias("shares"), _billionths(whole, F.col("total")).alias("q"))


def _pair_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language, the sums over a task's terms for all pairs of its sources, by their positions."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            column = batch.column("p").filter(pa.array(langs == lang))
            shares = column.flatten().to_numpy().reshape(len(column), -1)
            found = sums.setdefault(lang, np.zeros((shares.shape[1],) * 2, np.int64))
            for other in range(shares.shape[1]):
                q = shares[:, other : other + 1]
                found[:, other] += ((shares - q) ** 2 // q).sum(axis=0)
    for lang, found in sums.items():
        own, other = np.indices(found.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * found.size, pa.string()), pa.array(own.ravel()), pa.array(other.ravel()), pa.array(found.ravel())],
            names=["lang", "own", "other", "value"])


def _source_pairs(shares: DataFrame, languages: DataFrame) -> DataFrame:
    sums = shares.select("lang", F.col("shares.p").alias("p")).mapInArrow(_pair_sums, "lang string, own long, other long, value long")
    sums = sums.groupBy("lang", "own", "other").agg(F.sum("value").alias("value"))
    pairs = languages.select("lang", "sources", F.posexplode("sources.source").alias("own", "source"))
    pairs = pairs.select("lang", "own", "source", F.posexplode("sources.source").alias("other", "item")).where("own != other")
    return pairs.join(sums, ["lang", "own", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))


def _telling_terms(shares: DataFrame) -> DataFrame:
    used = shares.select("lang", "term", "q", F.explode("shares").alias("of")).where("of.count > 0 and of.p > q")
    over = F.col("of.p") - F.col("q")
    return used.select("lang", F.col("of.source").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"),
                       _whole(over * over, F.col("q")).alias("value"))


def source_divergences(docs: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """How far each source lies from the others of its language, and the terms that it uses more than the language does.

    Returns lang, source, part, item, value and rank.  In part ``pair``, item is
    another source.  In part ``term``, it is one of the ``top_terms`` terms that add
    most.  Ranks count from 1 in each part, ties in the order of the items' bytes.

    A null text, lang or source counts as an empty one.  Repeated rows count as
    documents of their own, ids aren't read, and other columns are left out.  A
    language without kept terms has divergences of 0, and an empty table no rows.
    """
    stripes = stored(term_stripes(docs, least_documents), "term-stripes")
    languages = stored(language_totals(docs, stripes), "language-totals")
    shares = term_shares(stripes, languages)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = _telling_terms(shares).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return _source_pairs(shares, languages).withColumn("rank", F.row_number().over(order)).unionByName(terms).select(*REPORT)


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The divergences of all sources in the table ``documents``."""
    return source_divergences(read_table(spark, folder, "documents"))
