"""Removing boilerplate lines: lines that stand on many distinct sites.

A sketch of the sites of every line is merged by aggregation, which takes little
memory for each line however often it occurs.  Where the estimate is too close
to the threshold to decide, the distinct sites are counted exactly.  The first
document that holds a boilerplate line keeps it, so no content is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.llm.texts import free_name, read_table

# log2 of a sketch's registers, and its standard error.
SKETCH_BITS = 12
SKETCH_ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)


def _row_key() -> Column:
    """Tells rows apart by id and text, so that null or repeated ids do no harm."""
    return F.xxhash64("doc_id", "text")


def line_places(docs: DataFrame, site_column: str, least_chars: int) -> DataFrame:
    """row, doc_id, site, place and hash of every line with at least ``least_chars`` characters besides outer spaces."""
    rows = docs.select(
        _row_key().alias("row"), "doc_id", F.col(site_column).cast("string").alias("site"),
        F.posexplode(F.split("text", "\n")).alias("place", "line"))
    line = F.trim("line")
    return rows.where(F.length(line) >= least_chars).select("row", "doc_id", "site", "place", F.xxhash64(line).alias("line"))


def boilerplate(places: DataFrame, sites: int) -> DataFrame:
    """line and first (its first document, row and place) of the lines on at least ``sites`` distinct sites."""
    margin = max(0.5, 5 * SKETCH_ERROR * sites)
    lines = places.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("about"),
        F.min(F.struct("doc_id", "row", "place")).alias("first"),
    ).where(F.col("about") > sites - margin)
    near = lines.where(F.col("about") < sites + margin).select("line")
    exact = places.join(near, "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("exact"))
    counted = lines.join(exact, "line", "left")
    return counted.where(F.coalesce("exact", "about") >= sites).select("line", "first")


def remove_boilerplate(docs: DataFrame, sites: int = 5, least_chars: int = 20, site_column: str = "source",
                       count_column: str = "removed") -> DataFrame:
    """The same rows and columns, with boilerplate lines cut from ``text``, and how many were cut in ``count_column``.

    Only the first place of a line, by doc_id, keeps it.  Lines of fewer than
    ``least_chars`` characters stay, since short ones meet by chance.  A null site
    counts as no site, and a null or empty text stays as it is.  Copies of a row
    lose the same lines.  A column that is named like ``count_column`` is replaced.
    """
    places = line_places(docs, site_column, least_chars)
    cut = places.join(boilerplate(places, sites), "line").where(
        (F.col("row") != F.col("first.row")) | (F.col("place") != F.col("first.place")))
    own = free_name(docs, "cut")
    cut = cut.groupBy("row").agg(F.collect_set("place").alias("places")).select(F.struct("row", "places").alias(own))
    kept = F.filter(F.split("text", "\n"), lambda line, place: ~F.array_contains(f"{own}.places", place))
    joined = docs.join(cut, _row_key() == F.col(f"{own}.row"), "left")
    return joined.select(
        *[F.when(F.col(own).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
          if name == "text" else docs[name] for name in docs.columns if name.lower() != count_column.lower()],
        F.coalesce(F.size(f"{own}.places"), F.lit(0)).cast("long").alias(count_column))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after the removal of lines that stand on many sites."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    done = remove_boilerplate(docs)
    return done.select("doc_id", "removed", F.length("text").cast("long").alias("n_chars"), "text")
