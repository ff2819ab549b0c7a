"""Near duplicates, boilerplate lines and neighbours against brute force, on rows that these tests make up."""

import itertools
import random

import numpy as np

from edumart.llm import lines, near_duplicates, vectors


def made_texts(n=160, seed=5):
    """Families of texts with a few words changed, some short texts and repeats."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    texts = []
    while len(texts) < n:
        base = [word() for _ in range(rng.randint(3, 120))]
        for _ in range(rng.choice([1, 1, 2, 8])):
            copy = [word() if rng.random() < 0.02 else w for w in base]
            texts.append(" ".join(copy))
    return [*texts, texts[0].upper(), texts[0], "", None, "one two", "One  two", " \n"]


def expected(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    home = {d: d for d in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if union and 100 * common >= percent * union and home[a] != home[b]:
            low, high = sorted((home[a], home[b]))
            home = {d: low if h == high else h for d, h in home.items()}
    return {d: (len(sets[d]), home[d], home[d] == d) for d in sets}


def test_near_duplicates_equal_brute_force(spark):
    rows = [(1000 - 3 * i, t) for i, t in enumerate(made_texts())]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, label int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 4).collect()}
    assert got == expected(rows, 4, 80)
    kept = near_duplicates.keep_one_of_each(docs, 4)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, v in got.items() if v[2]}


def test_parity_sketches_never_differ_in_more_bits_than_sets_do():
    rng = np.random.default_rng(1)
    for size in (0, 1, 40, 900, 20_000):
        pool = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        for share in (0.0, 0.5, 0.9, 1.0):
            a, b = (pool[rng.random(len(pool)) < max(share, 0.1)] for _ in range(2))
            bits = sum(int(x ^ y).bit_count() for x, y in zip(
                near_duplicates.parity(a).view(np.uint64).tolist(), near_duplicates.parity(b).view(np.uint64).tolist(), strict=True))
            assert bits <= len(np.setxor1d(a, b))


def test_near_duplicates_of_odd_tables(spark):
    kind = "doc_id long, text string"
    assert near_duplicates.near_duplicates(spark.createDataFrame([], kind)).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, None)], kind)
    got = sorted(map(tuple, near_duplicates.near_duplicates(rows).collect()), key=str)
    assert got == sorted([(None, 1, 1, True), (1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True)], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    found = dict(near_duplicates.components(links).collect())
    assert found == {i: 0 for i in range(41) if i} | {100: 90} | {k: k for k in found if k in (0, 90)}


def test_boilerplate_lines_keep_their_first_place(spark):
    common, near, rare = "This line stands on five sites", "This line stands on four sites", "A line of one site only"
    rows = [(i, f"{common}\nown text {i}\n{near if i < 4 else rare}\nshort", f"s{i}", i) for i in range(5)]
    rows += [(5, common, "s0", 0), (6, None, "s1", 0), (7, "", None, 0), (None, common, None, 0), (5, common, "s0", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, place int")
    got = lines.remove_boilerplate(docs, sites=5)
    assert got.columns == [*docs.columns, "removed"]
    texts = {(r.doc_id, r.source): (r.text, r.removed) for r in got.collect()}
    assert got.count() == len(rows)
    holders = [k for k, (text, _) in texts.items() if common in (text or "")]
    assert len(holders) == 1
    assert texts[3, "s3"] == (f"own text 3\n{near}\nshort", 1)
    assert texts[6, "s1"] == (None, 0) and texts[7, None] == ("", 0)
    assert lines.remove_boilerplate(docs.limit(0)).count() == 0


def brute_nearest(rows, queries, k):
    out = {}
    for q in queries:
        own = np.array(rows[q])
        near = sorted((float(np.sqrt(((np.array(v) - own) ** 2).sum())), i) for i, v in rows.items() if i != q)
        out[q] = [i for _, i in near[:k]]
    return out


def test_neighbours_equal_brute_force_over_many_blocks(spark):
    rng = np.random.default_rng(3)
    rows = {i: rng.normal(size=12).round(3).tolist() for i in range(300)}
    rows |= {i: rows[0] for i in range(300, 340)}  # a vector with many copies, for ties
    bad = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [1.0] * 11 + [None]), (904, []), (None, rows[1]), (905, [float("inf")] * 12)]
    table = spark.createDataFrame([*rows.items(), *bad, (7, rows[7])], "vec_id long, embedding array<double>")
    usable = vectors.usable(table)
    assert usable.count() == len(rows)
    found = vectors.nearest(usable.where("id % 20 = 0"), usable, k=10, query_block=5, vector_block=60).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == brute_nearest(rows, range(0, 340, 20), 10)


def test_fewer_candidates_than_asked_for(spark):
    table = vectors.usable(spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [4.0]), (3, [1.0, 1.0])], "vec_id long, embedding array<double>"))
    got = [tuple(r) for r in vectors.nearest(table.where("id in (0, 3)"), table).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 3.0)]
    assert vectors.nearest(table.limit(0), table).count() == 0
