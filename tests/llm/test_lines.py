"""Boilerplate removal against a plain loop over all lines, on a table whose column names clash."""

import random
from collections import defaultdict

from edumart.llm.lines import remove_boilerplate


def expected(rows, sites=5, least_chars=20):
    places = defaultdict(list)
    for doc_id, site, text in sorted(rows, key=lambda r: r[0]):
        for place, line in enumerate((text or "").split("\n")):
            if len(line.strip(" ")) >= least_chars:
                places[line.strip(" ")].append((doc_id, place, site))
    cut = {(d, p) for found in places.values() if len({s for *_, s in found} - {None}) >= sites for d, p, _ in found[1:]}
    out = {}
    for doc_id, _, text in rows:
        lines = None if text is None else text.split("\n")
        kept = None if lines is None else "\n".join(x for p, x in enumerate(lines) if (doc_id, p) not in cut)
        out[doc_id] = (kept, sum(d == doc_id for d, _ in cut))
    return out


def test_removal_equals_a_plain_loop_whatever_the_columns_are_called(spark):
    rng = random.Random(3)
    lines = [f"This line number {i} is long enough to count" for i in range(12)] + ["short", "", "   "]
    rows = [(i, rng.choice(["a", "b", "c", "d", "e", "f", None]), "\n".join(rng.choices(lines, k=rng.randrange(1, 5)))) for i in range(60)]
    rows += [(60, "a", None), (61, "b", ""), (62, "c", f"  {lines[0]} ")]
    docs = spark.createDataFrame(
        [(*r, 1, 2, 3, 4) for r in rows], "doc_id long, source string, text string, cut int, cut_row int, row int, removed int")
    kept = remove_boilerplate(docs, count_column="n_cut")
    assert kept.columns == [*docs.columns, "n_cut"]
    found = {r.doc_id: (r.text, r.n_cut) for r in kept.collect()}
    assert found == expected(rows)
    assert sum(n for _, n in found.values()) > 20
    assert remove_boilerplate(docs).columns == docs.columns
