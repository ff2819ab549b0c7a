"""Quality rules, secret and licence scans and archives, on texts that these tests make up."""

import gzip
import hashlib
import io
import random
import zipfile

import pytest

from edumart.llm import archives, licenses, secrets

KIND = "doc_id long, text string, lang string, label string, n_words long"


def prose(rng, n):
    return " ".join("".join(rng.choices(["tion", "re", "the", "an", "er", "in", "st"], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    texts = [prose(rng, 80) for _ in range(60)]
    odd = ["XQ ZJ!! KVX QQZ!! " * 3 + " ".join("".join(rng.choices("QXZJKVW", k=5)) for _ in range(60)),
           "one two three " * 40, "short text", "", None]
    rows = [(i, t, "en", "x", 0) for i, t in enumerate([*texts, *odd])] + [(None, texts[0], None, "x", 0)]
    return spark.createDataFrame(rows, KIND)


# The credentials below are made up for these tests.
KEY = "AKIA" + "ABCD1234EFGH5678"


def test_patterns_and_places(spark):
    rows = [(1, f'é Password = "abc123" and {KEY}; token=abc', "", "", 0), (2, "0123456789abcdef01234567", "", "", 0),
            (3, None, "", "", 0), (None, "ſecret=abcdefg", "", "", 0)]
    docs = spark.createDataFrame(rows, KIND)
    ratio = secrets.train(secrets.labelled_samples(docs, 200))
    got = {r.doc_id: r for r in secrets.secret_report(secrets.find_secrets(docs, ratio)).collect()}
    assert got[1].spans == "assign:2:20,access:26:46"
    assert got[2].spans == "hex:0:24" and got[2].base_sha256 == hashlib.sha256(b"hex:0:24").hexdigest()
    assert got[3].spans == "" and got[None].n_assign == 0
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs, ratio).collect()}
    assert masked[1] == 'é [secret]" and [secret]; token=abc' and masked[3] is None


def test_character_models_on_held_out_strings(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    ratio = secrets.train(secrets.labelled_samples(docs.where("doc_id % 2 = 0")))
    rng = random.Random(9)
    made = ["".join(rng.choices(secrets.ALPHABET[:62], k=24)) for _ in range(300)]
    words = {w for r in docs.where("doc_id % 2 = 1").select("text").collect() for w in secrets.LONG.findall(r.text or "") if w.isalpha()}
    assert sum(secrets.randomness(s, ratio) > 14 for s in made) >= 295
    assert words and not any(secrets.randomness(w, ratio) > 14 for w in words)


def test_scores_do_not_depend_on_corpus_size(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("text")
    once = secrets.train(secrets.labelled_samples(docs))
    often = secrets.train(secrets.labelled_samples(docs.crossJoin(spark.range(100)).select("text")))
    names = ["chapter12-introduction-to-the-theory", "covid19-vaccination-statistics", "en/2021/05/17/how-to-bake-bread",
             "AbstractSingletonProxyFactoryBean"]
    made = "q7Zt9XbK2mWv4LrP8sNd"  # made up for this test
    for text in [*names, made]:
        assert secrets.randomness(text, once) == pytest.approx(secrets.randomness(text, often))
        assert (secrets.randomness(text, often) > 14) == (text == made)


def test_licence_phrases_and_filled_in_notices(spark):
    mit = licenses.TEMPLATES[5][1].replace("any person", "any lucky or unlucky person")
    texts = [mit, "Words before. The MIT-License; mit license, CC BY", None, "", "of the and in to"]
    docs = spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(texts)], KIND)
    got = {r.doc_id: r for r in licenses.license_report(licenses.find_licenses(docs)).collect()}
    assert got[0].labels == "mit" and got[0].n_base == 0 and got[0].score > 0.9
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 3, 7, "cc-by,mit")
    assert [(got[i].n_base, got[i].labels, got[i].score) for i in (2, 3, 4)] == [(0, "", 0.0)] * 3


def test_full_texts_and_related_notices_get_their_own_label():
    finder = licenses.LicenseFinder(licenses.TEMPLATES, licenses.PHRASES)
    labels = lambda text: [span[0] for span in finder.find(licenses.words_of(text.encode()))[1]]
    texts = {label: text for label, text in licenses.TEMPLATES if len(text) > 5000}
    assert {"gpl-2", "gpl-3", "lgpl-3", "mpl-2", "cc0", "gfdl-1.3", "artistic", "apache"} <= set(texts)
    for label, text in texts.items():
        assert labels(f"Some words before. {text} Some words after.") == [label]
    assert labels("licensed under a Creative Commons Attribution-NonCommercial 4.0 International License") == ["cc-by-nc"]
    lesser = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
     General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
     option) any later version."""
    assert labels(lesser + " This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY") == ["lgpl-2.1"]
    assert labels("""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
     was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""") == ["mpl-2"]


def test_automaton_finds_all_longest_runs():
    rng = random.Random(4)
    lists = [[rng.randrange(3) for _ in range(12)] for _ in range(4)]
    text = [rng.randrange(4) for _ in range(200)]
    has = lambda run: sum(1 << k for k, x in enumerate(lists) if any(x[i : i + len(run)] == run for i in range(len(x))))
    want, last = [], 0
    for start in range(len(text)):
        end = start
        while end < len(text) and has(text[start : end + 1]):
            end += 1
        if end > last and end - start >= 3:
            want.append((start, end, has(text[start:end])))
        last = max(last, end)
    assert list(licenses.Automaton(lists).runs(text, 3)) == want


def test_pages_come_back_from_packages(spark, tmp_path):
    long = "ä" * 60
    rows = [(5, "http://a/\n x", long), (3, None, long), (4, "http://b", "tiny"), (2, "http://c", "tiny"), (9, "u", None), (8, "v", long), (None, "w", "z" * 200)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    written = archives.write_packages(archives.mark_revisits(pages), f"file://{tmp_path}", package_bytes=300).collect()
    packages = spark.createDataFrame(written, archives.WRITTEN)
    got = {r.page_id: r for r in archives.read_records(archives.record_places(packages)).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        text = (html or "").encode()
        first = 3 if page_id in (5, 8) else None
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(text), hashlib.sha256(text).hexdigest(), first)
        assert r.record_type == ("revisit" if first else "response") and (first or bytes(r.payload) == text)


def test_zip_directories_with_wide_fields():
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as package:
        with package.open("archive/a.warc.gz", "w", force_zip64=True) as member:
            member.write(gzip.compress(b"record"))
        package.writestr("b.txt", "text", zipfile.ZIP_DEFLATED)

    class File:
        def read_at(self, length, place):
            return raw.getvalue()[place : place + length]

    members = archives.zip_members(File(), len(raw.getvalue()))
    start, length, method = members["archive/a.warc.gz"]
    assert method == 0 and gzip.decompress(raw.getvalue()[start : start + length]) == b"record"
    assert members["b.txt"][2] == zipfile.ZIP_DEFLATED


def test_scans_of_an_empty_table(docs):
    none = docs.limit(0)
    assert licenses.find_licenses(none).count() == 0
    assert secrets.find_secrets(none, secrets.train(secrets.labelled_samples(none, 10))).count() == 0
