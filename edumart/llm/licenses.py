"""Finding licence texts and notices by a suffix automaton over the words of licence templates.

One automaton holds every run of words of all templates.  A document is streamed
through it word by word, which gives at each word the longest run that also
stands in some template.  Long runs of one template that follow each other
closely are chained into a span, so a notice with a name or a year filled in is
still one find.  Where spans of several templates overlap, the one that covers
most words is reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.llm.texts import bytes_of, keyed_text, read_table, slices

# Words whose mention names a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def published_templates() -> list[tuple[str, str]]:
    """(label, text) of notices and full licence texts as licensors publish them."""
    data = files("edumart.llm").joinpath("data")
    notices = [tuple(line.split("\t")) for line in data.joinpath("license_notices.tsv").read_text("utf-8").splitlines()]
    texts = sorted(data.joinpath("licenses").iterdir(), key=lambda file: file.name)
    return notices + [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in texts]


TEMPLATES = published_templates()

# A-Z become a-z; of the other ASCII characters only digits and a-z are parts of words.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)

FOUND = """doc_id long, n_words long, mentions array<struct<label: string, start: long>>,
 spans array<struct<label: string, start: long, end: long, matched: long>>"""
MENTIONS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
SPANS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("matched", pa.int64())]))


def words_of(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8, in lower case as far as A-Z go."""
    return text.translate(FOLD).split()


class Automaton:
    """A suffix automaton of several token lists; ``owners`` has a bit for each list that holds a state's runs."""

    def __init__(self, token_lists: list[list[int]]):
        self.step: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.owners = [0]
        for k, tokens in enumerate(token_lists):
            state = 0
            for token in tokens:
                state = self._extend(state, token)
                self.owners[state] |= 1 << k
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__, reverse=True):
            self.owners[self.link[state]] |= self.owners[state]

    def _add(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        self.owners.append(0)
        return len(self.step) - 1

    def _target(self, state: int, token: int) -> int:
        """The state of exactly one token more than ``state``, split off a longer one if need be."""
        old = self.step[state][token]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._add(self.length[state] + 1, dict(self.step[old]), self.link[old])
        self.link[old] = new
        while state >= 0 and self.step[state].get(token) == old:
            self.step[state][token] = new
            state = self.link[state]
        return new

    def _extend(self, state: int, token: int) -> int:
        if token in self.step[state]:
            return self._target(state, token)
        new = self._add(self.length[state] + 1, {}, 0)
        while state >= 0 and token not in self.step[state]:
            self.step[state][token] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._target(state, token)
        return new

    def runs(self, tokens: list[int], least: int) -> Iterator[tuple[int, int, int]]:
        """(start, end, owners) of the runs of at least ``least`` tokens that can't be longer on either side."""
        state = length = owners = 0
        for i, token in enumerate(tokens):
            if token not in self.step[state]:
                if length >= least:
                    yield i - length, i, owners
                while state and token not in self.step[state]:
                    state = self.link[state]
                length = self.length[state]
            state = self.step[state].get(token, 0)
            length = length + 1 if state else 0
            owners = self.owners[state]
        if length >= least:
            yield len(tokens) - length, len(tokens), owners


class LicenseFinder:
    """Finds phrases and template spans in the words of a text.

    A run counts from ``least`` words on.  Runs of one template with at most
    ``gap`` other words between them form a chain, which is a find when its runs
    hold at least ``share`` of the template's words.  Of finds that lie mostly in
    one another, the one with most matched words stays.
    """

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str], least: int = 4, gap: int = 8, share: float = 0.6):
        self.least, self.gap = least, gap
        texts = [words_of(text.encode()) for _, text in templates]
        named = [(words_of(phrase.encode()), label) for phrase, label in phrases.items()]
        vocabulary = sorted({w for words in [*texts, *(p for p, _ in named)] for w in words})
        self.ids = {w: i for i, w in enumerate(vocabulary)}
        self.labels = [label for label, _ in templates]
        self.sizes = [len(words) for words in texts]
        self.needed = [max(least, share * len(words)) for words in texts]
        self.automaton = Automaton([[self.ids[w] for w in words] for words in texts])
        self.phrases = [([self.ids[w] for w in words], label) for words, label in named]

    def find(self, words: list[bytes]) -> tuple[list[tuple], list[tuple]]:
        """Mentions (label, start) and spans (label, start, end, words matched)."""
        get = self.ids.get
        tokens = np.fromiter([get(w, -1) for w in words], np.int32, len(words))
        mentions = []
        for phrase, label in self.phrases:
            at = np.flatnonzero(tokens[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
            for k, token in enumerate(phrase[1:], 1):
                at = at[tokens[at + k] == token]
            mentions += [(label, start) for start in at.tolist()]
        # Only stretches of known words can hold a run.
        edges = np.flatnonzero(np.diff(np.concatenate(([0], tokens >= 0, [0])).astype(np.int8)))
        matches = defaultdict(list)
        for begin, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= self.least].tolist():
            for start, stop, owners in self.automaton.runs(tokens[begin:end].tolist(), self.least):
                while owners:
                    matches[owners.bit_length() - 1].append((begin + start, begin + stop))
                    owners ^= 1 << owners.bit_length() - 1
        found = [(k, *span) for k, runs in matches.items() for span in self._chains(k, runs)]
        return mentions, self._best(found)

    def _best(self, found: list[tuple[int, int, int, int]]) -> list[tuple]:
        """The finds that cover most; of equal ones, that of the template which is matched most fully."""
        best = []
        for k, start, end, matched in sorted(found, key=lambda f: (-f[3], -f[3] / self.sizes[f[0]], f)):
            if all(2 * (min(end, b) - max(start, a)) <= end - start for _, a, b, _ in best):
                best.append((self.labels[k], start, end, matched))
        return sorted(best, key=lambda span: span[1])

    def _chains(self, k: int, runs: list[tuple[int, int]]) -> Iterator[tuple]:
        start, end = runs[0]
        matched = end - start
        for a, b in [*runs[1:], (end + len(runs) + (1 << 60), 0)]:
            if a <= end + self.gap:
                matched += b - max(a, end)
                end = b
                continue
            if matched >= self.needed[k]:
                yield start, end, matched
            start, end, matched = a, b, b - a


@lru_cache(maxsize=1)
def _finder(templates: tuple[tuple[str, str], ...], phrases: tuple[tuple[str, str], ...]) -> LicenseFinder:
    """The finder of these templates, built once in each worker process."""
    return LicenseFinder(list(templates), dict(phrases))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """doc_id, n_words, mentions of licence names and spans of licence templates in every whole text.

    Positions count words from 0 and ends are exclusive.  A null or empty text
    has no words and no finds; repeated rows and null ids are scanned like any
    other row; other columns are left out.  One pass, no shuffle.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(tuple(templates), tuple(phrases.items()))
        for batch in slices(batches):
            split = [words_of(t) for t in bytes_of(batch)]
            found = [finder.find(words) for words in split]
            mentions = [[{"label": a, "start": b} for a, b in m] for m, _ in found]
            spans = [[{"label": a, "start": b, "end": c, "matched": d} for a, b, c, d in s] for _, s in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(map(len, split), pa.int64()),
                 pa.array(mentions, MENTIONS), pa.array(spans, SPANS)],
                names=["doc_id", "n_words", "mentions", "spans"])

    return keyed_text(docs).mapInArrow(scan, FOUND)


def license_report(found: DataFrame) -> DataFrame:
    """Per document: counts and places of mentions, labels of mentions and of both, and a score.

    The score is the share of the document's words that lie in the longest find
    of each stretch: 0 without finds, 1 for a text that is a licence throughout.
    """
    starts = F.col("mentions.start")
    labels = F.col("mentions.label")
    inside = F.aggregate(
        F.array_sort(F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.end.alias("end")))),
        F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a.covered + F.greatest(F.lit(0).cast("long"), s.end - F.greatest(s.start, a.end))).alias("covered"),
            F.greatest(a.end, s.end).alias("end")),
        lambda a: a.covered)
    return found.select(
        "doc_id", "n_words", F.size("mentions").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(labels, F.col("spans.label"))), ",").alias("labels"),
        F.coalesce(inside / F.nullif("n_words", F.lit(0)), F.lit(0.0)).alias("score"))


def scanned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence mentions, labels and score of every text in ``documents``."""
    return license_report(find_licenses(read_table(spark, folder, "documents")))
