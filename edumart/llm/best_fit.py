"""Packing documents into as few training sequences as possible, across documents.

How pieces of text fill sequences depends on their lengths alone, and there are at
most as many lengths as a sequence has tokens.  So Spark counts the pieces of each
length, the few counts are turned into a plan, and the plan then places all pieces
at once.

The plan first fixes sequences by Martello and Toth's dominance reduction.  A set
that holds a piece dominates when any other way to fill that piece's sequence could
be exchanged for it without needing one sequence more.  Such sets are closed for
good, which shrinks what is left; best fit by falling length fills the rest.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edumart.llm.parts import SPACE
from edumart.llm.texts import keyed_text, read_table, slices, stored, texts_of

PIECES = "doc_id long, piece int, start long, length long, nth long, ids binary"
WORD, SEPARATOR = re.compile(f"[^{SPACE}]+"), re.compile("[\x1c-\x1f]")
#: A fill is how many sequences hold it, and (length, copies) of the pieces in each of them.
Fill = tuple[int, list[tuple[int, int]]]


def dominant_fills(counts: Counter[int], capacity: int) -> list[Fill]:
    """Take the fills out of ``counts`` that some best packing has too: one, two or three pieces each."""
    fills: list[Fill] = []
    changed = True
    while changed:
        changed = False
        for length in sorted(counts, reverse=True):
            while counts[length] and (fill := _dominant(counts, length, capacity)):
                copies = Counter(fill)
                times = min(counts[part] // n for part, n in copies.items())
                for part, n in copies.items():
                    counts[part] -= times * n
                fills.append((times, sorted(copies.items(), reverse=True)))
                changed = True
        for length in [x for x, n in counts.items() if not n]:
            del counts[length]
    return fills


def _dominant(counts: Counter[int], length: int, capacity: int) -> tuple[int, ...] | None:
    """A set with a piece of this length that dominates all others with it, if there is one."""
    room = capacity - length
    sizes = sorted(x for x, n in counts.items() if n - (x == length) > 0 and x <= room)
    if not sizes:
        return (length,)

    def copies(size: int) -> int:
        return counts[size] - (size == length)

    def smallest(above: int, n: int) -> int:
        """What the n smallest other pieces longer than ``above`` take; more than the room if there are fewer."""
        total, at = 0, bisect_right(sizes, above)
        for size in sizes[at : at + n]:
            used = min(n, copies(size))
            total, n = total + used * size, n - used
        return total if not n else room + 1

    best = sizes[-1]
    if best == room or smallest(0, 2) > room:  # it fills the sequence, or there is no place for two
        return length, best
    if smallest(0, 3) <= room:
        return None
    # Two others fit at most.  Does the best one alone take as much as any two?
    pair, low, high = 0, 0, len(sizes) - 1
    while low <= high:
        both = sizes[low] + sizes[high]
        if both > room or (low == high and copies(sizes[low]) < 2):
            high -= 1
        else:
            pair, low = max(pair, both), low + 1
    if pair <= best:
        return length, best
    # The best one and the longest beside it dominate, unless two longer than the latter fit.
    beside = [x for x in sizes[: bisect_right(sizes, room - best)] if copies(x) > (x == best)]
    if beside and smallest(beside[-1], 2) > room:
        return length, best, beside[-1]
    return None


def best_fit(counts: Counter[int], capacity: int) -> list[Fill]:
    """Fill sequences with the longest pieces first, each going where it leaves the least room."""
    rooms: dict[int, list[Fill]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted(r for r in rooms if r >= length):
            each = room // length
            waiting = rooms.pop(room)
            while waiting and left:
                times, parts = waiting.pop()
                filled = min(times, left // each)
                some = left % each if filled < times else 0
                for n, more in ((filled, each), (int(some > 0), some)):
                    if n:
                        rooms.setdefault(room - more * length, []).append((n, [*parts, (length, more)]))
                left -= filled * each + some
                if times > filled + (some > 0):
                    waiting.append((times - filled - (some > 0), parts))
            if waiting:
                rooms.setdefault(room, []).extend(waiting)
        each = capacity // length
        for n, more in ((left // each, each), (int(left % each > 0), left % each)):
            if n:
                rooms.setdefault(capacity - more * length, []).append((n, [(length, more)]))
    return [fill for fills in rooms.values() for fill in fills]


def fills_of(counts: Counter[int], capacity: int) -> list[Fill]:
    """Fills for all pieces, given how many there are of each length (from 1 to ``capacity``)."""
    left = Counter({length: n for length, n in counts.items() if n})
    return dominant_fills(left, capacity) + best_fit(left, capacity)


class Plan:
    """Where the pieces go: for every length, runs of consecutive pieces that fill the same place of some sequences.

    Its size is bounded by the number of lengths, however many pieces there are.
    """

    def __init__(self, fills: list[Fill]):
        runs, taken, first = [], Counter(), 0
        for times, parts in fills:
            offset = 0
            for length, copies in parts:
                runs.append((length, taken[length], first, copies, offset))
                taken[length] += times * copies
                offset += length * copies
            first += times
        self.sequences = first
        self.length, self.start, self.first, self.copies, self.offset = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        self.lengths, self.at = np.unique(self.length, return_index=True)
        self.before = np.cumsum([0, *(taken[x] for x in self.lengths.tolist())])[:-1]
        self.keys = self.start + np.repeat(self.before, np.diff([*self.at, len(self.length)]))

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their length and their number among the pieces of that length."""
        run = np.searchsorted(self.keys, self.before[np.searchsorted(self.lengths, length)] + number, side="right") - 1
        nth = number - self.start[run]
        return self.first[run] + nth // self.copies[run], self.offset[run] + nth % self.copies[run] * length


class WordEncoder:
    """Encodes texts by a tokenizer that drops white space and never joins what it parts.

    Each distinct word is encoded once, and ``together`` of them as one text, which
    costs far less than a call for each.  Known words are forgotten when they take
    about ``limit`` bytes.
    """

    def __init__(self, tokenizer_file: str, limit: int = 128 << 20, together: int = 200):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.limit, self.together, self.held = limit, together, 0
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        groups = [words[at : at + self.together] for at in range(0, len(words), self.together)]
        for at in range(0, len(groups), 20):
            some = groups[at : at + 20]
            for group, found in zip(some, self.tokenizer.encode_batch([" ".join(g) for g in some], add_special_tokens=False), strict=True):
                raw, start = np.array(found.ids, "<u4").tobytes(), 0
                tokens = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
                next_words = np.cumsum([len(w) + 1 for w in group])
                for word, end in zip(group, (4 * np.searchsorted(tokens, next_words)).tolist(), strict=True):
                    self.known[word] = raw[start:end]
                    start = end
        self.held += sum(200 + 4 * len(w) for w in words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if self.held > self.limit:
            self.known, self.held = {}, 0
        split = [words_of(t) for t in texts]
        self._learn(list(set().union(*split).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def words_of(text: str) -> list[str]:
    """The text without its white space.  Python's own split also parts at four separators, which a tokenizer keeps."""
    return WORD.findall(text) if SEPARATOR.search(text) else text.split()


@lru_cache(maxsize=1)
def file_encoder(tokenizer_file: str) -> WordEncoder:
    """A worker keeps the encoder, and with it the known words, from task to task."""
    return WordEncoder(tokenizer_file)


def cut(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The tokens of every document, closed by ``end_id``; one longer than ``capacity`` is cut into pieces of that length.

    ``nth`` numbers the pieces of one length in each task.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = file_encoder(tokenizer_file), Counter()
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts_of(batch)), strict=True):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, piece, start, len(part) // 4, seen[len(part)], part))
                    seen[len(part)] += 1
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                names=["doc_id", "piece", "start", "length", "nth", "ids"])

    return keyed_text(docs).mapInArrow(pieces, PIECES).withColumn("task", F.spark_partition_id())


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place the tokens of all documents in as few sequences of at most ``capacity`` tokens as the plan finds.

    Returns doc_id, piece (from 0), start (tokens of the document before the piece),
    length, ids (little-endian unsigned 32-bit), sequence_id and offset (tokens of the
    sequence before the piece).  A null or empty text is the closing id alone.
    Repeated rows and null ids are packed like any other row, and other columns are
    left out.  The tokens are stored first, so a piece keeps its number when an
    executor is lost.
    """
    pieces = stored(cut(docs, tokenizer_file, capacity, end_id), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    numbers = stored(by_task.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-numbers")
    # One count for each length, so at most ``capacity`` rows whatever the input's size.
    counts = {r.length: r.n for r in numbers.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = Plan(fills_of(Counter(counts), capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    numbered = pieces.join(numbers.select("length", "task", "earlier"), ["length", "task"])
    placed = numbered.withColumn("at", place("length", F.col("earlier") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "at.sequence_id", "at.offset")


def joined(pieces: DataFrame) -> DataFrame:
    """One row per sequence: sequence_id, length and the ids of its pieces in their order."""
    parts = F.transform(F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    whole = F.aggregate(parts, F.lit(b""), lambda a, b: F.concat(a, b))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), whole.alias("ids"))


def fully_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the table ``documents`` into sequences of at most 2048 tokens and report every piece with a checksum."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(read_table(spark, folder, "documents"), tokenizer_file)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
