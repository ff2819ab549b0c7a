"""Best-fit packing: the plan against brute force, the tokens against the tokenizer library.  The tests make up all texts."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from edumart.llm import best_fit

DOCS = "doc_id long, text string, task int, length long, ids string"  # the last three clash with working names
TEXTS = [
    None, "", " ", "\n\t", "one", "One  two", "don't WE'LL 's", "x \x1c y\x1f", "\x1cx", "é é ́a", "ΟΔΟΣ ΟΔΟΣ. İI", "日本語 テキスト 123",
    "a\x85b\xa0c d​e᠎f", "<|endoftext|> <|startoftext|>x", "word " * 5000, "x" * 3000, "a,b;c-d_e 12.5%", "﻿one", "one",
]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    more = ["".join(rng.choices("aB é́ \x1d'st1,日\n", k=rng.randrange(400))) for _ in range(300)]
    return spark.createDataFrame([(i % 200, t, 1, 2, "x") for i, t in enumerate(TEXTS + more)] + [(None, "no id", 1, 2, "x")], DOCS).repartition(5)


@pytest.fixture(scope="module")
def tokenizer_file():
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def fewest(lengths, capacity):
    """The least number of sequences, found by trying all placements."""
    best = [len(lengths)]

    def go(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(rooms)
            return
        for at in {r: k for k, r in enumerate(rooms) if r >= lengths[i]}.values():
            go(i + 1, [*rooms[:at], rooms[at] - lengths[i], *rooms[at + 1 :]])
        go(i + 1, [*rooms, capacity - lengths[i]])

    go(0, [])
    return best[0]


@settings(max_examples=400, deadline=None)
@given(st.integers(5, 40).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), min_size=1, max_size=8))))
def test_fixed_fills_belong_to_a_best_packing(case):
    capacity, lengths = case
    left = Counter(lengths)
    fixed = sum(times for times, _ in best_fit.dominant_fills(left, capacity))
    rest = sorted(left.elements(), reverse=True)
    assert fixed + (fewest(rest, capacity) if rest else 0) == fewest(sorted(lengths, reverse=True), capacity)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=300))
def test_a_plan_gives_every_piece_a_place_of_its_own(lengths):
    counts = Counter(lengths)
    plan = best_fit.Plan(best_fit.fills_of(counts, 64))
    spans = defaultdict(list)
    for length, n in counts.items():
        for sequence, offset in zip(*plan.place(np.full(n, length), np.arange(n)), strict=True):
            spans[int(sequence)].append((int(offset), length))
    assert len(spans) == plan.sequences
    for found in spans.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 64


def test_many_pieces_leave_hardly_any_room():
    lengths = np.clip(np.random.default_rng(0).lognormal(5.5, 1, 20_000).astype(int), 1, 2048)
    plan = best_fit.Plan(best_fit.fills_of(Counter(lengths.tolist()), 2048))
    assert plan.sequences * 2048 <= 1.001 * lengths.sum() + 2048


@pytest.mark.parametrize("capacity", [2048, 64])
def test_sequences_hold_every_token_once(docs, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    want = sorted([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect())
    rows = best_fit.pack(docs, tokenizer_file, capacity).collect()
    sequences, texts, ids = defaultdict(list), [], []
    for r in rows:
        assert r.start == r.piece * capacity and len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for found in sequences.values():
        ends = np.cumsum([n for _, n in sorted(found)]).tolist()
        assert [o for o, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= capacity
    for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id, r.piece)):
        if r.length < capacity and r.piece == 0:
            texts.append(np.frombuffer(r.ids, "<u4").tolist())
        else:
            ids.append(r.length)
    short = [w for w in want if len(w) < capacity]
    assert sorted(texts) == short
    assert sum(ids) == sum(map(len, want)) - sum(map(len, short))


def test_joined_sequences_hold_their_pieces_in_order(docs, tokenizer_file):
    pieces = best_fit.pack(docs, tokenizer_file, 64)
    want = defaultdict(dict)
    for r in pieces.collect():
        want[r.sequence_id][r.offset] = bytes(r.ids)
    got = {r.sequence_id: bytes(r.ids) for r in best_fit.joined(pieces).collect()}
    assert got == {s: b"".join(parts[o] for o in sorted(parts)) for s, parts in want.items()}


def test_known_words_are_forgotten(tokenizer_file):
    small, large = best_fit.WordEncoder(tokenizer_file, limit=1), best_fit.WordEncoder(tokenizer_file)
    texts = ["one two", "two three", "one four"]
    assert [small.encode([t]) for t in texts] == [large.encode([t]) for t in texts]
    assert len(small.known) < len(large.known)


def test_empty_table(docs, tokenizer_file):
    assert best_fit.pack(docs.limit(0), tokenizer_file).count() == 0
