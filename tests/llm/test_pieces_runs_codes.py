"""Sentence pieces against the library, periodic runs and vector codes against brute force."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from sparkwise.llm.periodic_runs import find_runs, run_summary, without_periodic_runs
from sparkwise.llm.piece_codec import MODEL, decoded, encoded, piece_codec
from sparkwise.llm.vector_codes import Codebook, _usable, encoded_vectors, trained_codebooks


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_file=model)


def test_pieces_equal_the_library(model, library):
    draw, codec = random.Random(1), piece_codec(model)
    pieces = list(codec.scores)
    texts = ["", " ", "  a\n b", "a\x00b", "▁ ▁", "é世🙂\t\r\n", "x" * 3000, "ing" * 500, "   "]
    for _ in range(1500):
        texts.append("".join(draw.choice(pieces) for _ in range(draw.randint(1, 12))))
        texts.append("".join(draw.choice("abe inorst▁\n\té世🙂\x00lhu  ") for _ in range(draw.randint(1, 40))))
        texts.append("".join(draw.choice(["th", "e", "in", "g", "er", "an", "a", "s", "ing"]) for _ in range(30)))
    for text in texts:
        ids = np.frombuffer(codec.encode(text), np.int32).tolist()
        assert ids == library.encode(text), text
        assert codec.decode(ids) == library.decode(ids), text


def test_any_ids_decode_like_the_library(model, library):
    draw, codec = random.Random(2), piece_codec(model)
    for k in range(3000):
        ids = [draw.randrange(300 if k % 2 else 32000) for _ in range(draw.randint(0, 9))]
        assert codec.decode(ids) == library.decode(ids), ids


def test_documents_make_the_round_trip(odd_docs, no_docs, model, library):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = decoded(encoded(odd_docs, model), model).collect()
    assert {r.doc_id: r.text for r in rows} == texts
    assert all(r.ids == library.encode(texts[r.doc_id]) for r in rows)
    assert decoded(encoded(no_docs, model), model).count() == 0


def _runs_by_definition(words):
    """Every maximal stretch of each period, if no smaller period fits it."""

    def smallest_period(row):
        return next(q for q in range(1, len(row) + 1) if row[q:] == row[: len(row) - q])

    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words):
            stop = start
            while stop + q < len(words) and words[stop] == words[stop + q]:
                stop += 1
            length = stop + q - start
            if stop > start and length >= max(6, 4 * q) and smallest_period(words[start : stop + q]) == q:
                found.append((start, length, q))
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_their_definition():
    draw = random.Random(3)
    for k in range(2000):
        words = [draw.randrange(draw.randint(1, 3)) for _ in range(draw.randint(0, 60))]
        if k % 2 and len(words) > 8:
            period, start = draw.randint(1, 9), draw.randrange(len(words))
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        assert [tuple(run) for run in find_runs(np.array(words, np.int64)).tolist()] == _runs_by_definition(words)


def test_runs_of_documents(spark, odd_docs, no_docs):
    found = {r.doc_id: r for r in without_periodic_runs(odd_docs).collect()}
    assert len(found) == odd_docs.count()
    assert [tuple(run) for run in found[6].runs] == [(0, 3000, 1)] and found[6].collapsed == "the end"
    assert found[3].runs == found[4].runs == found[7].runs == [] and found[3].n_words == 0
    assert found[7].collapsed == " ".join(f"w{i}" for i in range(5000))
    assert without_periodic_runs(no_docs).count() == run_summary(no_docs).count() == 0
    # Runs don't reach from one text into the next, and white space is ASCII only.
    docs = spark.createDataFrame([(i, "a b\ta b  a  b a b") for i in range(3)], "doc_id long, text string")
    assert all(r.n_runs == 0 and r.start is None for r in run_summary(docs.coalesce(1)).collect())
    docs = spark.createDataFrame([(1, "x a b a b a b a b a c c c c c c")], "doc_id long, text string")
    row = run_summary(docs).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 1, 9, 2, 4500)
    assert without_periodic_runs(docs).first().collapsed == "x a b c"


def test_nearest_entry_with_ties():
    draw = np.random.default_rng(1)
    for width in (1, 2, 5):
        entries, parts = draw.integers(-9, 9, (40, width)), draw.integers(-12, 12, (3000, width))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        nearest, far = Codebook(entries).nearest(parts)
        assert (nearest == distances.argmin(axis=1)).all() and (far == distances.min(axis=1)).all()


def test_codebooks_and_codes_equal_plain_rounds(spark):
    draw = np.random.default_rng(2)
    table = draw.normal(size=(300, 8)).round(2)
    rows = [(i, table[i].tolist(), None if i % 3 else i % 5) for i in range(300)]
    odd = [(300, None, 1), (301, [], 1), (302, [float("nan")] * 8, 1), (303, [None] + [0.0] * 7, 1), (304, [1.0] * 4, 1)]
    odd += [(305, [float("inf")] * 8, None)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(5)
    usable = vectors.where(_usable(vectors.embedding))
    books = trained_codebooks(usable, parts=2, entries=10, rounds=2)

    scaled = np.floor(256 * table).astype(np.int64).reshape(300, 2, 4)
    want = scaled[:10].transpose(1, 0, 2).copy()

    def distances(p):
        return ((scaled[:, p, None] - want[p][None]) ** 2).sum(axis=2)

    for _ in range(2):
        for p in range(2):
            near = distances(p).argmin(axis=1)
            for e in set(near.tolist()):
                want[p, e] = scaled[near == e, p].sum(axis=0) // (near == e).sum()
    assert (books == want).all()
    got = {r.vec_id: (tuple(r.code), r.error) for r in encoded_vectors(vectors, books).collect()}
    codes = np.stack([distances(p).argmin(axis=1) for p in range(2)], axis=1)
    errors = sum(distances(p).min(axis=1) for p in range(2))
    assert got == {i: (tuple(codes[i].tolist()), int(errors[i])) for i in range(300)}
    nothing = vectors.where("vec_id < 0")
    assert encoded_vectors(nothing, trained_codebooks(nothing)).count() == 0
