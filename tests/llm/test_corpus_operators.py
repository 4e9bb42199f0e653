"""Operators on whole corpora, token files, pages and urls."""

import io
import os
import struct
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from sparkwise.llm import simhash_dedup, source_mixing
from sparkwise.llm.html_text import Field, feature_slots, fit, leaf_blocks, main_text
from sparkwise.llm.length_packing import best_boundaries, packed, sequence_lengths, sequence_texts
from sparkwise.llm.simhash_dedup import linked_groups, one_of_each, similar_documents
from sparkwise.llm.source_mixing import mix_plan, mixed_documents
from sparkwise.llm.token_files import TokenFile, TokenFileWriter, encoder, read_token_files, write_token_files
from sparkwise.llm.url_filter import judged


def test_linked_groups_match_brute_force():
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 1 << 63, 400, np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (2000, 2), np.uint64)
    points = np.unique(draw.choice(centres, 2000) ^ flips[:, 0] ^ flips[:, 1])
    groups = linked_groups(points)
    near = np.bitwise_count(points[:, None] ^ points[None]) <= 2
    label = np.arange(len(points))
    while (new := np.where(near, label[None], len(points)).min(axis=1)).tolist() != label.tolist():
        label = new
    pairs = set(zip(groups.tolist(), label.tolist()))
    assert len(pairs) == len(set(groups.tolist())) == len(set(label.tolist()))


def test_links_do_not_depend_on_the_sample(spark, monkeypatch):
    draw = np.random.default_rng(3)
    points = np.unique(draw.integers(0, 1 << 63, 3000))
    points = np.unique(np.concatenate([points, points[:1500] ^ (1 << draw.integers(0, 62, 1500))]))
    prints = spark.createDataFrame([(int(x), k) for k, x in enumerate(points)], "fingerprint long, first_id long")
    monkeypatch.setattr(simhash_dedup, "SHARD_ROWS", 100)
    group = linked_groups(points.view(np.uint64))
    linked = {k for k, one in enumerate(group) if k != one} | {one for k, one in enumerate(group) if k != one}
    for most in (200_000, 300):
        monkeypatch.setattr(simhash_dedup, "MAX_SAMPLE", most)
        links = simhash_dedup.fingerprint_links(prints).collect()
        assert {x for link in links for x in link} == linked
        assert all(group[link.node] == group[link.other] for link in links)


def test_similar_documents_with_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r for r in similar_documents(odd_docs).collect()}
    assert found[8].component_id == found[7].component_id == 7
    assert found[3].fingerprint == 0 and found[5].component_id == 3
    assert len(found) == odd_docs.count()
    left = one_of_each(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == odd_docs.count() - 3
    assert similar_documents(no_docs).count() == 0


def test_mix_follows_targets(spark, odd_docs, no_docs, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    known, spans = mix_plan(docs, block_words=16)
    taken = spans.groupBy("doc_id").sum("n_words").toPandas().set_index("doc_id")["sum(n_words)"]
    table = known.toPandas().set_index("doc_id")
    table["taken"] = taken.reindex(table.index).fillna(0)
    assert (table.taken <= 3 * table["size"]).all()
    sources = table.groupby("source_no").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert ((sources.taken - sources.target).abs() <= 48).all()
    assert sources.target.sum() == pytest.approx(sources.source_size.sum())
    again = mix_plan(docs, block_words=16)[1].groupBy("doc_id").sum("n_words").toPandas()
    assert again.set_index("doc_id")["sum(n_words)"].sort_index().equals(taken.sort_index())
    assert mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixed_documents(no_docs).count() == 0


def test_mix_keeps_documents_apart_that_share_an_id(spark):
    # Made up: texts of different lengths without an id or with the same one.
    texts = [" ".join(f"{name}{k}" for k in range(n)) for name, n in (("a", 10), ("b", 300), ("c", 10), ("d", 200))]
    rows = [(None, texts[0], "s"), (None, texts[1], "s"), (5, texts[2], "s"), (5, texts[3], "s")]
    mixed = mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(r.text for r in mixed.collect()) == texts


def test_one_copy_stays_whatever_the_ids(spark):
    # Made up: copies without an id, with a repeated one, and with both.
    texts = [" ".join(f"{name}{k}" for k in range(50)) for name in "abcd"]
    rows = [(None, 0), (None, 0), (5, 1), (5, 1), (5, 2), (None, 2), (6, 2), (None, 3)]
    docs = spark.createDataFrame([(i, texts[k]) for i, k in rows], "doc_id long, text string")
    left = sorted((r.text, r.doc_id) for r in one_of_each(docs).collect())
    assert left == list(zip(texts, [None, 5, 5, None]))


def test_boundaries_pad_least():
    from itertools import combinations

    lengths, counts = np.array([1, 3, 4, 9, 10, 20]), np.array([5, 1, 7, 2, 3, 1])

    def padding(bounds):
        return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))

    best = min(padding([*some, 20]) for some in combinations(lengths[:-1].tolist(), 2))
    assert padding(best_boundaries(lengths, counts, 3)) == best
    assert best_boundaries(np.array([]), np.array([]), 3) == []


def test_batches_hold_their_budget(odd_docs, no_docs):
    rows = packed(sequence_lengths(odd_docs, 1000), 1000, 3, 4000).toPandas()
    batches = rows.dropna(subset=["batch"]).groupby(["bucket_length", "shard", "batch"]).size().reset_index(name="n")
    assert (batches.n * batches.bucket_length <= 4000).all()
    assert rows[rows.doc_id == 7].n_words.tolist() == [1000] * 5
    assert rows[rows.doc_id.isin([3, 4, 5])].batch.isna().all()
    parts = sequence_texts(odd_docs, 1000).where("doc_id = 7").orderBy("part").collect()
    whole = odd_docs.where("doc_id = 7").first().text
    assert "".join(p.text for p in parts) == whole
    assert packed(sequence_lengths(no_docs)).count() == 0


def test_token_files_give_back_single_documents():
    docs = [(k, struct.pack(f"<{n}I", *range(n))) for k, n in enumerate([3, 0, 50, 1, 700, 2])]
    file = io.BytesIO()
    writer = TokenFileWriter(file, frame_ids=64)
    for doc_id, ids in docs:
        writer.add(doc_id, ids)
    writer.finish()
    reader = TokenFile(file)
    for place in (4, 0, 5, 1, 2, 3):
        assert reader.ids(place) == docs[place][1]
    damaged = bytearray(file.getvalue())
    damaged[12] ^= 1
    with pytest.raises(Exception):
        TokenFile(io.BytesIO(bytes(damaged))).ids(0)


def test_encoding_by_pieces_equals_encoding_whole():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, encode = Tokenizer.from_file(path), encoder(path)
    whole.encode_special_tokens = True
    for text in ["a   b\n\n c", "\n \nx ", "!\x1c! \x1c a", "don't\r\n  'll", "", "é　　 è \x85", "<|endoftext|> a"]:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert encode(text) == struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("max_listed", [1000, 30])
def test_urls_follow_the_longest_rule_or_the_list(spark, max_listed):
    urls = {
        "http://A.Example.org/es/1?q": ("example.org/es/", "block"),
        "http://a.example.org/en/2": ("org/", "allow"),
        "http://a.example.org": (None, "allow"),
        "http://bad.net/x": (None, "block"),
        "x.com/de/": (None, "allow"),
        None: (None, "allow"),
        "https://notexample.com/de/#a": ("com/de/", "block"),
    }
    urls |= {f"http://h{i}.net/": (None, "block" if i % 7 == 0 else "allow") for i in range(500)}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = "host = 'bad.net' or host rlike '^h[0-9]+.net$' and int(regexp_extract(host, '[0-9]+', 0)) % 7 = 0"
    found = judged(pages, F.expr(f"case when {listed} then true end"), max_listed=max_listed).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == dict(enumerate(urls.values()))
    assert len(found) == len(urls)
    assert judged(pages.where("page_id < 0"), F.lit(True)).count() == 0


def test_field_learns_main_blocks():
    def page(n):
        main = "".join(f"<p>Body {k} of <b>page</b> {n}&amp;.<br></p>" for k in range(1 + n % 4))
        return f"<nav><a href='/'>Home</a></nav><div class=post>{main}</div><div class=comment><p>Nice {n}.</p></div>"

    examples = []
    for n in range(40):
        blocks = leaf_blocks(page(n))
        examples.append((feature_slots(blocks), np.array([b.text.startswith("Body") for b in blocks], int)))
    field = fit(examples[:30], rounds=5)
    assert all(field.labels(f) == y.astype(bool).tolist() for f, y in examples[30:])
    assert main_text(page(1), field) == "Body 0 of page 1&. Body 1 of page 1&."
    assert main_text(None, field) == main_text("", Field(field.slots, field.steps)) == ""


def test_open_head_ends_where_the_body_begins():
    for page in (
        "<html><head><title>T</title><body><p>Text</p></body></html>",
        "<html><head><meta charset=utf-8><title>T</title><p>Text</p></html>",
        "<head><script>x()</script><style>p {}</style>\n<b>Text</b>",
        "<head><title>T</title> Text",
        "<head><noscript><img src=x></noscript><title>T</title></head><body>Text",
    ):
        assert [b.text for b in leaf_blocks(page)] == ["Text"]


def test_formulas_stay_in_their_sentence():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow>"
    page = f"<p>If {formula}<annotation>x=\\frac12</annotation></semantics></math>, stop.</p>"
    assert [b.text for b in leaf_blocks(page)] == ["If x = 1 2, stop."]


def test_each_shard_draws_from_all_sources_by_weight(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "SHARD_BLOCKS", 200)
    docs = spark.range(900).selectExpr("id as doc_id", "repeat('word ', 100) as text", "concat('s', id % 3) as source")
    _, spans = mix_plan(docs, block_words=50)
    drawn = {(r.shard, r.source_no): r.words for r in spans.groupBy("shard", "source_no").agg(F.sum("n_words").alias("words")).collect()}
    shards = {shard for shard, _ in drawn}
    assert len(shards) == 9 and len(drawn) == 27
    for shard in shards:
        total = sum(drawn[shard, source] for source in range(3))
        # A multinomial draw of about 200 slots: shares of 1/6, 2/6 and 3/6, give or take five deviations.
        for source in range(3):
            share = (source + 1) / 6
            assert abs(drawn[shard, source] / total - share) < 5 * (share * (1 - share) / 150) ** 0.5


def test_token_files_hold_what_the_tokenizer_gives(spark, odd_docs, no_docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # A string that is one special token, contractions, marks beside letters and digits.
    more = [(20, "<|endoftext|> a"), (21, "don't,'s (it's) a_b $5.00x,y  é!Ü"), (22, None)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    found = read_token_files(write_token_files(docs, str(tmp_path / "tokens"), path)).collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    want = []
    for row in rows:
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        want.append((row.doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == want
    assert read_token_files(write_token_files(no_docs, str(tmp_path / "none"), path)).count() == 0
