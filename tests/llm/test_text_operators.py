"""Operators on the texts of documents against plain Python versions."""

import re
from collections import Counter

import pytest

from sparkwise.llm import line_dedup
from sparkwise.llm.line_dedup import lines_by_document, repeated_lines, without_repeated_lines
from sparkwise.llm.quality_rules import judged, keep_good
from sparkwise.llm.secret_scan import confirmed_spans, pattern_spans, scanned
from sparkwise.llm.weighted_fingerprints import SAMPLES, edit_likeness

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_match_plain_python(spark, odd_docs, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    for table in (docs, odd_docs):
        for r in judged(table).collect():
            found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            assert found == counts(r.doc.text)
            assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_good_documents_keep_their_columns(odd_docs, no_docs):
    assert keep_good(odd_docs).columns == odd_docs.columns
    assert keep_good(no_docs).count() == 0


def similar_lines(rows, similarity=0.8):
    seen, gone = [], set()
    for doc_id, text in sorted((d, t) for d, t in rows if d is not None and t):
        for number, line in enumerate(text.encode().lower().split(b"\n")):
            words = frozenset(line.split())
            if not words:
                continue
            if any(len(words & s) >= similarity * len(words | s) - 1e-9 for s in seen):
                gone.add((doc_id, number))
            seen.append(words)
    return gone


def test_repeated_lines_match_brute_force(spark, odd_docs, no_docs, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    for table in (docs.where("doc_id < 150"), odd_docs):
        want = similar_lines([(r.doc_id, r.text) for r in table.select("doc_id", "text").collect()])
        found = repeated_lines(table).collect()
        assert {(r.doc_id, r.line_no) for r in found} == want and len(found) == len(want)
        assert all((r.match_doc_id, r.match_line_no) < (r.doc_id, r.line_no) for r in found)
    assert repeated_lines(no_docs).count() == 0


def test_many_near_copies_of_one_line(spark):
    # Made up: one long line with one to nine of its forty words changed.
    lines = [" ".join(f"x{k}" if k < i % 10 else f"w{k}" for k in range(40)) + f" y{i}" for i in range(300)]
    rows = list(enumerate(lines))
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line_no) for r in found} == similar_lines(rows)


@pytest.mark.parametrize("group_rows", [line_dedup.GROUP_ROWS, 7])
def test_all_links_of_near_copies_count(spark, monkeypatch, group_rows):
    monkeypatch.setattr(line_dedup, "GROUP_ROWS", group_rows)
    # Made up: chains of near copies, most of which do not resemble the first line.
    lines = [" ".join(f"x{i // 40}.{k}" for k in range(i % 40, i % 40 + 30)) for i in range(200)]
    sets = [set(line.split()) for line in lines]
    near = [[len(a & b) >= 0.8 * len(a | b) - 1e-9 for b in sets] for a in sets]
    found = lines_by_document(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_links, r.class_id) for r in found} == {
        i: (sum(row) - 1, i // 40 * 40) for i, row in enumerate(near)
    }


def test_near_copies_give_few_candidates(spark):
    # Made up: two hundred near copies of one line, which share most of their words.
    lines = [" ".join(f"w{k}" for k in range(40) if k != i % 40) + f" y{i // 40}" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    sets = line_dedup.word_sets(docs, line_dedup.word_slot_counts(docs))
    rows = line_dedup.prefix_rows(line_dedup.prefixes(sets, 0.8))
    # Links between them go into the thousands; to connect them takes about one pair for each word and line.
    assert line_dedup.candidate_pairs(rows, 0.8).count() < 10 * len(lines)
    links = line_dedup.set_links(sets, line_dedup.first_lines(sets), 0.8)
    assert links.count() == len(lines) and links.where("links < 100").count() == 0


def test_different_words_are_never_copies(spark):
    # Made up: so many one-word lines that about ten pairs agree in 32 bits of their hashes.
    lines = spark.range(300).selectExpr("id doc_id", "array_join(transform(sequence(0, 999), k -> concat('w', id * 1000 + k)), '\n') text")
    assert repeated_lines(lines).count() == 0


def test_documents_lose_only_repeated_lines(odd_docs):
    left = {r.doc_id: r.text for r in without_repeated_lines(odd_docs).collect()}
    assert left[1].endswith("\nshort line") and left[2] == "other words here"
    assert left[3] is None and left[4] == "" and 8 not in left and None in left


def test_lines_go_from_their_own_row_only(spark):
    rows = [(1, "a b\nc d"), (1, "e f\na b"), (None, "g h\nc d"), (None, "c d\ni j")]
    left = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = sorted(r.text for r in left)
    # Which of the first two rows comes first is open.
    assert texts in (["a b\nc d", "e f", "g h", "i j"], ["c d", "e f\na b", "g h", "i j"])


# Keys and tokens below are made up: they have the structure of real ones and nothing behind them.
def der(tag, content):
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + content


def test_encoded_keys_need_their_structure():
    from base64 import b64encode, urlsafe_b64encode

    number = der(2, b"\x05" * 40)
    key = b64encode(der(0x30, der(2, b"\x00") + number * 8)).decode()
    assert confirmed_spans(f"a {key} b") == [(2, 2 + len(key), "key")]
    assert confirmed_spans("M" + "A" * 200) == []
    token = ".".join(urlsafe_b64encode(x).decode().rstrip("=") for x in (b'{"alg":"HS256"}', b'{"sub":"1"}', b"sum" * 5))
    assert confirmed_spans(f"é {token}") == [(2, 2 + len(token), "token")]


def test_wrapped_and_escaped_keys_are_found():
    from base64 import b64encode
    from textwrap import wrap

    number = der(2, b"\x05" * 40)
    field = [len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"", b"\x07" * 51, b"\x09" * 136)]
    field.insert(3, b"\x00\x00\x00\x01")
    for data in (der(0x30, der(2, b"\x00") + number * 8), b"openssh-key-v1\x00" + b"".join(field)):
        lines = wrap(b64encode(data).decode(), 64)
        for line_break in ("\n", "\r\n", "\\n", "\\r\\n", "\n    "):
            key = line_break.join(lines)
            for before, after in (("", ""), ("é key" + line_break, line_break + "and more" + line_break)):
                assert confirmed_spans(before + key + after) == [(len(before), len(before + key), "key")]
            block = line_break.join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"])
            assert confirmed_spans(f'{{"private_key": "{block}"}}') == [(17, 17 + len(block), "key")]
        assert confirmed_spans("\n".join(lines[1:])) == []


def test_encrypted_keys_are_found():
    from base64 import b64encode
    from textwrap import wrap

    # Made-up keys: the octets are no real secret.  The object ids are encryption by password, and a hash.
    by_password, other = bytes.fromhex("2a864886f70d01050d"), bytes.fromhex("608648016503040201")
    for object_id, found in ((by_password, True), (other, False)):
        data = der(0x30, der(0x30, der(6, object_id) + der(0x30, b"\x05\x00")) + der(4, b"\x07" * 200))
        for key in ("\n".join(wrap(b64encode(data).decode(), 64)), data.hex()):
            assert confirmed_spans(f"a {key} b") == ([(2, 2 + len(key), "key")] if found else [])


def test_hostile_texts_take_time_in_proportion():
    from base64 import b64encode
    from time import process_time

    # Made-up lines that all look like the start of a long key, and a run of token starts.
    head = b64encode(b"\x30\x82\xff\x00\x02\x01\x00\x30\x82\xf0\x00\x06").decode()
    for part in (head + "\n", "eyJ", "eyJa.", "-----BEGIN PRIVATE KEY-----\n", "token ", "-----BEGIN A PRIVATE KEY-----\nMIIB\n"):
        began = process_time()
        assert confirmed_spans(part * (600_000 // len(part))) == []
        assert process_time() - began < 5


def test_patterns_count_code_points(odd_docs):
    text = 'é password = "abcdefghijkl" AKIAABCDEFGHIJKLMN token: short 0123456789abcdef'
    assert [(text[a:b].split()[0], k) for a, b, k in pattern_spans(text)] == [
        ("password", "assign"), ("AKIAABCDEFGHIJKLMN", "access"), ("0123456789abcdef", "hex")
    ]
    assert scanned(odd_docs).where("spans != ''").count() == 0


def test_fingerprints_estimate_weighted_jaccard(spark, odd_docs, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    texts = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    found = {r.doc_id: r for r in edit_likeness(docs).collect()}
    errors, by_text = [], {}
    for k, (doc_id, text) in enumerate(texts):
        other, cut = texts[(k + 1) % len(texts)][1], len(text) // 3
        a, b = Counter(WORD.findall(text)), Counter(WORD.findall(text[: len(text) - cut] + other[:cut]))
        errors.append(found[doc_id].near_edited - (a & b).total() / max(1, (a | b).total()))
        assert by_text.setdefault(text, found[doc_id].fingerprint) == found[doc_id].fingerprint
    assert abs(sum(errors) / len(errors)) < 0.03
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.6 / SAMPLES**0.5
    assert edit_likeness(odd_docs.select("doc_id", "text")).count() == odd_docs.count()


def test_rows_that_share_an_id_have_their_own_fingerprints(spark, no_docs):
    rows = [(1, "a b c d"), (2, "e f g h"), (2, "i j k l"), (None, "m n o p"), (None, "m n o p"), (None, None)]
    found = edit_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "2", "2", "None", "None", "None"]
    assert len({r.fingerprint for r in found}) == 5
    assert edit_likeness(no_docs).count() == scanned(no_docs).count() == 0
