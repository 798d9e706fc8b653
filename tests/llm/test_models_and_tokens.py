"""Tokens against the tokenizers library, learned rules and scores on held-out rows, archives and threads by round trip."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from tests.llm.texts import ODD_TEXTS, documents, sentence
from tradewind.llm import token_counts, warc
from tradewind.llm.bpe import codec, decoded, default_vocabulary, encode_documents, read_definition, token_digests
from tradewind.llm.quality_classifier import held_out, quality_scores
from tradewind.llm.quality_rules import fit_rules, keep_good_documents, quality_verdicts, text_counts
from tradewind.llm.quotations import parse_quotes, reply_ordered


@pytest.fixture(scope="module")
def library():
    return pytest.importorskip("tokenizers").Tokenizer.from_file(default_vocabulary())


def strange_texts():
    pick = random.Random(1)
    letters = [*"ab 's 'll  \n\t\x1c\x85\xa0 é漢²Ⅷ１🙂_-!?\r", "<|endoftext|>", "'re"]
    return ODD_TEXTS + ["".join(pick.choice(letters) for _ in range(pick.randrange(40))) for _ in range(800)] + ["ab" * 700 + " x"]


def test_tokens_equal_the_library(spark, tmp_path, library):
    texts = strange_texts()
    root = documents(spark, tmp_path, texts)
    for row in token_digests(spark, root).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_digests_encode_each_text_once(spark, tmp_path, capsys):
    token_digests(spark, documents(spark, tmp_path, ["some words"])).explain()
    assert len(re.findall(r"encode\w*\(text", capsys.readouterr().out)) == 1


def test_stored_ids_decode_like_fresh_ones(spark, tmp_path):
    docs = spark.read.parquet(documents(spark, tmp_path, strange_texts()) + "/documents.parquet")
    definition = read_definition(default_vocabulary())
    encode_documents(docs, definition).write.parquet(str(tmp_path / "ids"))
    stored = spark.read.parquet(str(tmp_path / "ids"))
    stored = stored.withColumn("decoded", decoded(stored.token_ids, definition))
    assert sorted(stored.collect()) == sorted(encode_documents(docs, definition, decode=True).collect())


def test_counts_come_from_the_cache_when_there(spark, tmp_path, library):
    texts = strange_texts() + ["again and again"] * 5
    root, cache = documents(spark, tmp_path, texts), str(tmp_path / "cache")
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    for _ in range(2):
        rows = token_counts.document_token_counts(spark, root, cache=cache).collect()
        assert {r.doc_id: r.n_tokens for r in rows} == want and len(rows) == len(texts)
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})


def test_decoding_odd_ids():
    bpe = codec(read_definition(default_vocabulary()))
    assert bpe.decode(None) == "" and "�" in bpe.decode(bpe.encode(["\U0001f9ff"])[0][:4])


def labelled(count):
    """Good texts are sentences; bad ones are shouted or full of signs.  All are made up."""
    pick = random.Random(3)
    rows = []
    for i in range(count):
        text = ". ".join(sentence(pick, 12) for _ in range(8))
        bad = i % 3 == 0
        rows.append((i, text.upper() + "!!" if bad and i % 2 else text.replace(" ", " ### ") if bad else text, int(not bad)))
    return rows


def test_learned_quality(spark):
    rows = labelled(400)
    docs = spark.createDataFrame(rows + [(None, None, None), (900, "", None), (900, "", None)], "doc_id bigint, text string, quality int")
    labels = docs.select("doc_id", "quality")
    truth = {i: q for i, _, q in rows}
    scores = quality_scores(docs, labels).collect()
    assert len(scores) == 403 and all(0 <= r.score <= 1 for r in scores)
    tested = [r for r in scores if r.held_out and r.doc_id in truth]
    assert len(tested) > 40 and sum((r.score >= 0.5) == truth[r.doc_id] for r in tested) > 0.95 * len(tested)
    assert {r.doc_id for r in tested} == {r.doc_id for r in docs.filter(held_out(docs.doc_id) & (docs.doc_id < 400)).collect()}
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}

    seen = labels.filter("doc_id % 4 <> 0")
    assert fit_rules(docs, seen)
    kept = keep_good_documents(docs, seen)
    assert kept.columns == docs.columns
    wrong = {r.doc_id for r in kept.filter("doc_id % 4 = 0").collect()} ^ {i for i, q in truth.items() if q and i % 4 == 0}
    assert len(wrong) <= 3


def plain_counts(text):
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))


def test_text_counts(spark, tmp_path):
    pick = random.Random(2)
    texts = ODD_TEXTS + ["".join(pick.choice("ab #é\n\n ") for _ in range(pick.randrange(200))) for _ in range(200)]
    for text in texts:
        assert text_counts(None if text is None else text.encode())[:5] == plain_counts(text), text
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = quality_verdicts(spark, documents(spark, tmp_path, texts)).collect()
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and r.kept != r.base_failed for r in rows)


def test_archives_hold_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    long = "é" * 600
    rows = [(i, f"http://www.site{i % 4}.example:80/{i % 7}?q=\n", long if i % 3 else str(i)) for i in range(40)]
    rows += [(100, None, None), (None, "no url", "x"), (101, "http://[broken", ""), (102, rows[0][1], long + "!")]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    stored = max(i for i, _, html in rows if i is not None and html == long)
    want = []
    for i, _, html in rows:
        payload = (html or "").encode()
        again = html == long and i != stored
        want.append((i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", stored if again else None))
    got = [tuple(r)[:5] for r in warc.archived_pages(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_url_keys():
    assert warc.url_key("https://user@www.Example.com/a?b=1#c") == "com,example,www)/a?b=1"
    assert warc.url_key("http://example.com") == "com,example)/" and warc.url_key("plain") == "plain" and warc.url_key(None) == ""


def test_conversations_in_reply_order(spark):
    # Made-up mails: 2 answers 0 around 1, 3 answers 2 and repeats its quote, 4 quotes nothing known.
    rows = [("c", 0, "a", "Shall we meet?\nAt noon."), ("c", 1, "b", "Another matter"),
            ("c", 2, "b", "A wrote:\n> Shall  we MEET?\n> At noon.\nYes."), ("c", 3, "a", "> > At noon.\n> Yes.\n\nFine\n"),
            ("c", 4, "b", "> never said\nHm"), ("d", 0, "a", "> Yes.\nother conversation"), ("d", None, "a", None),
            (None, 1, "a", "Yes.")]
    out = reply_ordered(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")).collect()
    placed = [(r.thread, r.turn, r.depth, r.reply_to, r.text) for r in out if r.conv_id == "c"]
    assert placed == [(0, 0, 0, None, "Shall we meet?\nAt noon."), (0, 2, 1, 0, "Yes."), (0, 3, 2, 2, "Fine"),
                      (1, 1, 0, None, "Another matter"), (4, 4, 0, None, "Hm")]
    assert len(out) == len(rows) and parse_quotes(None) == ("", [])


def test_repeated_texts_are_answered_where_last_said(spark):
    # Made-up chats: every third turn says "Yes", and the turn after it answers that one.
    rows = [(conv, i, "a", ("Yes", f"> Yes\nanswer {i}", f"other {i}")[i % 3]) for conv in ("c", "d") for i in range(60)]
    rows += [("e", 0, "a", "Yes"), ("e", 1, "b", "> Yes\nYes"), ("e", 2, "a", "> Yes\nFine")]
    out = reply_ordered(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.turn): r.reply_to for r in out} == \
        {(conv, i): i - 1 if conv == "e" and i or conv != "e" and i % 3 == 1 else None for conv, i, _, _ in rows}


def test_long_chains_of_answers(spark):
    rows = [(1, i, "a", f"> message {i - 1}\nmessage {i}") for i in range(70)]
    out = reply_ordered(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()
    assert [(r.thread, r.depth) for r in out] == [(0, i) for i in range(70)]


def test_vocabulary_is_found_by_setting():
    assert os.path.dirname(default_vocabulary()) == os.environ["TOKENIZER_DIR"]


def test_cut_characters_decode_to_replacement_marks():
    bpe = codec(read_definition(default_vocabulary()))
    texts = ["", "plain words", "two\n\nlines 　 apart", "\U0001f9ff༿ tail"]
    for ids in bpe.encode(texts):
        for end in range(0, len(ids) + 1, 4):
            tokens = np.frombuffer(ids[:end], "<u4").tolist()
            assert bpe.decode(ids[:end]) == b"".join(bpe.octets[i].as_py() for i in tokens).decode(errors="replace")
    assert list(map(bpe.decode, bpe.encode(texts))) == texts and bpe.decode(None) == ""
