"""Languages against a plain ranking, and on texts that were not learned."""

import random
from collections import Counter

from tests.llm.texts import ODD_TEXTS
from tradewind.llm import language_id as li

SYLLABLES = {"north": ["ska", "tro", "vik", "øy", "den"], "south": ["ola", "ria", "ño", "mente", "que"], "ost": ["ич", "ов", "ska", "на", "ть"]}


def text_in(lang, pick, words=30):
    """Made-up words of a made-up language."""
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(words)).capitalize() + "."


def plain_grams(text):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    grams = Counter()
    for word in words:
        padded = f" {word} "
        grams.update(padded[i:i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
    del grams[" "]
    return grams


def packed(gram):
    code = 0
    for letter in gram:
        code = code << 21 | ord(letter)
    return code


def test_counts_equal_plain_counting_across_blocks(monkeypatch):
    texts = [t for t in ODD_TEXTS if t is not None] + [text_in(lang, random.Random(1), 200) + "1x,,y " for lang in SYLLABLES]
    for block in (1, 3, 64, 1 << 20):
        monkeypatch.setattr(li, "_BLOCK", block)
        for text in texts:
            codes, counts = li.gram_counts(text)
            assert dict(zip(codes.tolist(), counts.tolist())) == {packed(g): n for g, n in plain_grams(text).items()}


def test_languages_of_new_texts(spark, monkeypatch):
    pick = random.Random(2)
    learned = [(lang, text_in(lang, pick)) for lang in SYLLABLES for _ in range(40)] + [(None, "nothing"), ("north", None)]
    labelled = spark.createDataFrame(learned, "lang string, text string")
    new = [(lang, text_in(lang, pick, 12)) for lang in SYLLABLES for _ in range(30)] + [("und", t) for t in (None, "", "12 34!")]
    docs = spark.createDataFrame([(i, lang, text, 7.0) for i, (lang, text) in enumerate(new)], "id int, lang string, text string, Score double")

    profiles, size = {}, 50
    for lang in SYLLABLES:
        grams = sum((plain_grams(t) for name, t in learned if name == lang and t), Counter())
        profiles[lang] = sorted(grams, key=lambda g: (-grams[g], packed(g)))[:size]
    monkeypatch.setattr(li, "_BLOCK", 100)
    rows = li.with_language(docs, labelled, size).collect()
    assert len(rows) == len(new) and rows[0].asDict().keys() == {"id", "lang", "text", "lang_pred", "score"}
    for row in rows:
        assert row.lang_pred == row.lang and 0 <= row.score <= 1
        grams = plain_grams(row.text or "")
        mine = sorted(grams, key=lambda g: (-grams[g], packed(g)))[:size]
        away = sorted(sum(abs(i - (p.index(g) if g in p else size)) for i, g in enumerate(mine)) for p in profiles.values())
        following = min(away[1], size * len(mine))
        assert abs(row.score - ((following - away[0]) / following if mine else 0)) < 1e-12


def test_odd_texts_and_empty_tables(spark):
    labelled, docs = (spark.createDataFrame(rows, "lang string, text string")
                      for rows in ([("one", "aa bb " * 50)], [(None, t) for t in ODD_TEXTS + ["word " * 300_000]]))
    known = {row.text: row.lang_pred for row in li.with_language(docs, labelled).collect()}
    assert all(lang == ("one" if any(map(str.isalpha, text or "")) else "und") for text, lang in known.items())
    assert {row.lang_pred for row in li.with_language(docs, labelled.limit(0)).collect()} == {"und"}
    assert li.with_language(docs.limit(0), labelled).collect() == []
