"""Collocations against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.texts import ODD_TEXTS, sentence
from tradewind.llm import collocations as c

SCHEMA = "lang string, text string, phrase string, n int"  # the last two are not used


def plain(rows, least, top):
    """Every phrase of every text counted in one table; ties and rounding as described."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        found = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        inside = {part for phrase, a in found.items() if len(phrase) == 3
                  for part in (phrase[:2], phrase[1:]) if 100 * a >= 50 * found[part]}
        scored = []
        for phrase, a in found.items():
            score, _, left, right = min((1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k,
                                         count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase)))
            if phrase not in inside:
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("least, top", [(10, 2000), (2, 7), (1, 2000)])
def test_equals_plain_counting(spark, least, top):
    pick = random.Random(5)
    words = ["The", "the", "a", "ÉTÉ", "new", "york", "city", "hall", "z\x0bq", "x\x1cy", ".", ",", "\n", "\t", "  "]
    rows = [(pick.choice(["en", "fr", None, "und", ""]), " ".join(pick.choices(words, k=pick.randrange(60)))) for _ in range(200)]
    rows += [(None, text) for text in ODD_TEXTS] + [("en", "new york city hall " * 40)] * 3 + [("en", sentence(pick, 3000))]
    got = c.collocations(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA), least, top).collect()
    assert sorted(map(tuple, got)) == sorted(plain(rows, least, top))


def test_bursting_and_spilling_keep_all_counts(spark, monkeypatch):
    """Blocks, containers and tries so small that every kind of overflow happens."""
    monkeypatch.setattr(c, "_BLOCK", 50)
    monkeypatch.setattr(c, "_AT_ONCE", 100)
    pick = random.Random(6)
    texts = [" ".join(pick.choices("abcdefghijklmnopqrstuvwxyz", weights=range(1, 27), k=300)) for _ in range(30)]
    ids, trie, got = c.WordIds(), c.PhraseTrie(burst=5), Counter()
    want = Counter(tuple(text.split()[i:i + 3]) for text in texts for i in range(298))

    def spill(keep):
        for batch in c.sorted_runs(trie.take_largest(keep), ids.words):
            run = [tuple(word.decode() for word in row) for row in zip(*[batch.column(i).to_pylist() for i in (1, 2, 3)])]
            assert run == sorted(run)
            got.update(dict(zip(run, batch.column("n").to_pylist())))

    for text in texts:
        line = c.np.array([ids[word] for block in c.words_of(text.encode()) for word in block])
        packed = line[:-2] << 2 * c._ID_BITS | line[1:-1] << c._ID_BITS | line[2:]
        trie.add("en", *c.np.unique(packed, return_counts=True))
        if trie.size > 2000:
            spill(1000)
            assert trie.size <= 1000
    spill(0)
    assert got == want and not trie.flat and trie.size == 0


def test_empty_table(spark):
    assert c.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
