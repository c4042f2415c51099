"""Collocations against a plain count over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from questline.llm import phrases


def plain_collocations(rows, least, top):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                f.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    found = {key: a for key, a in f.items() if len(key) > 2 and a >= least}
    kept = []
    for (lang, *words), a in found.items():
        inside = [
            b
            for (other, *longer), b in found.items()
            if other == lang and len(longer) > len(words)
            and any(longer[i : i + len(words)] == words for i in range(len(longer)))
        ]
        if any(100 * b >= 80 * a for b in inside):
            continue
        cuts = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
        score, k = min((2_000_000 * a // (l + r), k) for k, (l, r) in enumerate(cuts))
        kept.append((lang, score, a, " ".join(words), *cuts[k]))
    kept.sort(key=lambda x: (x[0], -x[1], -x[2], x[3].encode()))
    rank, result = Counter(), []
    for lang, score, a, phrase, l, r in kept:
        rank[lang] += 1
        if rank[lang] <= top:
            result.append((lang, rank[lang], phrase, a, l, r, n[lang], score))
    return result


def made_up_rows():
    rng = random.Random(7)
    words = ["the", "The", "old", "stone", "bridge", "over", "é x", "river", "Ärger", "a", "b"]
    marks = [" ", " ", " ", "  ", "\t", " . ", ", ", "\n", "! "]
    rows = [(None, None), ("en", ""), ("en", " \n\t ."), ("de", "old stone bridge over " * 50)]
    for _ in range(300):
        lang = rng.choice(["en", "en", "de", None, "und"])
        text = "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(40)))
        rows.append((lang, text + rng.choice(["", "old stone bridge", "old  stone\tbridge over"])))
    return rows + rows[:20]


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_by_plain_count(spark, top):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = sorted(tuple(r) for r in phrases.collocations(frame, least=10, top=top).collect())
    assert found == plain_collocations(rows, 10, top) and len(found) > 10


def test_equal_fingerprints_are_told_apart():
    text = "red fox red fox blue cat".encode()
    words = phrases.WordRuns(np.frombuffer(text, np.uint8), np.array([0, len(text)]), ["en"])
    a, b = np.array([0, 0, 1]), np.array([2, 4, 3])
    assert phrases._same_words(words, a, b, 2).tolist() == [True, False, False]
    assert phrases._run_texts(words, np.array([0, 4]), 2).to_pylist() == ["red fox", "blue cat"]


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
