"""Near words and their forms against brute force, on words made up for the tests."""

from __future__ import annotations

import random

import pytest

from courtline.llm import spelling


def _near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def _expected(words: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {w: [v for v in words if _near(v, w)] for w in words}
    form = {}
    for w, own in near.items():
        best = min(own, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("long_list", [40, 2])
def test_variants_match_brute_force(spark, monkeypatch, long_list):
    monkeypatch.setattr(spelling, "LONG_LIST", long_list)
    pick, words = random.Random(3), {}
    for _ in range(250):
        word = "".join(pick.choices("abñ", k=pick.randint(1, 11)))
        words[word] = pick.choice([1, 2, 30, 500, 10_000])
        at = pick.randrange(len(word))
        words[word[:at] + pick.choice(["", "a", "xy", "ñb"]) + word[at + 1:]] = pick.choice([1, 3, 3, 40, 100_000])
    words.pop("", None)
    words |= {"a" * k: 20 ** (k - 100) for k in range(101, 108)} | {f"family{a}{b}": 5 for a in "abcdefghijkl" for b in "mnopqrstu"}
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(4)
    found = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(table).collect()}
    assert found == _expected(words, 10)


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Straßen-Bahnhof BAHNHOF bahnhof's abcdefg", None, "", "ÀBCDEFG àbcdefg abcdefg1abcdefg 漢字abcdefg sixsix", "x" * 50_000 + " " + "x" * 50_000]
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    counts = {r["word"]: r["n"] for r in spelling.count_words(table).collect()}
    assert counts == {"bahnhof": 3, "abcdefg": 4, "x" * 50_000: 2}
    rows = {r["word"]: r["form"] for r in spelling.spelling_variants(table).collect()}
    assert rows == dict.fromkeys(counts)
    assert spelling.spelling_variants(table.limit(0)).count() == 0
