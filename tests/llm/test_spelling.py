import random
from collections import Counter

import pytest

from ledgerline.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words: list[str], least=7, seen=2, ratio=10) -> set:
    n = {w: k for w, k in Counter(words).items() if len(w) >= least and k >= seen}
    near = {w: sorted((x for x in n if one_edit(w, x)), key=lambda x: (-n[x], x)) for w in n}
    form = {w: x[0] for w, x in near.items() if x and n[x[0]] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def occurrences() -> list[str]:
    """Made-up words with their slips, steps of ten between some, repeated letters and very long words."""
    rng = random.Random(5)
    words = []
    for base in ["abababab", "aaaaaaaa", "señorita", "éclairé", "commitment", "x" * 3000]:
        words += [base] * 400
        for _ in range(60):
            at, letter = rng.randrange(len(base)), rng.choice("abé")
            slip = rng.choice([base[:at] + base[at + 1 :], base[:at] + letter + base[at:], base[:at] + letter + base[at + 1 :]])
            words += [slip] * rng.choice([1, 2, 3, 39, 40])
    return words + ["aaaaaaaaa"] * 4000 + ["short"] * 50


@pytest.mark.parametrize("crowded", [3, 256])
def test_spellings_match_a_comparison_of_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(spelling, "CROWDED_FROM", crowded)
    words = occurrences()
    rows = spark.createDataFrame([(w,) for w in [*words, None]], "word string").repartition(3)
    assert sorted(map(tuple, spelling.spelling_variants(rows).collect()), key=str) == sorted(expected(words), key=str)


def test_letter_runs_of_odd_texts(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "ÀBCDEFG-Éclairs12Straßen", "x"), (None, None, "x"), (2, "", "x")], "doc_id long, text string, word string")
    assert [tuple(r) for r in spelling.letter_runs(docs, ["doc_id", "word"]).collect()] == [(1, "Àbcdefg"), (1, "Éclairs"), (1, "straßen")]
    assert spelling.spelling_variants(spelling.letter_runs(odd_docs)).count() == 0
    assert spelling.spelling_variants(spelling.letter_runs(no_docs)).count() == 0
