import math
import random
import re
from collections import Counter

import pytest

from ledgerline.llm import search as module
from ledgerline.llm.search import search


def terms(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs, queries, k):
    """Scores of all documents for all queries, one by one."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    documents, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in set(queries):
        scores = []
        for i, c in counts:
            score = 0
            for t in terms(text):
                if c[t]:
                    long = 25 + 75 * c.total() * documents // length
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * having[t] + 1)))
                    score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * long))
            if score:
                scores.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def made_up_texts():
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)] + ["Été", "été", "A-B", "x_y"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 60])))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "...")]
    queries = [(i, " ".join(rng.choices(words, k=12))) for i in range(20)] + [(20, docs[7][1]), (20, docs[7][1]), (21, None), (22, "none such")]
    return docs, queries


@pytest.mark.parametrize("at_once", [8 << 20, 400])
def test_search_matches_scores_of_all_documents(spark, monkeypatch, at_once):
    monkeypatch.setattr(module, "QUERY_BYTES", at_once)
    docs, queries = made_up_texts()
    left = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    right = spark.createDataFrame(queries, "item_id long, text string")
    got = [tuple(r) for r in search(left, right).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(docs, queries, 10)


def test_search_of_odd_and_empty_tables(spark, odd_docs, no_docs):
    queries = spark.createDataFrame([(1, "one two"), (None, "two")], "item_id long, text string")
    assert {(r.item_id, r.doc_id) for r in search(odd_docs, queries).collect()} == {(i, d) for i in (1, None) for d in (8, None)}
    assert search(no_docs, queries).count() == 0
    assert search(odd_docs, queries.limit(0)).count() == 0
