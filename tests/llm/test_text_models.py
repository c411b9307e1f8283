"""Language, toxicity, n-gram and licence operators against plain versions and held-out rows."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import language, licences, ngrams, toxicity
from ledgerline.llm.tables import fold
from ledgerline.llm.text import HashIndex, hash_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_forward_pass_sums_all_segmentations():
    pieces = [b"a", b"ab", b"b", b"ba"]
    keys = hash_words(pieces)
    order = np.argsort(keys)
    p = dict(zip(pieces, (0.4, 0.3, 0.2, 0.1), strict=True))
    table = np.array([[p[pieces[i]]] for i in order])

    def total(word):
        return 1.0 if not word else sum(p[word[:k]] * total(word[k:]) for k in (1, 2) if word[:k] in p and len(word) >= k)

    words = [b"abba", b"a", b"babab"]
    end = np.cumsum([len(w) for w in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    lattice = language.Lattice(data, end - [len(w) for w in words], end, HashIndex(keys[order]))
    assert np.allclose(lattice.likelihood(table)[:, 0], [total(w) for w in words])


def test_languages_of_held_out_documents(spark, sf01, pieces_file):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held_out = fold("doc_id", 4) == 2
    model = language.fit_languages(docs.where(~held_out), pieces_file, rows_per_language=100, rounds=2)
    found = language.identify_languages(docs.where(held_out), model, ["doc_id", "lang"]).toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98


def test_language_of_odd_rows(odd_docs, no_docs, pieces_file):
    model = language.fit_languages(odd_docs, pieces_file)
    found = language.identify_languages(odd_docs, model, ["doc_id", "score"])
    rows = found.collect()
    assert len(rows) == 11 and found.columns == ["doc_id", "lang_pred", "score"]
    assert {r["lang_pred"] for r in rows if r["doc_id"] in (4, 5, 6)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in rows)
    nothing = language.fit_languages(no_docs, pieces_file)
    assert {r["lang_pred"] for r in language.identify_languages(odd_docs, nothing, ["doc_id"]).collect()} == {"und"}


def test_machine_learns_a_pair_that_single_terms_miss():
    insult, group, other = hash_words([b"insult", b"group", b"other"])
    texts = [[insult, group], [insult, other], [group, other], [other]] * 50
    toxic = np.array([1.0, 0, 0, 0] * 50)
    model = toxicity.train([np.array(t, np.uint64) for t in texts], toxic, least=0.0, steps=800)
    place = {k: i for i, k in enumerate(model.keys)}
    score = lambda *t: model.logits(np.array([place[x] for x in t]), np.array([0, len(t)]))[0]
    assert score(insult, group) > 0 > max(score(insult, other), score(group, other), score(insult), score(group))


def test_toxicity_of_held_out_documents(spark, data_root, odd_docs, no_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = fold("doc_id", 3) == 1
    model = toxicity.fit_toxicity(docs.where(~held_out), labels)
    found = toxicity.score_toxicity(docs.where(held_out), model, ["doc_id"]).join(labels, "doc_id").toPandas()
    assert found.loc[found["toxic"] == 1, "predicted"].mean() > 0.7
    assert found.loc[found["toxic"] == 0, "predicted"].mean() < 0.01
    assert toxicity.score_toxicity(odd_docs, model, ["doc_id"]).where("score between 0 and 1").count() == 11
    assert toxicity.score_toxicity(odd_docs, toxicity.fit_toxicity(no_docs, labels), ["doc_id"]).count() == 11


def test_elias_fano_finds_its_values_and_no_others(tmp_path):
    values = np.sort(np.random.default_rng(1).integers(0, 1 << 40, 5000))
    with open(tmp_path / "level", "w+b") as file:
        sequence = ngrams.EliasFano(values, file)
        assert (values[sequence.find(values)] == values).all()
        others = np.setdiff1d(np.concatenate([values + 1, values - 1, [0, 1 << 41, -1]]), values)
        assert (sequence.find(others) == -1).all()
        dense = ngrams.EliasFano(np.arange(300), file)
        assert (dense.find(np.arange(-1, 301)) == [-1, *range(300), -1]).all()


def test_trigram_probabilities_add_up():
    rng = np.random.default_rng(2)
    seen = np.stack([rng.integers(0, 5, 400), rng.integers(0, 5, 400), rng.integers(0, 5, 400) ** 2 // 4])
    unigram = np.array([0.3, 0.3, 0.2, 0.1, 0.1])
    for v, u in ((0, 1), (4, 4)):
        asked = np.stack([np.full(5, v), np.full(5, u), np.arange(5)])
        both = np.concatenate([seen, asked], axis=1)
        score = ngrams.trigram_scores(*both, np.arange(405) < 400, unigram)[-5:]
        assert abs((10.0**score).sum() - 1) < 0.01


def test_scores_against_plain_counts(odd_docs, no_docs):
    docs = odd_docs.select("doc_id", "text").collect()
    found = ngrams.score_texts(odd_docs, fold("doc_id", 7) == 2).toPandas()
    held = {r["doc_id"] for r in odd_docs.where(fold("doc_id", 7) == 2).collect()}
    tokens = [(r["doc_id"], [*WORD.findall(lowered(r["text"])), None]) for r in docs]
    counts = Counter(w for key, words in tokens if key not in held for w in words)
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted(
        (-1 if k is None else k, len(t), sum(w in counts for w in t), round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in t), 4))
        for k, t in tokens
    )
    rows = zip(found["doc_id"].fillna(-1).astype(int), found["n_tokens"], found["n_known"], found["base_score"].round(4), strict=True)
    assert sorted(rows) == expected
    assert set(found["train_tokens"]) == {total}
    assert ngrams.score_texts(no_docs, F.lit(False)).count() == 0


def plain_trigram_score(learnt, tokens):
    """The smoothed trigram model over dictionaries of counts."""
    one, two, three = Counter(), Counter(), Counter()
    for text in learnt:
        padded = ["<", "<", *text]
        one.update(text)
        two.update(zip(padded[1:], text))
        three.update(zip(padded, padded[1:], text))

    def smoothed(counts, context, word, lower):
        after = {k[-1]: n for k, n in counts.items() if k[:-1] == context}
        return (after.get(word, 0) + len(after) * lower) / (sum(after.values()) + len(after)) if after else lower

    padded, score = ["<", "<", *tokens], 0.0
    for a, b, word in zip(padded, padded[1:], tokens):
        p = (one[word] + 1) / (sum(one.values()) + len(one) + 1)
        score += math.log10(smoothed(three, (a, b), word, smoothed(two, (b,), word, p)))
    return score


def test_scores_equal_a_plain_trigram_model_however_few_words_have_numbers(spark, monkeypatch):
    rng = np.random.default_rng(11)
    texts = {i: " ".join(f"w{k}" for k in rng.integers(0, 15, 20) ** 2 // 15) + f" only{i % 7}" for i in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    tokens = {i: [*t.split(), None] for i, t in texts.items()}
    learnt = [t for i, t in tokens.items() if i % 5]
    expected = [plain_trigram_score(learnt, tokens[i]) for i in sorted(tokens)]
    for numbered, per_task in ((1 << 17, 1_000_000), (4, 30), (0, 10)):
        monkeypatch.setattr(ngrams, "NUMBERED_WORDS", numbered)
        monkeypatch.setattr(ngrams, "TOKENS_PER_TASK", per_task)
        found = ngrams.score_texts(docs, F.col("doc_id") % 5 == 0).orderBy("doc_id").toPandas()
        assert np.allclose(found["score"], expected, atol=22 * 2 / ngrams._STEPS)


def test_licence_places_and_labels(spark, odd_docs):
    rows = [
        (1, "Released under the MIT License. And again: under the MIT license!"),
        (2, "This is licensed under the GNU General Public License, version 3."),
        (3, "under the mit"),
        (4, "CC BY-NC 4.0"),
    ]
    found = {r["doc_id"]: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id int, text string"), ["doc_id"]).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["labels"]) == (2, 1, 7, "mit")
    assert (found[2]["n_base"], found[2]["first_word"], found[2]["labels"]) == (0, None, "gpl-3")
    assert (found[3]["n_base"], found[3]["labels"]) == (0, "")
    assert (found[4]["base_labels"], found[4]["n_words"]) == ("cc-by-nc", 5)
    assert licences.scan_licences(odd_docs, ["doc_id", "score"]).where("labels = ''").count() == 11


def test_similar_licences_are_told_apart(spark):
    gnu = "You can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; "
    gnu += "either version {} of the License, or (at your option) any later version."
    commons = "Licensed under a Creative Commons Attribution{} 4.0 International License."
    expected = {
        gnu.format("General", 2): ["gpl-2"],
        gnu.format("General", 3): ["gpl-3"],
        gnu.format("Lesser General", 3): ["lgpl"],
        gnu.format("Affero General", 3): [],
        commons.format(""): ["cc-by"],
        commons.format("-NonCommercial"): ["cc-by-nc"],
        "One two. " + gnu.format("General", 2) + " x" * 20 + " " + gnu.format("General", 3): ["gpl-2", "gpl-3"],
    }
    found = licences.scan_licences(spark.createDataFrame([(t,) for t in expected], "text string"), ["text"]).collect()
    assert {r["text"]: r["labels"].split(",") if r["labels"] else [] for r in found} == expected
    both = next(r["spans"] for r in found if r["text"].startswith("One"))
    assert [tuple(s) for s in both] == [(2, 38, "gpl-2", 1.0), (59, 95, "gpl-3", 1.0)]


def test_scores_do_not_depend_on_the_number_of_tasks(spark, monkeypatch):
    rng = np.random.default_rng(7)
    texts = [(i, " ".join(f"w{k}" for k in rng.integers(0, 12, 30) ** 2 // 12)) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    scores = lambda: [r["score"] for r in ngrams.score_texts(docs, F.col("doc_id") % 5 == 0).orderBy("doc_id").collect()]
    one = scores()
    monkeypatch.setattr(ngrams, "TOKENS_PER_TASK", 50)
    assert np.allclose(one, scores(), atol=1e-6)


def test_signs_without_letters_have_no_language(spark, sf01, pieces_file):
    model = language.fit_languages(spark.read.parquet(f"{sf01}/documents.parquet"), pieces_file, 50, 1)
    texts = ["5 €", "— … “”", "。", "12.5 %", "🙂", "é", "the house"]
    found = language.identify_languages(spark.createDataFrame([(t,) for t in texts], "text string"), model, ["text"]).collect()
    assert [r.text for r in found if r.lang_pred == "und"] == texts[:5]


def test_labels_of_other_documents_change_nothing(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    known = docs.where("doc_id % 3 <> 1")
    flipped = labels.withColumn("toxic", F.when(F.col("doc_id") % 3 == 1, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    one, two = (toxicity.fit_toxicity(known, x, toxic_rows=5, clean_rows=20) for x in (labels, flipped))
    assert one.bias == two.bias and one.keys.tolist() == two.keys.tolist() and one.weight.tolist() == two.weight.tolist()
