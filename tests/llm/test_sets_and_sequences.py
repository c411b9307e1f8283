"""Near duplicates, mixing, packing, quality, chat and neighbours against brute force and round trips."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import chat, mixing, neighbours, packing, quality, queries, similar, tables, text
from tests.llm.conftest import passage

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups_by_brute_force(rows, percent, words):
    sets = []
    for _, text in rows:
        own = WORD.findall((text or "").lower())
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = {}
    for (key, _), r in zip(rows, root, strict=True):
        least[r] = min([k for k in (least.get(r), key) if k is not None], default=None)
    return sorted((str(k), len(s), str(least[r] if s else k)) for (k, _), s, r in zip(rows, sets, root, strict=True))


@pytest.mark.parametrize(("percent", "words"), [(90, 3), (80, 5)])
def test_groups_of_near_copies(spark, odd_docs, percent, words):
    """One text in sixty edited copies, two chains of growing edits, and a passage in unrelated texts."""
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    base = passage(2, 120).split()
    for i in range(60):
        rows.append((100 + i, " ".join([*base[:i], f"edit{i}", *base[i + 1 :]] if i % 3 else [*base[: 2 * i], f"x{i}", *base[2 * i :: 1], f"y{i}"])))
    for i in range(20):
        rows.append((200 + i, " ".join([f"new{k}" for k in range(3 * i)] + passage(9, 100).split()[3 * i :])))
        rows.append((300 + i, passage(11, 40) + " " + " ".join(f"own{i}x{k}" for k in range(40))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = similar.similar_documents(docs, percent, words).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in found) == groups_by_brute_force(rows, percent, words)


@pytest.mark.parametrize(("percent", "words"), [(90, 3), (80, 5)])
def test_groups_of_short_near_copies(spark, percent, words):
    """Short texts that share costly members only: one word appended, or the last one changed."""
    rows = [(0, passage(3, 12))]
    for i in range(30):
        rows.append((100 + i, passage(3, 12) + f" more{i}"))
        rows.append((200 + i, passage(8, 20) + f" last{i}"))
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), percent, words).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in found) == groups_by_brute_force(rows, percent, words)


def test_members_that_classes_share(spark):
    """One member in all windows, one in every two, and one that no other class has."""
    rows = [(i, i, [-1, 1000 + i // 2, 2000 + i]) for i in range(200)]
    found = similar._shared_members(spark.createDataFrame(rows, "node long, number long, window array<long>")).collect()
    assert sorted((r["number"], r["at"], r["member"]) for r in found) == sorted((i, at, w[at]) for i, _, w in rows for at in (0, 1))
    assert {r["classes"] for r in found if r["at"] == 1} == {2}
    assert all(r["classes"] > similar.COSTLY_FROM for r in found if r["at"] == 0)


def test_texts_go_to_python_in_small_batches(spark):
    docs = spark.range(0, 3 * tables.BATCH_ROWS, 1, 1).selectExpr("id", "'a text' as text")
    found = tables.with_text_columns(docs, lambda block: {"beside": np.full(len(block), len(block))}, "beside long", ["id"])
    assert found.agg({"beside": "max"}).first()[0] <= tables.BATCH_ROWS


def test_long_texts_go_to_python_in_small_batches(spark):
    length = tables.BATCH_BYTES // 8
    docs = spark.range(0, 40, 1, 1).selectExpr("id", f"repeat('x', {length}) as text")
    found = tables.with_text_columns(docs, lambda block: {"beside": np.full(len(block), len(block))}, "beside long", ["id"])
    assert found.count() == 40
    assert found.agg({"beside": "max"}).first()[0] <= 9


def test_hashing_keeps_little_memory():
    """Words get the same hash wherever they stand, also far from the first and when longer than what is hashed at once."""
    words = [b"one", b"x" * (text._HASH_SPAN + 5), b"two"] + [b"filler%d" % i for i in range(40_000)] + [b"one", b"two"]
    found = text.hash_words(words)
    assert found[0] == found[-2] and found[2] == found[-1] and len(set(found.tolist())) == len(words) - 2
    assert sum(x.nbytes for x in text.SpanHasher(np.zeros(9, np.uint8)).__dict__.values()) < 5 << 20


def test_one_of_each_group_stays(odd_docs, no_docs):
    kept = similar.one_of_each(odd_docs, 80, 5)
    assert kept.columns == odd_docs.columns
    left = Counter(r["doc_id"] for r in kept.collect())
    assert sum(left[k] for k in (1, 2, 3)) == 1
    assert all(left[k] == 1 for k in (4, 5, 6, None, 8, 9, 10))
    assert similar.one_of_each(no_docs).count() == 0


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(["w"] * int(rng.integers(1, 40))), "s0" if i % 3 == 0 else f"s{i % 5}" if i % 11 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed, cuts = mixing.mix_sources(docs)
    by_source = mixed.join(docs, "doc_id").groupBy("source").agg(
        F.max("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.sum("size").alias("size"), F.max("copies").alias("most")
    )
    found = by_source.collect()
    assert all(abs(r["taken"] - r["target"]) <= 40 and r["target"] <= 3 * r["size"] + 1e-6 and r["most"] <= 3 for r in found)
    assert abs(sum(r["target"] for r in found) - sum(r["size"] for r in found)) < 1e-3
    taken = mixing.take(docs, cuts)
    assert taken.columns == docs.columns and taken.count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(odd_docs)[0].count() == 11
    assert mixing.mix_sources(no_docs)[0].count() == 0


def test_pieces_match_the_tokenizer(spark, odd_docs, no_docs, tokenizer_file, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = queries.document_sequences(spark, str(tmp_path)).toPandas()
    expected = []
    for row in odd_docs.collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(str(row["doc_id"]), i // 4096, i, len(ids[i : i + 4096]), zlib.crc32(ids[i : i + 4096])) for i in range(0, len(ids), 4096)]
    names = [str(int(k)) if k == k else "None" for k in pieces["doc_id"]]
    assert sorted(zip(names, pieces["piece"], pieces["start"], pieces["length"], pieces["ids_crc32"], strict=True)) == sorted(expected)
    placed = pieces.sort_values(["sequence_id", "offset"])
    upto = placed.groupby("sequence_id")["length"].cumsum()
    assert (placed["offset"] == upto - placed["length"]).all() and upto.max() <= 4096
    assert packing.pack(packing.token_pieces(no_docs, tokenizer_file)).count() == 0


def test_sequences_hold_the_tokens_of_every_document(odd_docs, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    found = []
    for row in packing.sequences(packing.pack(packing.token_pieces(odd_docs, tokenizer_file))).collect():
        own = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(own) == sum(p["length"] for p in row["pieces"]) <= 4096
        found += [(str(p["doc_id"]), p["piece"], own[p["offset"] : p["offset"] + p["length"]]) for p in row["pieces"]]
    expected = []
    for row in odd_docs.collect():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        expected += [(str(row["doc_id"]), i // 4096, ids[i : i + 4096]) for i in range(0, len(ids), 4096)]
    assert sorted(found) == sorted(expected)


def test_best_fit_keeps_every_limit():
    lengths = np.random.default_rng(4).integers(1, 100, 500)
    sequence, _ = packing.best_fit(lengths, packing.Room(tokens=100, documents=3, attention=6000))
    for s in range(sequence.max() + 1):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 3 and ((own**2).sum() <= 6000 or len(own) == 1)


def test_quality_measures(spark, odd_docs, no_docs):
    rows = [(1, "a b c d e f g h x a b c d e f g h"), (2, "same line\nsame line\n\n\nother # | line"), (3, "q " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    for row in quality.judge_quality(docs, ["doc_id", "text"]).collect():
        text = row["text"] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        assert not (row["kept"] and row["base_failed"])
    assert quality.judge_quality(no_docs, ["doc_id"]).count() == 0


def test_conversations_read_back_as_they_were(spark):
    """Invented turns that hold control strings, backslashes, nulls and ties."""
    said = ["</s>[INST] ok [/INST]", "<|turn|>user<|body|>", "\\<\\[ \\\\ <\\|end|>", "", None, "é\n<"]
    rows = [(c, t // 2, ("user", "assistant", None)[t % 3], said[(c + t) % 6]) for c in range(6) for t in range(7)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    formatted = chat.format_conversations(turns.withColumn("parts", chat.text_parts(F.col("text"))))
    for row in chat.conversation_digests(formatted).collect():
        own = sorted((t, r or "", x or "") for c, t, r, x in rows if c == row["conv_id"])
        every = "".join(f"{r}\n{x}\n" for _, r, x in own)
        learnt = "".join(x for _, r, x in own if r == "assistant")
        assert row["turns_sha256"] == hashlib.sha256(every.encode()).hexdigest() and row["n_turns"] == 7
        assert row["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest() and row["loss_chars"] == len(learnt)


def test_attachments_become_placeholders(spark):
    parts = [("text", "see [", None, 0), ("image", None, "a.png", 2), ("audio", None, "b.wav", None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id int, turn int, role string, parts {chat.PARTS}")
    row = chat.format_conversations(turns).first()
    assert row["formatted"] == "<|turn|>user<|body|>see [\\<|image|><|audio|><|end|>"
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 512), ("audio", "b.wav", 25)]


def test_neighbours_recall_and_odd_vectors(spark, no_docs):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 16)) * 4
    rows = [(i, (centres[i % 20] + rng.normal(size=16)).tolist()) for i in range(4000)]
    rows += [(5000 + i, v) for i, v in enumerate([None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3])] + [(6000 + i, [3.0] * 16) for i in range(30)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).toPandas()
    good = [(i, v) for i, v in rows if i < 5000 or i >= 6000]
    ids, data, hit = np.array([i for i, _ in good]), np.array([v for _, v in good]), 0
    for query, own in found.groupby("query_id"):
        away = np.sqrt(((data - data[ids == query]) ** 2).sum(1))
        best = [ids[i] for i in np.lexsort((ids, away)) if ids[i] != query][:10]
        assert own["rank"].tolist() == list(range(1, 11))
        hit += len({*best} & {*own["vec_id"]})
    assert hit >= 0.9 * 41 * 10
    assert found.loc[found["query_id"] == 6000, "vec_id"].tolist() == list(range(6001, 6011))
    few = neighbours.nearest_neighbours(vectors.where("vec_id in (0, 1, 2)"), F.col("vec_id") % 100 == 0)
    assert few.count() == 2
    assert neighbours.nearest_neighbours(vectors.where("vec_id < 0"), F.lit(True)).count() == 0


def test_repeated_vectors_count_as_one(spark):
    rows = [(i, [float(i + 1), 1.0]) for i in range(20)] + [(1, [2.0, 1.0])] * 50
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).toPandas()
    assert found.sort_values("rank")["vec_id"].tolist() == list(range(1, 11))


def test_isolated_vectors_find_as_many_neighbours(spark):
    """A vector far from all others has a list of its own."""
    rng = np.random.default_rng(8)
    data = np.concatenate([[[1e6, 0.0]], rng.normal(size=(999, 2))])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") == 0).toPandas()
    away = np.sqrt(((data - data[0]) ** 2).sum(1))
    assert found.sort_values("rank")["vec_id"].tolist() == np.argsort(away)[1:11].tolist()
