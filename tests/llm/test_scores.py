import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest

from gambit.llm.language_model import LogBilinearModel, contexts, score_documents, train_by_task
from gambit.llm.mixing import mix_sources, mixed_documents
from gambit.llm.quality import fit_quality, grade_documents, select_documents
from gambit.llm.topk import integer_weights, top_k
from gambit.llm.winnowing import GRAM, WINDOW, compare_with_edits, document_fingerprints, winnow
from tests.llm.data import no_documents, odd_documents, texts_of, words


def test_equal_passages_share_a_winnowed_hash(spark):
    shared = words(1, 60)[: GRAM + WINDOW - 1]
    for seed in range(30):
        a, b = (winnow(words(seed + s, 9) + shared + words(seed + s + 1, 7)) for s in (100, 200))
        assert set(a[0].tolist()) & set(b[0].tolist())
    docs = odd_documents(spark)
    for r in document_fingerprints(docs).collect():
        hashes, places = winnow(texts_of(docs)[r["doc_id"]])
        assert r["positions"] == places.tolist() == sorted(r["positions"])


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_edits_take_the_next_documents_beginning(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    docs = odd_documents(spark)
    got = {r["doc_id"]: r for r in compare_with_edits(docs).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    ordered = sorted(texts_of(docs).items())
    assert len(got) == len(ordered)
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert got[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[doc_id]["near_next"] <= 1 and (edited != text or got[doc_id]["near_edited"] == 1)
    assert compare_with_edits(no_documents(spark)).count() == 0


def test_top_k_equals_a_full_product(spark):
    draw = np.random.default_rng(2)
    vectors = [[float(x) for x in draw.normal(0, 0.2, 6)] for _ in range(40)]
    vectors += [vectors[3]] * 12 + [None, [], [0.1, None], [float("nan")] * 6, [1.0], [0.0] * 6]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    weights = integer_weights(table)
    rows = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in enumerate(vectors) if v is not None and all(x is not None and x == x for x in v)}
    assert {r["vec_id"]: r["weights"] for r in weights.collect()} == rows
    expected = []
    for q in (i for i in rows if i % 3 == 0):
        scores = sorted((-sum(a * b for a, b in zip(rows[q], rows[i])), i) for i in rows if i != q)[:5]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, top_k(weights, weights.where("vec_id % 3 = 0"), 5).collect())) == sorted(expected)
    assert top_k(weights.limit(0), weights.limit(0)).count() == 0


def test_top_k_takes_large_components_and_repeated_queries(spark):
    rows = [(0, [70000.0, 1.0]), (0, [70000.0, 1.0]), (1, [1.0, 2.0]), (2, [70000.0, 0.5]), (3, [3e30, 0.0]), (None, [1.0, 1.0]), (5, [-3.0, 0.0])]
    weights = integer_weights(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).where("vec_id != 3")
    exact = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i not in (None, 3)}
    order = sorted((-sum(a * b for a, b in zip(exact[0], exact[i])), i) for i in exact if i)
    found = top_k(weights, weights.where("vec_id = 0"), 3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, k, i, -s) for k, (s, i) in enumerate(order, 1)]
    wide = integer_weights(spark.createDataFrame([(1, [3e30, 1.0]), (2, [0.0, 2.0]), (3, [0.0, 3.0])], "vec_id long, embedding array<double>"))
    assert [tuple(r) for r in top_k(wide, wide.where("vec_id = 2")).orderBy("rank").collect()] == [(2, 1, 3, 6 << 20), (2, 2, 1, 2 << 20)]


def test_documents_without_an_id_are_compared_too(spark):
    docs = spark.createDataFrame([(None, words(1, 30)), (4, words(2, 30)), (None, None), (9, "end")], "doc_id long, text string")
    found = compare_with_edits(docs).collect()
    assert sorted(str(r["doc_id"]) for r in found) == ["4", "9", "None", "None"]


def test_mix_meets_its_targets(spark):
    docs = odd_documents(spark)
    mix, described = mix_sources(docs, slot_words=50)
    rows, parts = described.collect(), mix.collect()
    sizes = {i: len(t.encode().split()) for i, t in texts_of(docs).items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1 and own[0]["target"] <= 2 * own[0]["source_size"]
    assert all(r["taken"] <= 2 * r["size"] for r in rows) and sum(p["words"] for p in parts) == sum(r["taken"] for r in rows)
    assert sorted(described.drop("row").collect()) == sorted(mix_sources(docs, slot_words=50)[1].drop("row").collect())
    assert mixed_documents(docs).columns == docs.columns and mix_sources(no_documents(spark))[1].count() == 0


def test_language_model_scores(spark):
    draw = np.random.default_rng(4)
    # two made-up languages: words of one document come from one of them only
    rows = [(i, " ".join(draw.choice([f"{'ab'[i % 2]}{k}{'xy'[i % 2]}" for k in range(50)], 80))) for i in range(4000)]
    docs = spark.createDataFrame(rows + [(4000, None), (4001, ""), (4002, "UNSEEN unseen")], "doc_id long, text string")
    own = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in texts_of(docs).items()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in own}
    counts = Counter(w for i, ws in own.items() if not held[i] for w in ws)
    total, types = sum(counts.values()), len(counts)
    got = {r["doc_id"]: r for r in score_documents(docs).collect()}
    for i, ws in own.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in ws)
        assert (got[i]["held_out"], got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (held[i], len(ws), sum(w in counts for w in ws), total)
        assert got[i]["base_score"] == pytest.approx(base)
    test = [r for i, r in got.items() if held[i]]
    assert sum(r["score"] for r in test) > sum(r["base_score"] for r in test)
    assert score_documents(no_documents(spark)).count() == 0


def test_chances_of_all_units_sum_to_one():
    draw = np.random.default_rng(6)
    mass = np.append(5.0, np.sort(draw.pareto(1, 300) * 50 + 0.1)[::-1])
    texts = [draw.choice(301, n, p=mass / mass.sum()).astype(np.int32) for n in (1, 4000, 9)]
    tokens, before = contexts([t.tobytes() for t in texts])
    assert tokens.tolist() == np.concatenate(texts).tolist()
    assert before[:3].tolist() == [[0] * 4, [0] * 4, [texts[1][0], 0, 0, 0]]
    model = LogBilinearModel(mass)
    for _ in range(3):
        for row in before[[0, 5, 900]]:
            chances = 10 ** model.log10_chances(np.arange(301), np.tile(row, (301, 1)))
            assert chances.sum() == pytest.approx(1, abs=1e-5) and chances.min() > 0
        model.train(tokens, before, draw)


def test_trained_parameters_do_not_multiply_with_the_partitions(spark):
    units = np.arange(20, dtype=np.int32).tobytes()
    encoded = spark.createDataFrame([(bytearray(units),)] * 200, "units binary").repartition(5 * spark.sparkContext.defaultParallelism)
    parts = train_by_task(encoded, np.ones(20)).collect()
    assert len(parts) <= spark.sparkContext.defaultParallelism and sum(p["weight"] for p in parts) == 200 * 20


def test_chances_hold_for_very_large_scores():
    model = LogBilinearModel(np.ones(30))
    model.classes.vectors *= 3000
    model.units.vectors += np.arange(30, dtype=np.float32)[:, None] * 100
    before = np.tile(np.array([3, 1, 4, 1]), (30, 1))
    assert (10 ** model.log10_chances(np.arange(30), before)).sum() == pytest.approx(1, abs=1e-4)


def test_quality_on_held_out_documents(spark):
    # invented texts: some hold a made-up insult, some are marked up with symbols
    kinds = [("", ""), ("", " grumblewort"), (" &&& ### $$$", ""), (" &&& ###", " grumblewort")]
    rows = [(i, words(i, 60) + "".join(kinds[i % 4])) for i in range(600)]
    docs = spark.createDataFrame(rows + [(600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 < 2), i % 2) for i in range(400)] + [(401, None, 1)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"]: r["keep"] for r in grade_documents(docs, fit_quality(docs, labels)).collect()}
    assert len(kept) == 602
    assert np.mean([kept[i] == (i % 4 == 0) for i in range(400, 600)]) > 0.95
    assert select_documents(docs, labels.limit(0)).count() == 602
    assert select_documents(no_documents(spark), labels).count() == 0
