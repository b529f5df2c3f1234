import itertools

import numpy as np
import pytest
import xxhash

from gambit.llm.components import connected_components
from gambit.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicates
from tests.llm.data import no_documents, odd_documents, texts_of, words


def plain_fingerprint(text: str) -> int:
    w = text.encode().lower().split()
    grams = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in itertools.combinations(nodes, 2):
            if linked(a, b):
                label[a] = label[b] = min(label[a], label[b])
    return label


def test_groups_match_comparing_all_pairs(spark):
    docs = odd_documents(spark)
    bits = {i: plain_fingerprint(t) for i, t in texts_of(docs).items()}
    expected = plain_components(sorted(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 2)
    got = {r["doc_id"]: (r["fingerprint"] & (1 << 64) - 1, r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (bits[i], expected[i]) for i in bits}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(expected.values())


def test_no_link_within_the_distance_is_missed(spark):
    draw = np.random.default_rng(3)
    values = set()
    for base in draw.integers(0, 1 << 63, 12).tolist():
        for _ in range(12):
            flips = draw.choice(64, int(draw.integers(0, 5)), replace=False).tolist()
            values.add(base ^ sum(1 << f for f in flips))
    values = sorted(values)
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    found = fingerprint_links(spark.createDataFrame(rows, "id long, fingerprint long")).distinct().collect()
    near = {(a, b) for a, b in itertools.combinations(range(len(values)), 2) if (values[a] ^ values[b]).bit_count() <= 2}
    assert {tuple(r) for r in found} == near


@pytest.mark.parametrize("links", [[], [(5, 5)], [(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 30)] + [(50, 51)]])
def test_components(spark, links):
    nodes = {n for pair in links for n in pair}
    expected = plain_components(sorted(nodes), lambda a, b: (a, b) in links or (b, a) in links)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in expected.items() if n != c}


def test_empty_table(spark):
    assert near_duplicates(no_documents(spark)).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    a, b, c = words(1, 40), words(2, 40), words(3, 40)
    rows = [(3, a), (5, b), (5, a), (5, b), (None, c), (None, a), (None, None)]
    docs = spark.createDataFrame([(*r, "a column of the caller") for r in rows], "doc_id long, text string, text_key string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in kept.collect()) == sorted(
        (str(i), str(t)) for i, t in [(3, a), (5, b), (5, b), (None, c), (None, None)]
    )
