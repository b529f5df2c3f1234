"""Similar documents, shared beginnings and spelling variants against plain
versions that compare everything with everything."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from gambit.llm.conversation_trie import conversation_trie
from gambit.llm.ngram_join import fewest_differences, parities, similar_documents
from gambit.llm.spelling import spelling_variants
from tests.llm.data import no_documents, odd_documents, texts_of, words


def shingles(text: str, size: int) -> frozenset:
    own = text.encode().lower().split()
    return frozenset(tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))) if own else frozenset()


def groups(sets: dict, percent: int) -> dict:
    label = {i: i for i in sets}
    linked = lambda a, b: bool(a) and 100 * len(a & b) >= percent * len(a | b)
    pairs = [(i, j) for i in sets for j in sets if i < j and linked(sets[i], sets[j])]
    for _ in sets:
        for i, j in pairs:
            label[i] = label[j] = min(label[i], label[j])
    return label


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (2, 50)])
def test_similar_documents_equal_all_pairs(spark, size, percent):
    draw, docs = random.Random(1), odd_documents(spark)
    base, more = words(70, 60).split(), []
    for i in range(120):  # near copies with up to six words changed, some of them twice
        own = list(base)
        for _ in range(draw.randint(0, 6)):
            own[draw.randrange(60)] = f"w{draw.randrange(40)}"
        more.append((1000 + i, " ".join(own + base[: draw.choice([0, 0, 9])]), "s", "x", 0))
    docs = docs.unionByName(spark.createDataFrame(more, docs.schema))
    sets = {i: shingles(t, size) for i, t in texts_of(docs).items()}
    expected = groups(sets, percent)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs, size, percent).collect()}
    assert got == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_sets_never_differ_in_fewer_shingles_than_in_parities():
    draw = np.random.default_rng(4)
    for _ in range(300):
        a, b, both = (draw.integers(0, 1 << 62, draw.integers(1, 200)).astype(np.uint64) for _ in range(3))
        a, b = np.union1d(a, both), np.union1d(b, both)
        assert fewest_differences(parities(a), parities(b)) <= len(np.setxor1d(a, b))
        assert fewest_differences(parities(a), parities(a)) == 0


def test_similar_documents_with_repeated_and_missing_ids(spark):
    a, b = words(1, 40), words(2, 40)
    docs = spark.createDataFrame([(3, a), (5, b), (5, a), (None, b), (None, a), (7, None), (7, None)], "doc_id long, text string")
    got = sorted((str(r["doc_id"]), r["component_id"]) for r in similar_documents(docs).collect())
    assert got == sorted([("3", 3), ("5", 5), ("5", 3), ("None", 5), ("None", 3), ("7", 7), ("7", 7)])
    assert similar_documents(no_documents(spark)).count() == 0


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_trie_equals_listing_all_beginnings(spark, partitions):
    draw = random.Random(2)
    # made-up chats over few turns, so that beginnings are shared and some conversations are equal
    chats = {c: [(draw.choice(["user", "bot", None]), draw.choice(["hi", "é", None])) for _ in range(draw.choice([1, 2, 3, 3, 12]))] for c in range(90)}
    rows = [(c, None if i == 0 and c % 2 else i, *turn, "extra") for c, own in chats.items() for i, turn in enumerate(own)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "extra")], "conv_id long, turn int, role string, text string, depth string")
    listed = spark.createDataFrame([(c,) for c in [*chats, 200, 200, 201, None]], "conv_id long")
    chats |= {200: [], 201: []}
    members, last = defaultdict(list), defaultdict(list)
    for c, own in sorted(chats.items()):
        path = tuple((r or "", t or "") for r, t in own)
        last[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    expected = set()
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        children = sum(q[:-1] == path and bool(q) for q in members)
        ends = hashlib.sha256(",".join(map(str, last.get(path, []))).encode()).hexdigest()
        expected.add((own[0], len(path), members[path[:-1]][0] if path else None, len(own), children, len(leaves), saved, ends))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    got = [tuple(r) for r in conversation_trie(turns, listed).collect()]
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(expected) and set(got) == expected
    assert conversation_trie(turns.limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_comparing_all_words(spark):
    draw, counts = random.Random(3), Counter()
    for stem in ["garden", "gardens", "straße", "müllerei", "aaaaaa", "bcbcbcbc"]:
        counts[stem] += draw.choice([40, 300, 2000])
        for _ in range(25):  # made-up misspellings
            at, new = draw.randrange(len(stem)), draw.choice(["", "a", "é", stem[0] + "x"])
            counts[stem[:at] + new + stem[at + draw.randint(0, 1) :]] += draw.choice([1, 5, 8, 45])
    texts = [" ".join(w.upper() if w.isascii() and i % 2 else w for i in range(n)) for w, n in counts.items()] + [None, "", "12 !"]
    docs = spark.createDataFrame([(i % 3 or None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form, near = {}, {w: [o for o in known if one_edit(w, o)] for w in known}
    for w, others in near.items():
        best = min(others, key=lambda o: (-known[o], o), default=None)
        if best and known[best] >= 5 * known[w]:
            form[w] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    got = {tuple(r) for r in spelling_variants(docs).collect()}
    assert got == {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert len(form) > 10 and spelling_variants(no_documents(spark)).count() == 0
