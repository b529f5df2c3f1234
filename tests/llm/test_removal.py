import random

from gambit.llm.long_matches import MATCH, anchors, remove_long_matches
from gambit.llm.passages import MIN_WORDS, remove_repeated_passages
from tests.llm.data import no_documents, odd_documents, texts_of, words


def covered(texts: dict[int, bytes]) -> dict[int, bytes]:
    """What stays when every string of an earlier document is looked up."""
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        strings = [text[i : i + MATCH] for i in range(len(text) - MATCH + 1)]
        gone = {j for i, s in enumerate(strings) if s in seen for j in range(i, i + MATCH)}
        out[doc_id] = bytes(b for j, b in enumerate(text) if j not in gone)
        seen.update(strings)
    return out


def test_long_matches_equal_a_plain_search(spark):
    docs = odd_documents(spark)
    shared = words(50, 30)
    # matches of exactly 50 and of 49 bytes, at ends and in the middle, and a text that repeats itself
    texts = [shared, "xx" + shared[10:60], shared[10:59] + "yy", "q" * 300, "r" + "q" * 120, shared[:55] + shared[70:130] + "z", shared[3:53]]
    more = spark.createDataFrame([(1000 + i, t, "s", "x", 0) for i, t in enumerate(texts)], docs.schema)
    docs = docs.unionByName(more)
    got = {r["doc_id"]: r for r in remove_long_matches(docs).collect()}
    raw = {i: t.encode() for i, t in texts_of(docs).items()}
    assert {i: bytes(r["kept"]) for i, r in got.items()} == covered(raw)
    for i, r in got.items():
        assert r["n_bytes"] == len(raw[i]) == len(r["kept"]) + sum(r["ends"]) - sum(r["starts"])


def test_long_matches_of_rows_without_an_id(spark):
    a, b = words(60, 30), words(61, 30)
    docs = spark.createDataFrame([(3, a), (None, f"{a}{b}"), (None, b), (None, None)], "doc_id long, text string")
    got = sorted((str(r["doc_id"]), bytes(r["kept"]).decode()) for r in remove_long_matches(docs).collect())
    assert got[0] == ("3", a) and len(got) == 4 and all(a not in kept for _, kept in got[1:])


def test_passages_keep_their_earliest_place(spark):
    docs = odd_documents(spark)
    before, passage = texts_of(docs), words(99, 60).capitalize() + "."
    cleaned = remove_repeated_passages(docs)
    assert set(cleaned.columns) == set(docs.columns)
    after = {r["doc_id"]: r for r in cleaned.collect()}
    holders = [i for i, t in sorted(before.items()) if passage in t]
    assert len(holders) == 3
    assert [passage in after[i]["text"] for i in holders] == [True, False, False]
    for i, text in before.items():
        cut = "".join(text[s["start"] : s["end"]] for s in after[i]["removed"])
        assert len(after[i]["text"] or "") + len(cut) == len(text)
    assert after[7 * 9]["text"] == before[7 * 9] and after[0]["text"] is None


def cut_texts(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in remove_repeated_passages(docs).orderBy("doc_id").collect()]


def test_passages_go_wherever_they_start(spark):
    a, b, c, d, plain = (words(i, n) for i, n in ((1, 20), (2, 20), (3, 20), (4, 20), (5, 30)))
    sentences = f"{words(6, 12)}. {words(7, 15)}! {words(8, 3)}. {words(9, 9)}"
    texts = [f"{a} {plain} {b}", f"{c} {plain.upper()} {d}", f"{b[::-1]} {sentences} {a[::-1]}", f"{c[::-1]}\n{d[::-1]} {sentences}\nend"]
    assert cut_texts(spark, texts) == [texts[0], f"{c} {d}", texts[2], f"{c[::-1]}\n{d[::-1]} \nend"]


def test_passages_of_short_lines_and_without_blanks(spark):
    verse = "\n".join(words(i, 1 + i % 3) for i in range(20, 40)) + "\n"
    draw = random.Random(5)
    chinese, thai = ("".join(chr(draw.randrange(*r)) for _ in range(60)) for r in ((0x4E00, 0x9F00), (0x0E01, 0x0E2F)))
    texts = [f"one\n{verse}two", f"three\n{verse}four", f"前{chinese}後", f"上{chinese}。下", f"ก{thai}ข", f"ค {thai} ง"]
    assert cut_texts(spark, texts) == [texts[0], "three\nfour", texts[2], "上。下", texts[4], "ค ง"]


def test_passages_equal_a_plain_search(spark):
    draw = random.Random(3)
    # few different words, so that runs of all lengths repeat, also within a text and over themselves
    texts = [" ".join(draw.choices("abc", k=draw.randint(0, 60))) for _ in range(60)] + ["d " * 30, "e d " * 20]
    seen, expected = {}, []
    for i, text in enumerate(texts):
        own, gone = text.split(), set()
        for at in range(len(own) - MIN_WORDS + 1):
            doc, first = seen.setdefault(tuple(own[at : at + MIN_WORDS]), (i, at))
            if (doc, first) != (i, at):
                gone |= set(range(max(at, first + MIN_WORDS) if doc == i else at, at + MIN_WORDS))
        expected.append([w for j, w in enumerate(own) if j not in gone])
    assert [t.split() for t in cut_texts(spark, texts)] == expected


def test_rows_that_share_an_id_are_cut_by_their_own_text(spark):
    passage, a, b = (words(i, 30) + "." for i in (1, 2, 3))
    rows = [(1, passage), (5, f"{a} {passage}"), (5, b), (5, b), (None, f"{passage} {b}"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = [(str(r["doc_id"]), str(r["text"]).strip()) for r in remove_repeated_passages(docs).collect()]
    assert sorted(cleaned) == sorted([("1", passage), ("5", a), ("5", b), ("5", b), ("None", ""), ("None", "None")])


def test_empty_tables(spark):
    assert remove_long_matches(no_documents(spark)).count() == 0
    assert remove_repeated_passages(no_documents(spark)).count() == 0


def test_equal_strings_have_equal_anchors():
    shared = words(3, 40).encode()
    found = []
    for before in ("", words(8, 1), words(9, 30)):
        text = before.encode() + shared + words(len(before), 12).encode()
        entries, own = anchors([(1, b"x" * 70), (2, text)]), {}
        for e in entries[entries["doc"] == 2]:
            for start in range(e["place"] - e["far"], e["place"] - e["near"] + 1):
                assert own.setdefault(start, (int(e["hash"]), int(e["place"]) - start))[0] == e["hash"]
        assert sorted(own) == list(range(len(text) - MATCH + 1))
        found.append([own[len(before.encode()) + i] for i in range(len(shared) - MATCH + 1)])
    assert found[0] == found[1] == found[2]
