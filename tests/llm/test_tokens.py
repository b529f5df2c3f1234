import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gambit.llm.packing import best_pattern, choose_patterns, pack_documents, pack_pieces, padded_sequences, token_pieces
from gambit.llm.shared import new_folder, staged
from gambit.llm.tokenfiles import decode_ids, encode_ids, read_token_checksums, read_token_ids, write_token_files
from gambit.llm.tokens import TextEncoder, tokenizer_file
from tests.llm.data import no_documents, odd_documents, texts_of

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"


def plain_ids(name: str, text: str) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_cached_words_give_the_tokenizers_own_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    coder, draw = TextEncoder(tokenizer_file(name)), random.Random(5)
    texts = ["".join(draw.choices("ab é\n .,'1İ́\t\xa0Σσ!\x1c　", k=draw.randint(0, 14))) for _ in range(3000)]
    texts += ["it's 12,3 a1b2..", "<|endoftext|> x", "ﬁ ǅ ß, ẞ."]
    for text, ids in zip(texts, coder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_a_word_is_learned_once_whatever_signs_end_it(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    coder, draw = TextEncoder(tokenizer_file(name)), random.Random(8)
    names = ["".join(draw.choices("abcdeéößÄйжÉ", k=12)) for _ in range(500)]  # made-up words
    texts = [" ".join(w + draw.choice(["", ".", ",", "!?", "$$$", "...)", ";"]) for w in draw.sample(names, 200)) for _ in range(40)]
    for text, ids in zip(texts, coder.encode(texts[:20]) + coder.encode(texts[20:])):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(coder.known) < len(names) + len(texts) + 10  # words that begin a text, and signs, count apart


@pytest.mark.parametrize("count", [0, 1, 1023, 1024, 1025, 5000])
def test_coded_integers_come_back(count):
    draw = np.random.default_rng(count)
    for top in (1, 2, 1000, 1 << 17, 1 << 33, (1 << 64) - 1):
        values = draw.integers(0, top, count, np.uint64, endpoint=True)
        values[draw.random(count) < 0.3] = 0
        assert (decode_ids(*encode_ids(values), count) == values).all()


def test_token_files_hold_all_documents_in_order(spark):
    docs, folder = odd_documents(spark), new_folder(spark, "test-files")
    write_token_files(docs, folder, tokenizer_file(BYTES))
    ids = {r["doc_id"]: r for r in read_token_ids(spark, folder).collect()}
    sums = {r["doc_id"]: r for r in read_token_checksums(spark, folder).collect()}
    start = 0
    for doc_id, text in sorted(texts_of(docs).items()):
        expected = plain_ids(BYTES, text) + [0]
        assert (ids[doc_id]["ids"], ids[doc_id]["start"]) == (expected, start)
        assert sums[doc_id]["ids_crc32"] == zlib.crc32(np.array(expected, "<u4").tobytes())
        start += len(expected)


def test_documents_without_an_id_are_in_the_files(spark):
    docs, folder = spark.createDataFrame([(None, "a b"), (None, None), (2, "c")], "doc_id long, text string"), new_folder(spark, "test-files")
    write_token_files(docs, folder, tokenizer_file(BYTES))
    rows = sorted(read_token_ids(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, None, 2] and rows[-1]["start"] == sum(r["n_tokens"] for r in rows[:-1])


def test_packed_pieces_make_up_the_documents(spark):
    docs = odd_documents(spark)
    packed = pack_pieces(staged(token_pieces(docs, tokenizer_file(WORDS), 1, 256, with_ids=True), "test-pieces"), 256)
    pieces = packed.orderBy("doc_id", "start").collect()
    for doc_id, text in texts_of(docs).items():
        own = [p for p in pieces if p["doc_id"] == doc_id]
        assert [i for p in own for i in p["ids"]] == plain_ids(WORDS, text) + [1]
    sequences = {r["sequence_id"]: r["ids"] for r in padded_sequences(packed, 0, 256).collect()}
    for sequence, ids in sequences.items():
        own = sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"])
        joined = [i for p in own for i in p["ids"]]
        assert ids[: len(joined)] == joined and len(joined) <= 256
        assert len(ids) == 256 or len(ids) == len(joined) and len(joined).bit_count() == 1
        assert [p["offset"] for p in own] == np.cumsum([0] + [p["length"] for p in own])[:-1].tolist()


def test_patterns_cover_the_demand_with_little_waste():
    demand = np.random.default_rng(1).integers(0, 400, 64) // np.arange(1, 65)  # long items are rarer
    chosen = choose_patterns(demand)
    assert (sum(times * counts for times, counts in chosen) == demand).all()
    lengths = np.arange(1, 65)
    assert max(int(counts @ lengths) for _, counts in chosen) <= 64
    assert sum(times for times, _ in chosen) <= 1.01 * (demand @ lengths) / 64 + 2
    value, counts = best_pattern(np.array([1.0, 2.5, 3.0, 0, 0]), 5)
    assert value == 6.0 and counts.tolist() == [1, 2, 0, 0, 0]


def test_empty_tables(spark):
    assert pack_documents(no_documents(spark), tokenizer_file(WORDS)).count() == 0
    folder = new_folder(spark, "test-files")
    write_token_files(no_documents(spark), folder, tokenizer_file(BYTES))
    assert read_token_ids(spark, folder).count() == 0
