"""Grouping words that differ by one letter, by asymmetric chunks.

A word is cut into two chunks. One edit leaves a chunk whole, and moves it by
one place at most. So the shorter word of a pair is looked up by its two
chunks among the pieces of equal length that every other word has within one
place of them; the pairs that meet there are then compared in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.llm.shared import staged, texts

WORD = re.compile("[a-zÀ-ÿ]+")
COUNTED_AT_ONCE = 500_000  # different words a task holds before it sends them on


def word_counts(docs: DataFrame, min_letters: int = 1) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts. Words are runs of Latin
    letters; only A to Z are lower-cased. Null and empty texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            rows = [(w, n) for w, n in counts.items() if len(w) >= min_letters]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], ["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(WORD.findall(text.as_py().lower().decode()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    return texts(docs).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pieces(words: DataFrame, places: list[tuple[Column, int, Column | int, Column]]) -> DataFrame:
    """One row per word and place: the size of the word that a piece may be a
    chunk of, which chunk, and the piece itself, from its start and length."""
    piece = lambda start, length: F.substring("word", F.lit(start) + 1, length)
    rows = F.array(*(F.struct(s.alias("size"), F.lit(c).alias("chunk"), piece(at, n).alias("piece")) for s, c, at, n in places))
    return words.select("word", "n", F.explode(rows).alias("at")).select("word", "n", "at.*")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``other`` and ``other_n`` for all words (columns ``word``, distinct,
    and ``n``) that differ by exactly one inserted, deleted or replaced letter;
    each pair comes in both directions."""
    size = F.length("word")
    half, short = F.shiftright(size, 1), F.shiftright(size - 1, 1)
    chunks = [(size, 0, 0, half), (size, 1, half, size - half)]
    # where these stand in a word of the same size, and in one that has a letter more
    longer = [(size - 1, 0, 0, short), (size - 1, 1, short + 1, size - 1 - short)]
    a = _pieces(words, chunks).withColumnsRenamed({"word": "a", "n": "a_n"})
    b = _pieces(words, chunks + longer).withColumnsRenamed({"word": "b", "n": "b_n"})
    # a pair that keeps both chunks counts once, by the first
    begins = F.substring("a", F.lit(1), F.shiftright(F.length("a"), 1))
    once = (F.col("chunk") == 0) | ~F.col("b").startswith(begins)
    ordered = (F.length("b") > F.length("a")) | (F.col("a") < F.col("b"))
    met = a.join(b, ["size", "chunk", "piece"]).where(ordered & once & (F.levenshtein("a", "b", 1) == 1))
    near = staged(met.select("a", "a_n", "b", "b_n"), "near-words")
    columns = ["word", "other", "other_n"]
    return near.select("a", "b", "b_n").toDF(*columns).union(near.select("b", "a", "a_n").toDF(*columns))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its chain of forms ends. Each step doubles the
    length that is followed, and counts grow along a chain, so steps are few."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = staged(roots.join(after, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if not moved.where("moved").head(1):
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of at least ``min_letters`` letters that occurs ``min_count``
    times or more, with the spelling it is probably a variant of.

    ``n_near`` counts the words one letter away; ``form`` is the most frequent of
    these (ties: the first in code-point order) if it occurs ``ratio`` times as
    often, else null, and ``form_n`` its count; ``root`` is where the chain of
    forms ends, the word itself if it has none. Only ``text`` is read: other
    columns, repeated ids and null ids do not matter, repeated rows count each.
    Without such words the result is empty."""
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    counts = word_counts(docs, min_letters).where(F.col("n") >= min_count)
    words = staged(counts, "words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left")
    form = F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best.form"))
    found = staged(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form"), F.when(form.isNotNull(), -F.col("best.n")).alias("form_n")), "forms")
    rooted = found.join(_roots(found.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
