"""Scoring texts with a log-bilinear language model trained on the corpus.

The model predicts each word from the words before it. Every word seen often
enough has vectors of its own, so the vocabulary grows with the corpus; rarer
words are grouped by their ending, and within such a group a word has its
smoothed share of the counts. Context vectors, scaled position by position, are
summed and multiplied first with the vectors of classes of words, then with
those of the words in the class. Training uses noise-contrastive estimation at
both levels; scoring normalises over all classes and over the words of a class,
so the chances of all words sum to one.

Word counts cover every training document. Each task trains on its own
documents, and the results are averaged by the tokens they saw.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm.shared import staged, texts
from gambit.sources.tables import read_table

END = b"\n"  # the token that closes a document; no word can contain it
SMOOTHING = 0.1
OWN_VECTORS_FROM = 100  # occurrences in the training documents
ENDINGS = 128  # groups of the rarer words
KNOWN_WORDS = 400_000  # words whose counts every task gets, at most
COUNTED_AT_ONCE = 500_000  # distinct words a task counts before passing them on
CONTEXT, WIDTH, NOISE, NOISE_IN_CLASS = 4, 16, 32, 8
TRAINED_AT_ONCE, SCORED_AT_ONCE = 2048, 1 << 17
GROUPED, COMPARED_AT_ONCE = 16, 512  # rows that meet their noise, or all choices, in one product
AVERAGED_AT_ONCE = 1 << 14  # parameters per row on their way to the averages


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def held_out() -> Column:
    """A tenth of the documents, by a checksum of the id written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0


def split_words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of a batch of texts (A-Z lower-cased), which of them
    each token is, and where each text's tokens start. The end of a text counts
    as its last word."""
    lower = pc.ascii_trim_whitespace(pc.ascii_lower(batch.column("text").cast(pa.string(), safe=False)))
    # A blank at the end leaves an empty word there; a text without words has this one already.
    blank = pc.if_else(pc.equal(pc.binary_length(lower), 0), "", " ")
    lists = pc.ascii_split_whitespace(pc.binary_join_element_wise(lower, blank, ""))
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary.cast(pa.binary())
    distinct = pc.if_else(pc.equal(pc.binary_length(distinct), 0), pa.scalar(END, pa.binary()), distinct)
    lengths = pc.list_value_length(lists).to_numpy()
    return distinct, words.indices.to_numpy(), np.cumsum(lengths) - lengths


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (bytes, A-Z lower-cased) and ``count``, document ends included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0

        def counted() -> pa.Table:
            sums = pa.concat_tables(parts).group_by("word").aggregate([("count", "sum")])
            return sums.select(["word", "count_sum"]).rename_columns(["word", "count"])

        for batch in batches:
            if batch.num_rows:
                words, tokens, _ = split_words(batch)
                parts.append(pa.table({"word": words, "count": np.bincount(tokens, minlength=len(words))}))
                rows += len(words)
            if rows > 2 * COUNTED_AT_ONCE:
                parts = [counted()]
                rows = parts[0].num_rows
                if rows > COUNTED_AT_ONCE:
                    yield from parts[0].to_batches()
                    parts, rows = [], 0
        if parts:
            yield from counted().to_batches()

    partial = texts(docs).mapInArrow(run, "word binary, count long")
    return partial.groupBy("word").agg(F.sum("count").alias("count")).where("count > 0")


class Vocabulary:
    """What scoring needs of the counts: totals, the counts of the most
    frequent words, and the units the model predicts. A unit is a word with
    vectors of its own or all other words of one ending; ``mass`` holds their
    smoothed counts, the document end first."""

    def __init__(self, counts: DataFrame):
        is_end = F.col("word") == F.lit(bytearray(END))
        self.tokens, self.types = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("word")).first()
        band = F.floor(F.log2("count") * 8).cast("int")
        least, held = 1 << 30, 0
        for row in sorted(counts.groupBy(band.alias("band")).count().collect(), reverse=True):  # at most 8 * 64 bands
            held += row["count"]
            if held > KNOWN_WORDS:
                break
            least = row["band"]
        top = counts.where((band >= least) | is_end).toArrow()
        known = sorted(zip(top["word"].to_pylist(), top["count"].to_pylist()), key=lambda x: (x[0] != END, -x[1], x[0]))
        self.words = pa.array([word for word, _ in known], pa.binary())
        self.logs = np.log10(np.array([n for _, n in known] + [0.0]) + SMOOTHING)
        own = [n for word, n in known if n >= OWN_VECTORS_FROM or word == END]
        rare = counts.where(~(((band >= least) & (F.col("count") >= OWN_VECTORS_FROM)) | is_end))
        by_ending = F.crc32(F.substring("word", -3, 3)) % ENDINGS
        self.mass = np.array(own + [0.0] * ENDINGS) + SMOOTHING
        for row in rare.groupBy(by_ending.alias("ending")).agg(F.sum("count").alias("n"), F.count("word").alias("v")).collect():
            self.mass[len(own) + row["ending"]] += row["n"] + SMOOTHING * row["v"]
        self.first_ending = len(own)
        self.units = np.array([i if i < len(own) else len(own) + ending(w) for i, (w, _) in enumerate(known)] + [0], np.int32)


def encode_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each document's ``units`` (four bytes per token), the sums over its known words, and its other words with their counts in the document."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema(
        [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("units", pa.binary()), ("n_known", pa.int64()), ("logs", pa.float64())]
        + [("words", pa.list_(pa.binary())), ("times", pa.list_(pa.int64()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            words, tokens, starts = split_words(batch)
            place = np.full(len(words) + 1, -1)  # the last entry takes the known words that do not occur
            place[pc.fill_null(pc.index_in(known.words, words), len(words)).to_numpy()] = np.arange(len(known.words))
            place = place[:-1]
            units, other = known.units[place], np.flatnonzero(place < 0)
            units[other] = [known.first_ending + ending(w) for w in words.take(pa.array(other)).to_pylist()]
            seen = place >= 0
            logs = np.add.reduceat(np.where(seen, known.logs[place], 0.0)[tokens], starts)
            n_known = np.add.reduceat(seen[tokens].astype(np.int64), starts)
            rare = np.flatnonzero(~seen[tokens])
            document = np.searchsorted(starts, rare, side="right") - 1
            pairs, times = np.unique(document * len(words) + tokens[rare], return_counts=True)
            cuts = pa.array(np.searchsorted(pairs, np.arange(len(starts) + 1) * len(words)), pa.int32())
            raw, ends = units[tokens].tobytes(), np.append(starts[1:], len(tokens))
            coded = [raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
            lists = [pa.ListArray.from_arrays(cuts, x) for x in (words.take(pa.array(pairs % len(words))), pa.array(times, pa.int64()))]
            arrays = [pa.array(coded, pa.binary()), pa.array(n_known), pa.array(logs), *lists]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *arrays], schema=schema)

    columns = "doc_id long, held_out boolean, units binary, n_known long, logs double, words array<binary>, times array<long>"
    return texts(docs, held_out().alias("held_out")).mapInArrow(run, columns)


def contexts(texts_units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of the texts, and the ``CONTEXT`` units before each; before
    a text's start stand end tokens (unit 0)."""
    gap = bytes(4 * CONTEXT)
    joined = np.frombuffer(gap + gap.join(texts_units), np.int32)
    lengths = np.array([len(t) // 4 for t in texts_units])
    starts = np.cumsum(lengths + CONTEXT) - lengths
    place = np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return joined[place], joined[place[:, None] - np.arange(1, CONTEXT + 1)]


class Level:
    """Vectors and biases of things to choose from: the classes, or the units
    within them. ``shares`` are their chances by the counts."""

    def __init__(self, shares: np.ndarray, noise: int, spread: float, random: np.random.Generator):
        self.bias = np.log(shares).astype(np.float32)
        self.noise_log = self.bias + np.float32(math.log(noise))
        self.vectors = random.normal(0, spread, (len(shares), WIDTH)).astype(np.float32)
        self.squares = [np.full_like(p, 1e-6) for p in (self.vectors, self.bias)]
        self.number = np.zeros(len(shares), np.int64)

    def wanted(self, places: np.ndarray, predicted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How much likelier the true choices should get, and their vectors."""
        vectors = self.vectors.take(places, 0)
        return 1 / (1 + np.exp(np.einsum("bd,bd->b", predicted, vectors) + (self.bias.take(places) - self.noise_log.take(places)))), vectors

    def unwanted(self, places: np.ndarray, predicted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for noise, which all rows of ``predicted`` share. Both may
        have a first axis of groups with noise of their own."""
        vectors = self.vectors.take(places, 0)
        scores = predicted @ vectors.swapaxes(-1, -2)
        scores += (self.bias.take(places) - self.noise_log.take(places))[..., None, :]
        np.exp(np.negative(scores, out=scores), out=scores)
        scores += 1
        return np.divide(-1, scores, out=scores), vectors

    def learn(self, places: np.ndarray, steps: np.ndarray, bias_steps: np.ndarray, rows: int, rate: float) -> None:
        found, own = _numbered(places, self.number)
        _move(self.vectors, self.squares[0], found, _summed(steps, own, len(found)), rows, rate)
        _move(self.bias, self.squares[1], found, np.bincount(own, bias_steps), rows, rate)

    def with_bias(self) -> np.ndarray:
        """Vectors with the bias as one more component, one column for each choice."""
        return np.vstack([self.vectors.T, self.bias])


class LogBilinearModel:
    """Context vectors, their scale by position, and two levels of choice: a
    class of units, then a unit of the class. Classes are runs of units with
    about equal sums of square roots of ``mass``; there are about as many as
    the root of the number of units, so both levels stay small."""

    def __init__(self, mass: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        reached = np.cumsum(np.sqrt(mass))
        cut = ((reached - np.sqrt(mass) / 2) / reached[-1] * math.isqrt(len(mass))).astype(np.int64)
        self.class_of = np.unique(cut, return_inverse=True)[1]
        self.starts = np.searchsorted(self.class_of, np.arange(self.class_of[-1] + 2))
        class_mass = np.bincount(self.class_of, mass)
        self.unit_ends, self.class_ends = np.cumsum(mass), np.cumsum(class_mass)
        self.several = np.diff(self.starts) > 1  # classes with something to choose from
        self.low, self.high = np.append(0.0, self.unit_ends)[self.starts[:-1]], self.unit_ends[self.starts[1:] - 1]
        self.context = random.normal(0, 0.1, (len(mass), WIDTH)).astype(np.float32)
        self.scale = np.full((CONTEXT, WIDTH), 1 / CONTEXT, np.float32)
        self.squares = [np.full_like(p, 1e-6) for p in (self.context, self.scale)]
        self.number = np.zeros(len(mass), np.int64)
        self.classes = Level(class_mass / class_mass.sum(), NOISE, 0.1, random)
        self.units = Level(mass / class_mass[self.class_of], NOISE_IN_CLASS, 0.0, random)

    def parameters(self) -> list[np.ndarray]:
        return [self.context, self.scale, self.classes.vectors, self.classes.bias, self.units.vectors, self.units.bias]

    def train(self, tokens: np.ndarray, before: np.ndarray, random: np.random.Generator, rate: float = 0.2) -> None:
        """One pass of noise-contrastive estimation in random order. Each step
        takes its rows in the order of their units, hence class by class."""
        order = random.permutation(len(tokens))
        for at in range(0, len(order), TRAINED_AT_ONCE):
            rows = order[at : at + TRAINED_AT_ONCE]
            rows = rows[np.argsort(tokens[rows])]
            self._step(tokens[rows], before.take(rows, 0), random, rate)

    def _predicted(self, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.context.take(before, 0)
        return np.einsum("bnd,nd->bd", vectors, self.scale), vectors

    def _step(self, target: np.ndarray, before: np.ndarray, random: np.random.Generator, rate: float) -> None:
        rows, own = len(target), self.class_of[target]
        predicted, vectors = self._predicted(before)
        found, first = _runs(own)

        drawn = _drawn(self.class_ends, random.random(NOISE) * self.class_ends[-1])
        up, wanted = self.classes.wanted(own, predicted)
        down, unwanted = self.classes.unwanted(drawn, predicted)
        back = up[:, None] * wanted + down @ unwanted
        class_steps = np.append(own, drawn), np.concatenate([up[:, None] * predicted, down.T @ predicted]), np.append(up, down.sum(axis=0))

        up, wanted = self.units.wanted(target, predicted)
        up[~self.several[own]] = 0
        back += up[:, None] * wanted
        wanted_steps = up[:, None] * predicted
        # Rows of a class share their noise. They are compared with it in groups of equal size, the last one filled up.
        low, high = self.low[found], self.high[found]
        several, points = self.several[found], np.zeros((len(found), NOISE_IN_CLASS))
        points[several] = random.random((several.sum(), NOISE_IN_CLASS))
        drawn = _drawn(self.unit_ends, low[:, None] + points * (high - low)[:, None])
        drawn = drawn.clip(self.starts[found][:, None], self.starts[found + 1][:, None] - 1)
        sizes = np.diff(np.append(first, rows))
        groups = -(-sizes // GROUPED)
        begins = np.cumsum(groups) - groups
        place = np.arange(rows) + np.repeat(begins * GROUPED - first, sizes)
        grouped = np.zeros((groups.sum() * GROUPED, WIDTH), np.float32)
        grouped[place] = predicted
        grouped = grouped.reshape(-1, GROUPED, WIDTH)
        noise = np.repeat(drawn, groups, axis=0)
        down, unwanted = self.units.unwanted(noise, grouped)
        real = np.zeros(groups.sum() * GROUPED, np.float32)
        real[place] = self.several[own]
        down *= real.reshape(-1, GROUPED, 1)
        back += (down @ unwanted).reshape(-1, WIDTH)[place]
        noise_steps = (down.swapaxes(1, 2) @ grouped).reshape(-1, WIDTH)
        unit_steps = np.append(target, noise), np.concatenate([wanted_steps, noise_steps]), np.append(up, down.sum(axis=1))

        self.classes.learn(*class_steps, rows, rate)
        self.units.learn(*unit_steps, rows, rate)
        scale_step = np.einsum("bnd,bd->nd", vectors, back)
        for i in range(CONTEXT):
            places, own = _numbered(before[:, i], self.number)
            _move(self.context, self.squares[0], places, _summed(back * self.scale[i], own, len(places)), rows, rate)
        _move(self.scale, self.squares[1], np.arange(CONTEXT), scale_step, rows, rate)

    def log10_chances(self, tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each token's unit."""
        out, classes, units = np.empty(len(tokens)), self.classes.with_bias(), self.units.with_bias()
        for at in range(0, len(tokens), SCORED_AT_ONCE):
            order = np.argsort(tokens[at : at + SCORED_AT_ONCE])
            target = tokens[at + order]
            own = self.class_of[target]
            predicted, chances = np.ones((len(order), WIDTH + 1), np.float32), np.empty(len(order))
            for i in range(0, len(order), COMPARED_AT_ONCE):
                rows = slice(i, i + COMPARED_AT_ONCE)
                predicted[rows, :WIDTH] = self._predicted(before.take(at + order[rows], 0))[0]
                chances[rows] = _log_softmax(predicted[rows], classes, own[rows])
            found, first = _runs(own)
            for c, start, end in zip(found.tolist(), first.tolist(), [*first[1:].tolist(), len(own)]):
                low, high = self.starts[c], self.starts[c + 1]
                for i in range(start, end if high - low > 1 else start, COMPARED_AT_ONCE):
                    rows = slice(i, min(i + COMPARED_AT_ONCE, end))
                    chances[rows] += _log_softmax(predicted[rows], units[:, low:high], target[rows] - low)
            out[at + order] = chances
        return out / math.log(10)


def _drawn(ends: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.searchsorted(ends, points, side="right").clip(0, len(ends) - 1)


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of an ordered array, and where each starts."""
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[starts], starts


def _numbered(places: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places, and which of them each one is. ``number`` is room for one entry per possible place."""
    found = _runs(np.sort(places))[0]
    number[found] = np.arange(len(found))
    return found, number.take(places)


def _summed(steps: np.ndarray, own: np.ndarray, count: int) -> np.ndarray:
    """The sum of the rows that ``own`` gives to each of ``count`` places."""
    cells = own[:, None] * WIDTH + np.arange(WIDTH)
    return np.bincount(cells.ravel(), steps.ravel(), count * WIDTH).reshape(-1, WIDTH)


def _log_softmax(predicted: np.ndarray, choices: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log chance of each row's chosen column, over all columns of ``choices``."""
    scores, ones = predicted @ choices, np.ones(choices.shape[1], np.float32)
    own, shift = scores[np.arange(len(scores)), chosen].astype(np.float64), np.zeros(len(scores))
    with np.errstate(over="ignore"):
        sums = np.exp(scores, out=scores) @ ones
    far = np.flatnonzero(~((sums > 1e-20) & (sums < 1e30)))
    if len(far):  # beyond what 32 bits hold: shift these rows by their highest score
        scores = predicted[far] @ choices
        highest = scores.max(axis=1)
        sums[far], shift[far] = np.exp(scores - highest[:, None]) @ ones, highest
    return own - shift - np.log(sums)


def _move(parameter: np.ndarray, squares: np.ndarray, places: np.ndarray, steps: np.ndarray, rows: int, rate: float) -> None:
    """Move each place by its summed steps, less far the more it has moved."""
    step = (steps / rows).astype(np.float32)
    square = squares.take(places, 0)
    square += step * step
    squares[places] = square
    step *= rate
    step /= np.sqrt(square, out=square)
    step += parameter.take(places, 0)
    parameter[places] = step


PARTS_SCHEMA = "part int, weight double, parameters binary"
PARTS = pa.schema([("part", pa.int32()), ("weight", pa.float64()), ("parameters", pa.binary())])


def train_by_task(encoded: DataFrame, mass: np.ndarray) -> DataFrame:
    """Train a model on every row of ``units`` in each task, and return its
    parameters in parts, with the tokens it saw as their weight. There are no
    more tasks than run at once, so that the parameters to average do not
    multiply with the corpus."""
    shared = encoded.sparkSession.sparkContext.broadcast(mass)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, random, seen = LogBilinearModel(shared.value), np.random.default_rng(11), 0
        for batch in batches:
            if batch.num_rows:
                tokens, before = contexts(batch.column("units").to_pylist())
                model.train(tokens, before, random)
                seen += len(tokens)
        if seen:
            flat = np.concatenate([p.ravel() for p in model.parameters()])
            for part, at in enumerate(range(0, len(flat), AVERAGED_AT_ONCE)):
                yield pa.RecordBatch.from_pylist([{"part": part, "weight": float(seen), "parameters": flat[at : at + AVERAGED_AT_ONCE].tobytes()}], schema=PARTS)

    return encoded.select("units").coalesce(encoded.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, PARTS_SCHEMA)


def train_model(encoded: DataFrame, mass: np.ndarray) -> LogBilinearModel:
    """The average of the models that the tasks trained, weighted by the tokens
    they saw. It is made where the rows of a part meet, and only the averages
    reach the driver."""

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, seen = {}, Counter()
        for row in (r for b in batches for r in b.to_pylist()):
            part, weight = row["part"], row["weight"]
            sums[part] = sums.get(part, 0.0) + weight * np.frombuffer(row["parameters"], np.float32).astype(np.float64)
            seen[part] += weight
        for part, total in sums.items():
            yield pa.RecordBatch.from_pylist([{"part": part, "weight": seen[part], "parameters": (total / seen[part]).astype(np.float32).tobytes()}], schema=PARTS)

    parts = train_by_task(encoded, mass).repartition("part").mapInArrow(average, PARTS_SCHEMA).toArrow().sort_by("part")
    model = LogBilinearModel(mass)
    if parts.num_rows:
        flat, at = np.frombuffer(b"".join(parts["parameters"].to_pylist()), np.float32), 0
        for parameter in model.parameters():
            parameter[...] = flat[at : at + parameter.size].reshape(parameter.shape)
            at += parameter.size
    return model


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed word counts alone) and ``score`` (by the model) of every document.

    Training leaves out the tenth of the documents that ``held_out`` marks. A
    null or empty text has its end token only."""
    counts = staged(count_words(docs.where(~held_out())), "word-counts")
    vocabulary = Vocabulary(counts)
    encoded = staged(encode_words(docs, vocabulary), "encoded")
    model = train_model(encoded.where("not held_out"), vocabulary.mass)
    shared = docs.sparkSession.sparkContext.broadcast((model, -np.log10(vocabulary.mass)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, within = shared.value  # within turns a unit's chance into a word's, but for log10(count + SMOOTHING)
        for batch in batches:
            if batch.num_rows:
                own = batch.column("units").to_pylist()
                tokens, before = contexts(own)
                chances = model.log10_chances(tokens, before) + within[tokens]
                starts = np.cumsum([0, *(len(u) // 4 for u in own[:-1])])
                sums = pa.array(np.add.reduceat(chances, starts))
                lengths = pa.array([len(u) // 4 for u in own], pa.int64())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lengths, sums], [*kept, "n_tokens", "chances"])

    kept = ["row", "doc_id", "held_out", "n_known", "logs"]
    numbered = encoded.withColumn("row", F.monotonically_increasing_id())
    scored = numbered.select(*kept, "units").mapInArrow(
        run, "row long, doc_id long, held_out boolean, n_known long, logs double, n_tokens long, chances double"
    )
    rare = numbered.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    log = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
    seen = F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0)
    rare = rare.join(counts, "word", "left").groupBy("row").agg(F.sum(F.col("times") * log).alias("rare_logs"), F.sum(seen).alias("rare_known"))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    whole = float(np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.types + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(vocabulary.tokens)).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * whole).alias("base_score"),
        (logs + F.col("chances")).alias("score"),
    )


def documents_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(read_table(spark, data_dir, "documents"))
