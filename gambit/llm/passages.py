"""Removing passages that repeat across documents, word by word.

The shortest passage compared is a run of eight words. Every such run is
hashed, wherever it starts, equal hashes are grouped over the whole corpus, and
the words of all but the earliest occurrence go. A longer passage is a chain of
such runs, so it goes from its first word to its last, with or without
punctuation, line ends or neighbours that repeat as well.

Texts without blanks between words are compared character by character, and
more of them are needed. Character offsets refer to the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm.long_matches import united
from gambit.llm.shared import kept_by_worker, parallelism, staged, text_key, texts
from gambit.sources.tables import read_table

MIN_WORDS = 8
CHUNK_CHARACTERS = 4 << 20  # text whose repeats a task settles by itself
PART_CHARACTERS = 1 << 19  # text hashed in one step; only a longer document takes more
# Scripts without blanks between words, by the characters that count as a word.
UNSPACED = {
    2: [(0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)],
    4: [(0x0E00, 0x0EFF), (0x0F00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0xA9E0, 0xA9FF), (0xAA60, 0xAADF)],
}
_BASE = 0x9E3779B97F4A7C13
_DOC = np.dtype([("unnamed", "<i8"), ("id", "<i8"), ("key", "<i8"), ("runs", "<i8")])
_SPAN = np.dtype([("start", "<u4"), ("end", "<u4")])
_GONE = np.dtype([("unnamed", "u1"), ("id", "<i8"), ("key", "<i8"), ("start", "<u4"), ("end", "<u4")])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _character_table() -> tuple[np.ndarray, np.ndarray]:
    """For each code point a number, the same for both cases and 0 for white
    space, and its kind: 0 for white space, 1 in words between blanks, else how
    many such characters count as a word."""
    lower, kind = np.arange(0x110000, dtype=np.uint64), np.ones(0x110000, np.uint8)
    for code in range(0x20000):  # no letter beyond has two cases
        small = chr(code).lower()
        lower[code] = ord(small) if len(small) == 1 else code
        kind[code] = not chr(code).isspace()
    for count, scripts in UNSPACED.items():
        for first, last in scripts:
            kind[first : last + 1] = count
    return np.where(kind > 0, _mixed((lower + np.uint64(1)) * np.uint64(_BASE)), np.uint64(0)), kind


def _characters() -> tuple[np.ndarray, np.ndarray]:
    return kept_by_worker("characters", _character_table)


def _hashed(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the values from each start to its end."""
    power, undo = (np.cumprod(np.append(np.uint64(1), np.full(len(values), b, np.uint64))) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.append(np.uint64(0), np.cumsum(values * power[:-1]))
    return _mixed((sums[end] - sums[start]) * undo[start])


def split_words(bodies: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The code points of all texts, a line end after each; where each text
    starts in them; where each word starts; and the first word of each text,
    with the number of words at the end."""
    codes = np.frombuffer("\n".join([*bodies, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    kind = _characters()[1][codes]
    new = kind > 0
    new[1:] &= (kind[1:] > 1) | (kind[:-1] != 1)
    begins = np.cumsum([0, *(len(b) + 1 for b in bodies)])
    starts = np.flatnonzero(new)
    return codes, begins[:-1], starts, np.searchsorted(starts, begins)


def word_runs(bodies: list[str], min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every run of words worth comparing, in order: its hash, its text, its
    first word there, and its length. The hash's last two bits tell the length.

    A run has ``min_words`` words; with characters of unspaced scripts in it,
    as many times more as such characters count as a word."""
    number, kinds = _characters()
    codes, _, starts, firsts = split_words(bodies)
    words = _hashed(number[codes], starts, np.append(starts[1:], len(codes))[: len(starts)])
    own, kind = np.repeat(np.arange(len(bodies)), np.diff(firsts)), kinds[codes[starts]]
    found = []
    for level in range(3):
        size = min_words << level
        if len(words) < size or not (kind == 1 << level).any():
            continue
        at = np.flatnonzero(own[size - 1 :] == own[: len(own) - size + 1])
        if kind.max() > 1:
            same, wider = (np.append(0, np.cumsum(k)) for k in (kind == 1 << level, kind > 1 << level))
            at = at[(same[at + size] > same[at]) & (wider[at + size] == wider[at])]
        found.append((_hashed(words, at, at + size) & ~np.uint64(3) | np.uint64(level), at))
    if not found:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    hashes, at = (np.concatenate(c) for c in zip(*found))
    if len(found) > 1:
        order = np.argsort(at, kind="stable")
        hashes, at = hashes[order], at[order]
    return hashes, own[at], at - firsts[own[at]], _length(hashes, min_words)


def _runs_by_part(bodies: list[str], min_words: int) -> tuple[np.ndarray, ...]:
    """``word_runs`` of many texts, hashed a bounded part at a time."""
    ends = np.cumsum([len(b) + 1 for b in bodies])
    cuts = [0, *(np.flatnonzero(np.diff(ends // PART_CHARACTERS)) + 1).tolist(), len(bodies)]
    found = []
    for start, end in zip(cuts, cuts[1:]):
        hashes, own, word, length = word_runs(bodies[start:end], min_words)
        found.append((hashes, own + start, word, length))
    return tuple(np.concatenate(c) for c in zip(*found))


def _length(hashes: np.ndarray, min_words: int) -> np.ndarray:
    return min_words << (hashes & np.uint64(3)).astype(np.int64)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed byte column by byte column."""
    columns = np.ascontiguousarray(numbers.view("u1").reshape(-1, numbers.itemsize).T)
    return pa.Codec("zstd", compression_level=1).compress(columns.tobytes(), asbytes=True)


def _unpacked(payload: bytes, count: int, kind: np.dtype | str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    columns = np.frombuffer(pa.Codec("zstd").decompress(payload, count * size, asbytes=True), "u1")
    return np.ascontiguousarray(columns.reshape(size, -1).T).view(kind).ravel()


def _numbered(docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of each document, in order, and the number of every row's
    document. Rows with the same id and text are the same document."""
    order = np.lexsort((docs["key"], docs["id"], docs["unnamed"]))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for name in ("unnamed", "id", "key"):
        new[1:] |= np.diff(docs[name][order]) != 0
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def _sent_back(docs: np.ndarray, own: np.ndarray, start: np.ndarray, end: np.ndarray, buckets: int) -> list[dict]:
    """Spans of words to go, packed for the task that gathers each document's."""
    own, start, end = united(own, start, end)
    gone = np.empty(len(own), _GONE)
    for name in ("unnamed", "id", "key"):
        gone[name] = docs[name][own]
    gone["start"], gone["end"] = start, end
    bucket = _bucket(_mixed(gone["id"].view("<u8") * np.uint64(_BASE) + gone["key"].view("<u8")), buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    parts = ((b, gone[order[cuts[b] : cuts[b + 1]]]) for b in np.flatnonzero(np.diff(cuts)))
    return [{"bucket": int(b), "count": len(part), "gone": _packed(part)} for b, part in parts]


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def repeated_words(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` and ``spans`` (pairs of word numbers, ascending)
    of the words in runs that also stand earlier: in a document with a smaller
    ``doc_id``, or before in the same document."""
    buckets = parallelism(docs.sparkSession)
    back = pa.schema([("bucket", pa.int32()), ("count", pa.int64()), ("gone", pa.binary())])
    dealt = pa.schema([*back, ("docs", pa.binary()), ("words", pa.binary()), ("hashes", pa.binary())])
    spans = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("spans", pa.binary())])

    def index(chunk: dict[tuple, str]) -> pa.RecordBatch:
        ordered = sorted(chunk)
        table = np.array([(*doc, 0) for doc in ordered], _DOC)
        hashes, own, word, length = _runs_by_part([chunk[doc] for doc in ordered], min_words)
        # What repeats within the chunk is settled here, so a passage of many
        # documents leaves one entry per chunk.
        order = np.argsort(hashes, kind="stable")
        new = np.append(True, hashes[order][1:] != hashes[order][:-1])[: len(order)]
        later, first = order[~new], order[np.flatnonzero(new)[np.cumsum(new) - 1]][~new]
        # A run that overlaps its own first occurrence leaves that one whole.
        start = np.where(own[later] == own[first], np.maximum(word[later], word[first] + length[first]), word[later])
        rows = _sent_back(table, own[later], start, word[later] + length[later], buckets)
        kept = np.sort(order[new])
        bucket = _bucket(hashes[kept], buckets)
        kept = kept[np.argsort(bucket, kind="stable")]
        cuts = np.cumsum(np.append(0, np.bincount(bucket, minlength=buckets)))
        for b in np.flatnonzero(np.diff(cuts)):
            part = kept[cuts[b] : cuts[b + 1]]
            runs = np.bincount(own[part], minlength=len(table))
            held = table[runs > 0]
            held["runs"] = runs[runs > 0]
            words = np.diff(word[part].astype("<u4"), prepend=np.uint32(0))
            rows.append({"bucket": int(b), "count": len(held), "docs": _packed(held), "words": _packed(words), "hashes": hashes[part].tobytes()})
        return pa.RecordBatch.from_pylist(rows, schema=dealt)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = {}, 0
        for batch in batches:
            for doc_id, key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text"))):
                chunk[doc_id is None, doc_id or 0, key] = text
                size += len(text)
                if size >= CHUNK_CHARACTERS:
                    yield index(chunk)
                    chunk, size = {}, 0
        if chunk:
            yield index(chunk)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, words, hashes = [np.zeros(0, _DOC)], [np.zeros(0, "<u4")], [np.zeros(0, "<u8")]
        for batch in batches:
            yield batch.filter(pc.is_valid(batch.column("gone"))).select(back.names)
            for row in batch.filter(pc.is_null(batch.column("gone"))).to_pylist():
                hashes.append(np.frombuffer(row["hashes"], "<u8"))
                words.append(np.cumsum(_unpacked(row["words"], len(hashes[-1]), "<u4"), dtype="<u4"))
                tables.append(_unpacked(row["docs"], row["count"], _DOC))
        table, hashes = np.concatenate(tables), np.concatenate(hashes)
        if not len(hashes):
            return
        docs, number = _numbered(table)
        place = np.repeat(number, table["runs"]) << 32 | np.concatenate(words)
        by_hash = np.argsort(hashes)
        hashes, place = hashes[by_hash], place[by_hash]
        begins = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        first = np.repeat(np.minimum.reduceat(place, begins), np.diff(np.append(begins, len(hashes))))
        later = place > first
        start = place[later] & 0xFFFFFFFF
        rows = _sent_back(table[docs], place[later] >> 32, start, start + _length(hashes[later], min_words), buckets)
        yield pa.RecordBatch.from_pylist(rows, schema=back)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_unpacked(row["gone"], row["count"], _GONE) for batch in batches for row in batch.to_pylist()]
        gone = np.concatenate([np.zeros(0, _GONE), *parts])
        docs, number = _numbered(gone)
        own, start, end = united(number, gone["start"].astype(np.int64), gone["end"].astype(np.int64))
        pairs = np.empty(len(own), _SPAN)
        pairs["start"], pairs["end"] = start, end
        cuts = np.searchsorted(own, np.arange(len(docs) + 1))
        packed = [pairs[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        ids = pa.array(gone["id"][docs], mask=gone["unnamed"][docs] > 0)
        yield pa.RecordBatch.from_arrays([ids, pa.array(gone["key"][docs]), pa.array(packed, pa.binary())], schema=spans)

    plain = texts(docs, text_key()).withColumn("text", F.col("text").cast("string"))
    runs = plain.mapInArrow(split, "bucket int, count long, gone binary, docs binary, words binary, hashes binary")
    found = runs.repartitionById(buckets, F.col("bucket")).mapInArrow(search, "bucket int, count long, gone binary")
    return found.repartitionById(buckets, F.col("bucket")).mapInArrow(gather, "doc_id long, text_key long, spans binary")


def character_spans(bodies: list[str], word_spans: list[np.ndarray]) -> list[list[dict[str, int]]]:
    """Each text's spans of words as spans of characters, white space behind
    them included. A span that starts inside a line leaves the line its end."""
    _, begins, starts, firsts = split_words(bodies)
    found = []
    for i, (body, spans) in enumerate(zip(bodies, word_spans)):
        edges = np.append(starts[firsts[i] : firsts[i + 1]] - begins[i], len(body))
        edges[0] = 0
        found.append([])
        for start, end in zip(edges[spans["start"]].tolist(), edges[spans["end"]].tolist()):
            if start and body[start - 1] != "\n":
                line_end = body.find("\n", start + len(body[start:end].rstrip()), end)
                end = end if line_end < 0 else line_end
            found[-1].append({"start": start, "end": end})
    return found


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with repeated passages cut from ``text``, all other columns
    as they are, plus ``removed``: the cut spans in characters of the original
    text (empty where nothing was cut).

    A word goes if a run of ``min_words`` words over it also stands earlier,
    judged on the texts as they came in; case and white space do not count.
    A null text stays null; a text may become empty. Rows that share a
    ``doc_id`` are cut each by its own text; where the text is equal too, they
    are the same document and are cut alike. A null ``doc_id`` comes last."""
    span_lists = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, spans = batch.column("text").to_pylist(), batch.column("removed").to_pylist()
            removed = [[] for _ in bodies]
            rows = [i for i, s in enumerate(spans) if s]
            for i, gone in zip(rows, character_spans([bodies[i] for i in rows], [np.frombuffer(spans[i], _SPAN) for i in rows])):
                edges = [0, *(x for s in gone for x in (s["start"], s["end"])), len(bodies[i])]
                bodies[i], removed[i] = "".join(bodies[i][a:b] for a, b in zip(edges[::2], edges[1::2])), gone
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(bodies, pa.string()))
            yield batch.set_column(batch.schema.get_field_index("removed"), "removed", pa.array(removed, span_lists))

    spans = staged(repeated_words(docs, min_words), "repeated-words").toDF("__id", "__key", "__spans")
    kept = [c for c in docs.columns if c != "removed"]
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (text_key() == F.col("__key"))
    joined = docs.join(spans, same, "left").select(*kept, F.col("__spans").alias("removed"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return joined.mapInArrow(cut, joined.withColumn("removed", none).schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the passages cut that an earlier document has."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed", F.size("removed").alias("n_removed"))
