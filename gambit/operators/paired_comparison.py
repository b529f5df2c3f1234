"""Strengths of players from the results of games between pairs of them.

Every player has a number ``s``, and moving first is worth ``h`` to everyone.
The first player's expected points in a game are
``1 / (1 + exp(-(s_first - s_second + h)))``. The solution is the one point at
which each player's ``s`` equals its points less its expected points, and ``h``
the first players' points less their expected points. It exists for any set of
games, also for players who only won.

Newton's method finds it. Each of its linear systems has one unknown per player
and is solved by conjugate gradients. Players are dealt into blocks, and the
pairs who met into tiles, one for every two blocks. Tiles and blocks stay where
they are; a step sends each block's numbers to its tiles and the tiles' sums
back, as plain arrays. So neither players nor pairs pass through the driver or
move in a step; only a few totals return. The players' numbers are written
before each Newton step, so a lost executor costs no earlier one.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INNER_REDUCTION = 0.02  # how far a linear system is solved before the next Newton step
BLOCKS, PAIRS_PER_BLOCK = 4, 1 << 24  # at least so many blocks, and more for more pairs
PLACE_BITS = 33  # an id is the block's number, then the player's place in the block


def _stored(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _tile(a: int, b: int) -> int:
    low, high = min(a, b), max(a, b)
    return high * (high + 1) // 2 + low


def _joined(chunks: Iterable[tuple[bytes, ...]], types: list[type]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(column), kind) for column, kind in zip(zip(*chunks), types)]


def _tiles(pairs: DataFrame, blocks: int) -> RDD:
    """By number of the tile: its two blocks, the places in them of every two
    players who met, and their games, negative if the second block's player
    moved first."""
    schema = pa.schema([("low", pa.int64()), ("high", pa.int64()), *((c, pa.binary()) for c in ("a", "b", "games"))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, games = (batch.column(c).to_numpy() for c in ("a", "b", "games"))
            both = (a >> PLACE_BITS) * blocks + (b >> PLACE_BITS)
            for tile in np.unique(both).tolist():
                own, place = both == tile, (1 << PLACE_BITS) - 1
                columns = (a[own] & place).astype(np.int32), (b[own] & place).astype(np.int32), games[own].astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (tile // blocks, tile % blocks, *(c.tobytes() for c in columns))], schema=schema)

    chunks = pairs.mapInArrow(pack, "low long, high long, a binary, b binary, games binary").rdd
    by_tile = chunks.map(lambda r: (_tile(r.low, r.high), (r.low, r.high, r.a, r.b, r.games))).groupByKey(blocks * (blocks + 1) // 2)

    def whole(chunks: Iterable[tuple]) -> tuple:
        chunks = list(chunks)
        return *chunks[0][:2], *_joined([c[2:] for c in chunks], [np.int32, np.int32, np.float64])

    return by_tile.mapValues(whole)


def _blocks(players: DataFrame, blocks: int) -> RDD:
    """By number of the block: its players' points, and for a start the ``s``
    each would have if all opponents were average."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for block in np.unique(ids >> PLACE_BITS).tolist():
                own = ids >> PLACE_BITS == block
                columns = ids[own], *(batch.column(c).to_numpy()[own].astype(np.float64) for c in ("games", "points"))
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (block, *(c.tobytes() for c in columns))], ["block", "ids", "games", "points"])

    def whole(chunks: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
        ids, games, points = _joined(chunks, [np.int64, np.float64, np.float64])
        order = np.argsort(ids)
        games, points = games[order], points[order]
        s = np.zeros(len(ids))
        for _ in range(30):
            chance = 1 / (1 + np.exp(-s))
            s += np.clip((points - games * chance - s) / (1 + games * chance * (1 - chance)), -1, 1)
        return points, s

    chunks = players.select("id", "games", "points").mapInArrow(pack, "block long, ids binary, games binary, points binary").rdd
    return chunks.map(lambda r: (r.block, (r.ids, r.games, r.points))).groupByKey(blocks).mapValues(whole)


def _sent(numbers: RDD, blocks: int) -> RDD:
    """Each block's numbers, to every tile that may need them."""
    return numbers.flatMap(lambda b: [(_tile(b[0], other), b) for other in range(blocks)]).partitionBy(blocks * (blocks + 1) // 2)


def _returned(link: tuple, up: np.ndarray, down: np.ndarray, kind: type = np.float64) -> list[tuple[int, np.ndarray]]:
    """Sums per player of what a tile's pairs give to either side, by block."""
    low, high, a, b, *_, sizes = link
    sums = [(low, np.bincount(a, up, sizes[0])), (high, np.bincount(b, down, sizes[1]))]
    if low == high:
        sums = [(low, sums[0][1] + sums[1][1])]
    return [(block, total.astype(kind)) for block, total in sums]


def _weight(games: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return expected * (1 - expected / np.abs(games))


class _System:
    """The equations linearised at the players' numbers ``s`` (in ``numbers``,
    after their points) and the advantage ``h``; ``error`` is how far these miss
    the solution."""

    def __init__(self, tiles: RDD, numbers: RDD, h: float, first_points: float, blocks: int):
        self.h, self.blocks = h, blocks

        def met(found: tuple) -> Iterator[tuple]:
            for low, high, a, b, games in found[0]:
                s = dict(found[1])
                ahead = s[low][a] - s[high][b] + np.sign(games) * h
                yield low, high, a, b, games, np.abs(games) / (1 + np.exp(-ahead)), (len(s[low]), len(s[high]))

        def sums(link: tuple) -> list[tuple]:
            *_, games, expected, _ = link
            weight = _weight(games, expected)
            lead = float(np.where(games > 0, expected, -games - expected).sum()), float(weight.sum())
            missing = _returned(link, expected, np.abs(games) - expected)
            weights = _returned(link, weight, weight, np.float32)
            return [(block, (e, w, lead if i == 0 else (0.0, 0.0))) for i, ((block, e), (_, w)) in enumerate(zip(missing, weights))]

        def start(found: tuple) -> dict:
            ((points, s),), back = found[0], list(found[1])
            state = dict.fromkeys(("x", "u", "p", "q", "w"), np.zeros(len(s)))
            state |= {"points": points, "s": s, "r": points - sum(e for e, _, _ in back) - s, "diagonal": 1.0 + sum(w.astype(np.float64) for _, w, _ in back)}
            return state | {"totals": np.array([state["r"] @ state["r"], *np.sum([lead for *_, lead in back], axis=0)])}

        self.links = tiles.cogroup(_sent(numbers.mapValues(lambda v: v[1]), blocks), tiles.getNumPartitions()).flatMapValues(met)
        self.links.persist(StorageLevel.MEMORY_AND_DISK)
        self.state = numbers.cogroup(self.links.values().flatMap(sums).partitionBy(blocks), blocks).mapValues(start)
        rr, expected, weight = self._totals(3)
        self.lead = dict(diagonal=1 + weight, r=first_points - expected - h, x=0.0, u=0.0, p=0.0, q=0.0, w=0.0)
        self.error = math.hypot(math.sqrt(rr), self.lead["r"])

    def _totals(self, count: int) -> list[float]:
        self.state.persist(StorageLevel.MEMORY_AND_DISK)
        return sum(self.state.map(lambda b: b[1]["totals"]).collect(), np.zeros(count)).tolist()

    def _advance(self, along: float, keep: float) -> tuple[float, float, float]:
        """Move ``along`` the direction that keeps a part of the last one, and
        multiply the matrix with the new scaled residual ``u``. Returns the
        products u·r and u·w and the residual's length."""

        def move(v: dict) -> dict:
            p, q = v["u"] + keep * v["p"], v["w"] + keep * v["q"]
            r = v["r"] - along * q
            return v | {"p": p, "q": q, "x": v["x"] + along * p, "r": r, "u": r / v["diagonal"]}

        lead = self.lead
        lead |= move(lead)
        lead_u = lead["u"]

        def multiply(found: tuple) -> Iterator[tuple]:
            for link in found[0]:
                low, high, a, b, games, expected, _ = link
                u, turn = dict(found[1]), np.sign(games)
                change = _weight(games, expected) * (u[low][a].astype(np.float64) - u[high][b] + turn * lead_u)
                for i, (block, total) in enumerate(_returned(link, change, -change, np.float32)):
                    yield block, (total, 0.0 if i else float(turn @ change))

        def product(found: tuple) -> dict:
            (v,), back = found[0], list(found[1])
            u, r = v["u"], v["r"]
            w = u + sum(total.astype(np.float64) for total, _ in back)
            return v | {"w": w, "totals": np.array([u @ r, u @ w, r @ r, sum(lead for _, lead in back)])}

        before, moved = self.state, self.state.mapValues(move)
        sent = _sent(moved.mapValues(lambda v: v["u"].astype(np.float32)), self.blocks)
        back = self.links.cogroup(sent, self.links.getNumPartitions()).values().flatMap(multiply).partitionBy(self.blocks)
        self.state = moved.cogroup(back, self.blocks).mapValues(product)
        ur, uw, rr, around = self._totals(4)
        before.unpersist()
        lead["w"] = lead["u"] + around
        return ur + lead["u"] * lead["r"], uw + lead["u"] * lead["w"], math.hypot(math.sqrt(rr), lead["r"])

    def solve(self, target: float) -> None:
        """Conjugate gradients, scaled by the diagonal, until the residual is at
        most ``target`` long. Both products come from one pass per step."""
        ur, uw, left = self._advance(0.0, 0.0)
        along, keep = ur / uw, 0.0
        while left > target:
            before = ur
            ur, uw, left = self._advance(along, keep)
            if left > target:
                keep = ur / before
                along = ur / (uw - keep * ur / along)

    def moved(self, part: float, folder: str) -> tuple[RDD, float]:
        path = f"{folder}/{uuid.uuid4().hex}"
        self.state.mapValues(lambda v: (v["points"], v["s"] + part * v["x"])).saveAsPickleFile(path)
        return self.state.context.pickleFile(path).partitionBy(self.blocks), self.h + part * self.lead["x"]

    def release(self) -> None:
        self.links.unpersist()
        self.state.unpersist()


def fit_strengths(games: DataFrame, folder: str, accuracy: float = 5e-4) -> tuple[DataFrame, float]:
    """One row per player of ``games`` with ``games``, ``points`` and ``s``, and
    the advantage ``h`` of moving first.

    ``games`` has ``first``, ``second`` (the players) and ``score``, the first
    player's points from 0 to 1; none may be null. A game against oneself counts
    as two appearances. No games give no rows and an advantage of 0. Steps are
    written to ``folder``.

    No number is further than ``accuracy`` from the exact solution: the matrix
    of the equations is at least the identity, so the solution is never further
    away than the length of what the equations still miss."""
    met = _stored(games.groupBy("first", "second").agg(F.count(F.lit(1)).alias("games"), F.sum(F.col("score").cast("double")).alias("points")), folder)
    count, first_points = met.agg(F.count(F.lit(1)), F.coalesce(F.sum("points"), F.lit(0.0))).first()
    blocks = max(BLOCKS, -(-count // PAIRS_PER_BLOCK))
    sides = F.array(
        F.struct(F.col("first").alias("player"), "games", "points"),
        F.struct(F.col("second").alias("player"), "games", (F.col("games") - F.col("points")).alias("points")),
    )
    totals = met.select(F.inline(sides)).groupBy("player").agg(F.sum("games").alias("games"), F.sum("points").alias("points"))
    players = _stored(totals.repartition(blocks, "player").withColumn("id", F.monotonically_increasing_id()), folder)
    pairs = met.drop("points")
    for side in ("first", "second"):
        pairs = pairs.join(players.select(F.col("player").alias(side), F.col("id").alias(f"{side}_id")), side).drop(side)
    signed = F.when(F.col("first_id") <= F.col("second_id"), F.col("games")).otherwise(-F.col("games"))
    pairs = pairs.select(F.least("first_id", "second_id").alias("a"), F.greatest("first_id", "second_id").alias("b"), signed.alias("games"))
    tiles = _tiles(pairs, blocks).persist(StorageLevel.MEMORY_AND_DISK)

    system = _System(tiles, _blocks(players, blocks), 0.0, first_points, blocks)
    while system.error > accuracy:
        system.solve(max(INNER_REDUCTION * system.error, accuracy / 4))
        part = 1.0
        while (found := _System(tiles, *system.moved(part, folder), first_points, blocks)).error >= system.error:
            found.release()
            part /= 2  # too long a step; a shorter one along the same line always helps
            if part < 1e-6:
                raise ArithmeticError(f"cannot come closer to the solution than {system.error}")
        system.release()
        system = found

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, s in ((r["block"], np.frombuffer(r["s"])) for b in batches for r in b.to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array((block << PLACE_BITS) + np.arange(len(s))), pa.array(s)], ["id", "s"])

    solved = games.sparkSession.createDataFrame(system.state.map(lambda b: (b[0], b[1]["s"].tobytes())), "block long, s binary")
    strengths = _stored(solved.mapInArrow(numbered, "id long, s double"), folder)
    system.release()
    tiles.unpersist()
    return players.join(strengths, "id").select("player", "games", "points", "s"), system.h
