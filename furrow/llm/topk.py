"""Exact search for the largest inner products, by buckets of vectors of similar length.

Vectors are sorted by length and cut into buckets. A query's tenth best product among the longest vectors is a floor
for its results. Divided by the query's length it is the least length that a vector must have. Queries that need similar
lengths form a block, and a bucket is sent only to the blocks that it can serve. There the floor gives a cosine that a
vector must reach: above 1 the bucket is skipped; if it is high, one coordinate of the vector already rules most out; else
only vectors too short are left out. What remains is multiplied out exactly, on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 4_096
QUERY_BLOCK = 1_024
_STEEP = 0.7  # cosine from which a coordinate is tested
_LARGEST = 1e300
_NONE = np.iinfo(np.int64).min  # no floor, or a product that does not fit a long
_SLOT = 64  # buckets that meet a block in one task


def _whole_numbers(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            sizes = np.diff(column.offsets.to_numpy())
            values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            parts = np.split(values, np.cumsum(sizes)[:-1])
            top = [max(float(np.abs(p).max(initial=0)), 1) for p in parts]
            lengths = np.array([t * np.sqrt((p / t) @ (p / t)) for p, t in zip(parts, top, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(sizes.astype(np.int32)), pa.array(lengths), pa.array([p.tobytes() for p in parts], pa.binary())],
                ["vec_id", "dim", "length", "numbers"],
            )

    return run


def _pack(columns: dict[str, type], most: int, extra: str, blocks: dict[int, tuple[np.ndarray, np.ndarray]] | None = None):
    """Sorted rows packed together, ``most`` at a time: the numbers of each column in a row, and the first value of ``extra``.

    With ``blocks``, by dimension the lengths that blocks of queries need, rising, and their keys: a packed row also names the
    blocks that its longest vector can serve.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims, first = batch.column("dim").to_numpy(), batch.column(extra).to_numpy()
            edges = np.unique(np.concatenate([np.flatnonzero(np.diff(dims)) + 1, np.arange(0, len(dims), most), [len(dims)]]))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                part = batch.slice(a, b - a)
                out = {"dim": [int(dims[a])], "bound": [float(first[a])]}
                if blocks is not None:
                    out["block"] = [served(float(first[a]), *blocks.get(int(dims[a]), (np.zeros(0), np.zeros(0, np.int64))))]
                out |= {name: [part.column(name).to_numpy().astype(t).tobytes()] for name, t in columns.items()}
                out["numbers"] = [b"".join(part.column("numbers").to_pylist())]
                types = {"dim": pa.int32(), "bound": pa.float64(), "block": pa.list_(pa.int64())}
                yield pa.RecordBatch.from_arrays([pa.array(v, types.get(k, pa.binary())) for k, v in out.items()], list(out))

    return run


def served(longest: float, needs: np.ndarray, keys: np.ndarray) -> list[int]:
    """Keys of the blocks that need no longer vectors than ``longest``."""
    return keys[: np.searchsorted(needs, longest, "right")].tolist()


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; ``_NONE`` where one does not fit a long."""
    if not (a.size and b.size):
        return np.zeros((len(a), len(b)), np.int64)
    tops = [np.abs(x).max(1) for x in (a, b)]
    most = float(tops[0].max()) * float(tops[1].max()) * a.shape[1]
    if most < 1 << 53:  # floating point is exact
        return (a @ b.T).astype(np.int64)
    if most < 1 << 62:
        return a.astype(np.int64) @ b.astype(np.int64).T
    # Few vectors are so long: only their products need integers of any size.
    out = np.full((len(a), len(b)), _NONE)
    wide = [t * np.sqrt(a.shape[1]) >= 1 << 31 for t in tops]
    short = [np.flatnonzero(~w) for w in wide]
    out[np.ix_(*short)] = _products(a[short[0]], b[short[1]])
    whole = [[list(map(int, row)) for row in x.tolist()] for x in (a, b)]
    for i, j in np.argwhere(wide[0][:, None] | wide[1]).tolist():
        product = sum(x * y for x, y in zip(whole[0][i], whole[1][j], strict=True))
        if abs(product) < 1 << 63:
            out[i, j] = product
    return out


def _best(ids: np.ndarray, scores: np.ndarray, own: int, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id, without the query itself."""
    keep = np.flatnonzero((ids != own) & (scores != _NONE))
    if len(keep) > k:
        least = np.partition(scores[keep], len(keep) - k)[len(keep) - k]
        keep = keep[scores[keep] >= least]
    return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                dim = batch.column("dim")[row].as_py()
                fields = {"ids": np.int64, "lengths": np.float64, "numbers": np.float64, "q_ids": np.int64, "q_lengths": np.float64, "q_floors": np.int64, "q_numbers": np.float64}
                ids, lengths, numbers, *queries, own = (np.frombuffer(batch.column(c)[row].as_py(), t) for c, t in fields.items())
                numbers, own = numbers.reshape(len(ids), dim), own.reshape(len(queries[0]), dim)
                queries = list(zip(*[x.tolist() for x in queries], strict=True))
                found, plain = [], []
                for i, (query, length, floor) in enumerate(queries):
                    reach = length * lengths[0] * (1 + 1e-9)
                    if floor <= 0 or reach == 0:
                        if floor <= reach:
                            plain.append((i, len(ids)))
                    elif floor <= reach:
                        n = int(np.searchsorted(-lengths, -floor / length * (1 - 1e-9), "right"))
                        cosine = floor / reach
                        if cosine < _STEEP:
                            plain.append((i, n))
                            continue
                        # With unit vectors, q.v >= c leaves v's part along the query's main axis in a known interval.
                        f = int(np.abs(own[i]).argmax())
                        along = own[i, f] / length
                        slack = np.sqrt(max(0, 1 - cosine**2) * max(0, 1 - along**2)) + 1e-6
                        part = numbers[:n, f] / lengths[:n]
                        near = np.flatnonzero((part >= along * cosine - slack) if along > 0 else (part <= along * cosine + slack))
                        scores = _products(own[i : i + 1], numbers[near])[0]
                        best = _best(ids[near], scores, query, k)
                        found.append((query, ids[near][best], scores[best]))
                if plain:
                    n = max(n for _, n in plain)
                    for (i, n), scores in zip(plain, _products(own[[i for i, _ in plain]], numbers[:n]), strict=True):
                        best = _best(ids[:n], scores[:n], queries[i][0], k)
                        found.append((queries[i][0], ids[best], scores[best]))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found])), pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for _, _, s in found]))],
                        ["query_id", "vec_id", "score"],
                    )

    return run


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best rows of ``vectors`` for each row of ``queries`` (vec_id, embedding).

    Components count as floor(scale * x), and a score is the exact inner product of these. A query's own vec_id is no
    result of it; ties go to the smaller vec_id. Vectors take no part if they or their vec_id are null, if a component
    is null, not finite or beyond 1e300. A product that does not fit a long is left out. Only vectors with as many
    components are compared. Rows that repeat a vec_id are one vector. Of every block of queries one number and its key come
    to the driver.
    """

    def prepare(df: DataFrame) -> DataFrame:
        odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > _LARGEST))
        df = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        df = df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd)
        df = df.mapInArrow(_whole_numbers(scale), "vec_id long, dim int, length double, numbers binary")
        return df.groupBy("vec_id").agg(F.max(F.struct("length", "dim", "numbers")).alias("v")).select("vec_id", "v.*")

    every, asked = prepare(vectors), prepare(queries)
    packed = "dim int, bound double, {}numbers binary"
    slots = 1 + every.count() // (BUCKET * _SLOT)

    def scan(rows: DataFrame, floors: DataFrame | None) -> DataFrame:
        """Buckets of ``rows`` meet the blocks of queries that they can serve; both are single rows, so neither is expanded."""
        own = asked.join(floors, "vec_id", "left") if floors is not None else asked.withColumn("floor", F.lit(None).cast("long"))
        need = F.when((F.col("floor") > 0) & (F.col("length") > 0), F.col("floor") / F.col("length") * (1 - 1e-9)).otherwise(0.0)
        own = own.withColumn("need", need).withColumn("floor", F.coalesce("floor", F.lit(_NONE)))
        order = ["dim", "need", "vec_id"]
        columns = {"vec_id": np.int64, "length": np.float64, "floor": np.int64}
        own = own.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_pack(columns, QUERY_BLOCK, "need"), packed.format("vec_id binary, length binary, floor binary, "))
        own = own.withColumn("key", F.xxhash64("dim", "vec_id")).checkpoint()
        blocks = {}
        for r in own.select("dim", "bound", "key").orderBy("bound").collect():
            blocks.setdefault(r.dim, ([], []))
            blocks[r.dim][0].append(r.bound)
            blocks[r.dim][1].append(r.key)
        blocks = {dim: (np.array(needs), np.array(keys, np.int64)) for dim, (needs, keys) in blocks.items()}

        order = ["dim", F.desc("length"), "vec_id"]
        pack = _pack({"vec_id": np.int64, "length": np.float64}, BUCKET, "length", blocks)
        buckets = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, packed.format("block array<long>, vec_id binary, length binary, "))
        # A block that many buckets serve goes to several tasks, each with a share of the buckets.
        slot = F.pmod(F.xxhash64("vec_id"), F.lit(slots)).cast("int").alias("slot")
        buckets = buckets.select("dim", F.explode("block").alias("key"), slot, F.col("vec_id").alias("ids"), F.col("length").alias("lengths"), "numbers")
        names = {"vec_id": "q_ids", "length": "q_lengths", "floor": "q_floors", "numbers": "q_numbers"}
        own = own.select("key", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"), *[F.col(c).alias(n) for c, n in names.items()])
        found = buckets.join(own, ["key", "slot"]).select("dim", "ids", "lengths", "numbers", *names.values()).mapInArrow(_search(k), "query_id long, vec_id long, score long")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    longest = every.orderBy(F.desc("length"), "vec_id").limit(BUCKET)
    floors = scan(longest, None).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    return scan(every, floors).select("query_id", "rank", "vec_id", "score")
