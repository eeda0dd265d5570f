"""Exact search for the largest inner products.

Candidates are taken by descending length, so once a length times the query's cannot reach the query's
twentieth best score, the rest is out. For those before, a rotation along the singular vectors gathers most
of a product in its first terms; what the remaining terms can add is at most the product of the two
remainders' lengths (Cauchy-Schwarz). Only where that bound reaches the score so far are the remaining terms
added, and only products that reach it then are worked out in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudflow.llm.stage import staged

SCHEMA = "query_id long, vec_id long, score long"


def grid(vector: str = "embedding", scale: int = 64) -> Column:
    """The vector's components as floor(scale × x); null for vectors with a null or non-finite component."""
    whole = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows, padded with zeros."""
    rows = column.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    owner = np.repeat(np.arange(len(rows)), sizes)
    out = np.zeros((len(rows), width), np.int64)
    out[owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = rows.flatten().to_numpy()
    return out


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray,
           floor: np.ndarray, k: int, head: int = 32, step: int = 512) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's ``k`` best of ``vectors`` with scores of at least ``floor``: (query row, ids, scores)."""
    order = np.argsort(-np.linalg.norm(vectors.astype(float), axis=1), kind="stable")
    vectors, ids = vectors[order], ids[order]
    turned, asked = vectors @ rotation, queries @ rotation
    rest, asked_rest = (np.linalg.norm(x[:, head:], axis=1) for x in (turned, asked))
    length, asked_length = (np.linalg.norm(x, axis=1) for x in (turned, asked))
    least = floor.astype(float)
    best_ids = [np.zeros(0, np.int64)] * len(queries)
    best = [np.zeros(0, np.int64)] * len(queries)
    slack = 1e-6
    for low in range(0, len(ids), step):
        block = slice(low, low + step)
        open_rows = np.flatnonzero(asked_length * length[low] * (1 + slack) + slack >= least)
        if not len(open_rows):
            break
        part = asked[open_rows, :head] @ turned[block, :head].T
        reach = part + np.outer(asked_rest[open_rows], rest[block]) + slack * (1 + np.abs(part))
        near = reach >= least[open_rows, None]
        columns = np.flatnonzero(near.any(axis=0))
        some = near.any(axis=1)
        open_rows = open_rows[some]
        whole = part[np.ix_(some, columns)] + asked[open_rows, head:] @ turned[low + columns, head:].T
        row, column = np.nonzero(whole + slack * (1 + np.abs(whole)) >= least[open_rows, None])
        column = columns[column]
        scores = np.empty(len(row), np.int64)
        for part in range(0, len(row), 65536):
            some = slice(part, part + 65536)
            scores[some] = np.einsum("ij,ij->i", queries[open_rows[row[some]]], vectors[low + column[some]])
        ends = np.searchsorted(row, np.arange(len(open_rows) + 1))
        for r, start, end in zip(open_rows.tolist(), ends.tolist(), ends[1:].tolist()):
            own, value = ids[low + column[start:end]], scores[start:end]
            good = (own != query_ids[r]) & (value >= least[r])
            if good.any():
                own, value = np.append(best_ids[r], own[good]), np.append(best[r], value[good])
                top = np.lexsort((own, -value))[:k]
                best_ids[r], best[r] = own[top], value[top]
                if len(top) == k:
                    least[r] = max(least[r], value[top[-1]])
    yield from ((r, best_ids[r], best[r]) for r in range(len(queries)) if len(best[r]))


def first_bounds(queries: DataFrame, longest: pa.Table, width: int, k: int) -> DataFrame:
    """Adds to each query a score that its ``k`` best ones reach for certain (``floor``, from the candidates in
    ``longest``) and the length that a vector needs to get there."""
    ahead = queries.sparkSession.sparkContext.broadcast(
        (_matrix(longest["v"], width).astype(float), longest["vec_id"].to_numpy()))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, ids = ahead.value
        most = np.linalg.norm(vectors, axis=1).max(initial=0)
        for batch in batches:
            asked = _matrix(pa.Table.from_batches([batch])["v"], width).astype(float)
            scores = asked @ vectors.T
            scores[batch["vec_id"].to_numpy()[:, None] == ids] = -np.inf
            length = np.linalg.norm(asked, axis=1)
            floor = np.full(len(asked), -np.inf)
            if len(ids) >= k:
                floor = np.partition(scores, -k, axis=1)[:, -k] - 1e-9 * (1 + length * most)
            need = np.where(floor > 0, floor / np.maximum(length, 1) * (1 - 1e-6), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floor), pa.array(need)], [*batch.schema.names, "floor", "need"])

    return queries.mapInArrow(bound, "vec_id long, v array<long>, floor double, need double")


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
                 vector: str = "embedding", tile_values: int = 1 << 21) -> DataFrame:
    """The ``k`` rows with the largest integer inner products for each query row: query_id, rank, vec_id, score.

    All rows but those with the query's own id are candidates; equal scores go to the smaller id. Rows with a
    null id or vector, or a null or non-finite component, take no part; shorter vectors count as ending in
    zeros; repeated query rows are answered once.

    Queries meet candidates in tiles of about ``tile_values`` components a side. Candidates are dealt by length, queries
    by the length they need; a vector is not sent to queries that it is too short for, nor a query to tiles where all
    are. The rotation is fitted to 4,096 rows and every query's first bound comes from the 1,024 longest candidates; both
    only decide what can be skipped, never the result.
    """
    spark = vectors.sparkSession
    points = (vectors.select(F.col(id_column).alias("vec_id"), grid(vector).alias("v"), is_query.alias("asks"))
              .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull())
              .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)))
              .withColumn("band", F.floor(F.log1p("length") * 4).cast("int")))
    # A band of lengths spans a factor of about 1.3, so there are at most some hundred of them.
    bands = points.groupBy("band").agg(F.count("*").alias("n"), F.count_if("asks").alias("q"), F.max("length").alias("longest"),
                                       F.max(F.size("v")).alias("width")).orderBy(F.desc("band")).collect()
    asking = sum(band.q for band in bands)
    if not asking:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(1, *(band.width for band in bands))
    rows = max(tile_values // width, 1)
    sample = _matrix(points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4096).select("v").toArrow()["v"], width)
    rotation = spark.sparkContext.broadcast(np.linalg.eigh(sample.T.astype(float) @ sample)[1][:, ::-1])
    longest = points.orderBy(F.desc("length"), "vec_id").limit(1024).select("vec_id", "v").toArrow()

    asked = first_bounds(points.where("asks").select("vec_id", "v").dropDuplicates(), longest, width, k)
    asked = staged(asked.repartitionByRange(-(-asking // rows), "need", "vec_id").withColumn("g", F.spark_partition_id()), "queries")
    needs = asked.groupBy("g").agg(F.min("need").alias("need")).collect()  # one row a tile's worth of queries
    groups = F.array(*[F.struct(F.lit(row.g).alias("g"), F.lit(row.need).alias("need")) for row in needs])

    tile, reached, before = F.lit(None).cast("int"), F.lit(0), 0
    for band in bands:  # from the longest vectors down
        parts = -(-band.n // rows)
        tile = F.when(F.col("band") == band.band, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int") + before).otherwise(tile)
        reached = reached + F.when(F.col("need") <= band.longest, parts).otherwise(0)
        before += parts
    asked = (asked.withColumn("reached", reached).where("reached > 0")
             .select("g", F.explode(F.sequence(F.lit(0), F.col("reached") - 1)).alias("s"), "vec_id", "v", "floor"))
    wanted = F.transform(F.filter(groups, lambda group: group["need"] <= F.col("length")), lambda group: group["g"])
    offered = points.select(F.explode(wanted).alias("g"), tile.alias("s"), "vec_id", "v")

    def meet(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
        if queries.num_rows and candidates.num_rows:
            known, ids = _matrix(candidates["v"], width), candidates["vec_id"].to_numpy()
            for low in range(0, queries.num_rows, 1024):
                some = queries.slice(low, 1024)
                names = some["vec_id"].to_numpy()
                found = search(_matrix(some["v"], width), names, known, ids, rotation.value, some["floor"].to_numpy(), k)
                out += [(np.full(len(own), names[r]), own, value) for r, own, value in found]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    found = asked.groupBy("g", "s").cogroup(offered.groupBy("g", "s")).applyInArrow(meet, SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
