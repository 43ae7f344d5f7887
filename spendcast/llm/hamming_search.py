"""Exact nearest binary codes by multi-index hashing with growing radii.

A code of one or more 64-bit words is cut into segments. Two codes that differ in at most m * (r + 1) - 1 bits differ in
at most r bits in one of their m segments, so looking up all segment values within radius r finds
every code up to that distance. The radius grows until this covers the k-th nearest code found
(Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_BITS, SEGMENT_BITS = 64, 8
# Words of codes that one task searches at most, and queries that it looks up in them.
BLOCK_CODES, BLOCK_QUERIES = 1 << 18, 1 << 14
# Blocks of codes at least. Each gives k candidates for every query, so more cost more.
LEAST_BLOCKS = 8
# Pairs of a query and a code that are compared in one step, and candidates held between selections.
PAIRS_AT_ONCE = 1 << 20
MASKS = [np.array([sum(1 << bit for bit in bits)
                   for bits in combinations(range(SEGMENT_BITS), radius)])
         for radius in range(SEGMENT_BITS + 1)]


def sign_code(vector: Column) -> Column:
    """The signs of a vector's values as an array of 64-bit words; null for a null or empty vector."""
    def word(start: Column) -> Column:
        return F.aggregate(F.slice(vector, start, WORD_BITS), F.lit(0).cast("long"),
                           lambda code, x: F.shiftleft(code, 1).bitwiseOR(
                               F.when(x > 0, 1).otherwise(0).cast("long")))

    starts = F.sequence(F.lit(1), F.greatest(F.size(vector), F.lit(1)), F.lit(WORD_BITS))
    return F.when(F.size(vector) > 0, F.transform(starts, word))


def _matrix(codes: pd.Series, width: int) -> np.ndarray:
    """Codes as rows of ``width`` words; shorter ones end in zeros."""
    sizes = codes.map(len).to_numpy()
    found = np.zeros((len(codes), width), dtype=np.int64)
    found[np.arange(width) < sizes[:, None]] = np.concatenate(codes.to_list())
    return found.view(np.uint64)


class SegmentIndex:
    """Codes ordered by the value of each segment."""

    def __init__(self, codes: np.ndarray, least_ids: np.ndarray) -> None:
        self.codes, self.least_ids = codes, least_ids
        segments = self.segments(codes)
        self.orders = [np.argsort(x, kind="stable") for x in segments]
        self.begins = [np.searchsorted(x[order], np.arange((1 << SEGMENT_BITS) + 1))
                       for x, order in zip(segments, self.orders)]

    @staticmethod
    def segments(codes: np.ndarray) -> np.ndarray:
        return codes.view(np.uint8).T.astype(np.int64)

    def _best(self, found: list[np.ndarray], k: int) -> np.ndarray:
        """The k nearest of the (query, code, distance) rows for each query, without repeats."""
        query, code, distance = np.concatenate(found, axis=1)
        order = np.lexsort((code, self.least_ids[code], distance, query))
        query, code, distance = query[order], code[order], distance[order]
        new = np.ones(len(query), dtype=bool)
        new[1:] = (query[1:] != query[:-1]) | (code[1:] != code[:-1])
        query, code, distance = query[new], code[new], distance[new]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return np.stack([query[best], code[best], distance[best]])

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query number, code number, distance) of the k nearest codes, ties by least id.

        All queries near a segment value are compared with all codes that have it at once, and only
        codes as near as the k-th found so far are kept.
        """
        found = np.zeros((3, 0), dtype=np.int64)
        limits = np.full(len(queries), queries.shape[1] * WORD_BITS)
        waiting = np.ones(len(queries), dtype=bool)
        for radius, masks in enumerate(MASKS):
            for segment, order, begins in zip(self.segments(queries), self.orders, self.begins):
                asking = np.flatnonzero(waiting)
                asking = asking[np.argsort(segment[asking], kind="stable")]
                bounds = np.searchsorted(segment[asking], np.arange((1 << SEGMENT_BITS) + 1))
                pairs, held = [found], 0
                for value in np.flatnonzero(np.diff(begins)):
                    near = np.concatenate([asking[bounds[x]:bounds[x + 1]] for x in value ^ masks])
                    if not len(near):
                        continue
                    step = max(1, PAIRS_AT_ONCE // len(near))
                    for start in range(begins[value], begins[value + 1], step):
                        codes = order[start:min(start + step, begins[value + 1])]
                        distance = np.zeros((len(near), len(codes)), dtype=np.int32)
                        for word in range(queries.shape[1]):
                            distance += np.bitwise_count(
                                queries[near, word][:, None] ^ self.codes[codes, word])
                        query, code = np.nonzero(distance <= limits[near][:, None])
                        pairs.append(np.stack([near[query], codes[code], distance[query, code]]))
                        held += len(query)
                        if held > PAIRS_AT_ONCE:
                            pairs, held = [self._best(pairs, k)], 0
                            self._tighten(limits, pairs[0], k)
                found = self._best(pairs, k)
                self._tighten(limits, found, k)
            waiting &= limits > len(self.orders) * (radius + 1) - 1
            if not waiting.any():
                break
        return tuple(found)

    @staticmethod
    def _tighten(limits: np.ndarray, best: np.ndarray, k: int) -> None:
        """Lower each query's limit to the distance of its k-th nearest code, if it has that many."""
        query, _, distance = best
        last = np.arange(len(query)) - np.searchsorted(query, query) == k - 1
        limits[query[last]] = distance[last]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, step: int = 4096,
                  block_codes: int = BLOCK_CODES, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries`` in Hamming distance.

    Both tables have vec_id and code (array of long; missing words count as zeros). Returns query_id, vec_id, distance and rank (from 1),
    nearest first and ties by vec_id. A query that is itself among ``codes`` finds itself. Rows with a
    null id or code take no part; with fewer than ``k`` codes each query gets all of them; empty
    tables give no rows. Equal codes are searched once, whatever their number.
    """
    codes = codes.where("vec_id is not null and code is not null").select("vec_id", "code")
    queries = queries.where("vec_id is not null and code is not null") \
        .select(F.col("vec_id").alias("query_id"), F.col("code").alias("query"))
    # Of equal codes, only the first k ids can be among a query's nearest.
    first_ids = codes.withColumn("place", F.row_number().over(
        Window.partitionBy("code").orderBy("vec_id"))).where(F.col("place") <= k)
    known = first_ids.where("place = 1").select("code", F.col("vec_id").alias("least_id"))
    asked = queries.select("query").distinct()
    # Every block of codes meets every block of queries in one task.
    (n_codes, longest), (n_queries, longest_query) = (
        rows.agg(F.count("*"), F.max(F.size(name))).first()
        for rows, name in ((known, "code"), (asked, "query")))
    width = max(longest or 1, longest_query or 1)
    parts = max(LEAST_BLOCKS, -(-n_codes * width // block_codes))
    tiles = max(-(-n_queries // block_queries), 1)
    spread = known.select(F.pmod(F.xxhash64("code"), F.lit(parts)).alias("part"),
                          F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"),
                          "code", "least_id")
    sent = asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
                        .alias("part"),
                        F.pmod(F.xxhash64("query"), F.lit(tiles)).cast("int").alias("tile"),
                        "query")

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            index = SegmentIndex(_matrix(block["code"], width), block["least_id"].to_numpy())
            values = _matrix(asked["query"], width)
            for start in range(0, len(values), step):
                query, code, distance = index.nearest(values[start:start + step], k)
                found.append(pd.DataFrame({"query": asked["query"].to_numpy()[start + query],
                                           "code": block["code"].to_numpy()[code],
                                           "distance": distance}))
        return pd.concat(found) if found else pd.DataFrame(
            {"query": [], "code": [], "distance": []}, dtype="object")

    # A fixed number of tasks: blocks are small in bytes but costly to search, so they must not be
    # merged by their size.
    tasks = 2 * parts * tiles
    near = spread.repartition(tasks, "part", "tile").groupBy("part", "tile") \
        .cogroup(sent.repartition(tasks, "part", "tile").groupBy("part", "tile")) \
        .applyInPandas(search, "query array<long>, code array<long>, distance long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "vec_id"))
    best = near.join(first_ids.select("code", "vec_id"), "code").withColumn("rank", rank) \
        .where(F.col("rank") <= k)
    return queries.join(best, "query").select("query_id", "vec_id", "distance", "rank")
