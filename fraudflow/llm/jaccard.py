"""Join near-duplicate documents by the Jaccard similarity of their word shingles.

Equal shingle sets count as one. Sets that share a pair of minimum hashes meet in tiles of similar size, where
hashed bitmaps bound their overlap from above: every differing bit is a shingle that only one of them has. Sets
that may still be similar enough form families; within a family's tiles the sorted shingle arrays are
intersected. Tiles report which sets hang together, not every pair, so a group of copies costs its size.

Two sets at a similarity of exactly 0.75 miss each other in all 28 pairs of hashes once in 10^10 times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudflow.llm.components import connected, forest
from fraudflow.llm.stage import staged
from fraudflow.llm.text import (
    BASE, LOWER, SPACES, Texts, chunks, give_back, mix, owners, prefixes, runs, span_hashes, windows,
)

SHINGLE_WORDS = 5
BANDS = 28
BITS = 1024
TILE = 1024
SEEDS = mix(np.arange(1, 2 * BANDS + 1, dtype=np.uint64)) | np.uint64(1)
HASH = np.uint64((1 << 48) - 1)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes in ascending order text by text, and where each text's begin."""
    data = LOWER[texts.data]
    starts, ends, first = runs(texts, ~SPACES[data])
    words = span_hashes(prefixes(data), starts, ends)
    joined, at = windows(words, first, SHINGLE_WORDS)
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE_WORDS))
    joined = np.append(joined, span_hashes(prefixes(words), first[short], first[short + 1]))
    owner = np.append(owners(first)[at], short).astype(np.uint64)
    keys = np.unique((owner << np.uint64(48)) | (joined & HASH))
    return keys & HASH, np.searchsorted(keys >> np.uint64(48), np.arange(len(texts) + 1))


def fingerprints(sets: np.ndarray, first: np.ndarray) -> list[bytes | None]:
    """128 bits that stand for a whole set; null for an empty one."""
    total = np.zeros((len(sets) + 1, 2), np.uint64)
    np.cumsum(mix(sets + np.uint64(1)), out=total[1:, 0])
    np.cumsum(mix(sets ^ np.uint64(BASE)), out=total[1:, 1])
    marks = (total[first[1:]] - total[first[:-1]]).astype(">u8").tobytes()
    return [marks[16 * i:16 * i + 16] if some else None for i, some in enumerate((np.diff(first) > 0).tolist())]


def profiles(docs: DataFrame) -> DataFrame:
    """From ``_id`` and ``_text``: n_shingles, the set's fingerprint ``mark``, its bitmap and its band keys."""
    schema = (docs.drop("_text").schema.add("n_shingles", "long").add("mark", "binary").add("bits", "binary")
              .add("keys", docs.select(F.array(F.lit(0).cast("long"))).schema[0].dataType))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "_text"):
            sets, first = shingle_sets(texts)
            sizes = np.diff(first)
            some = np.flatnonzero(sizes)
            keys = np.zeros((len(texts), BANDS), np.uint64)
            bits = np.zeros((len(texts), BITS), bool)
            if len(some):
                spread = mix(sets)
                least = [np.minimum.reduceat(spread * seed, first[some]) for seed in SEEDS]
                for band in range(BANDS):
                    keys[some, band] = mix(least[2 * band] * np.uint64(BASE) + least[2 * band + 1] + np.uint64(band))
                bits[np.repeat(np.arange(len(texts)), sizes), spread % np.uint64(BITS)] = True
            packed = np.packbits(bits, axis=1).tobytes()
            size = BITS // 8
            yield pa.RecordBatch.from_arrays([
                *rows.columns[:-1], pa.array(sizes, pa.int64()), pa.array(fingerprints(sets, first), pa.binary()),
                pa.array([packed[i:i + size] for i in range(0, len(packed), size)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()),
                                         pa.array(keys.ravel().view(np.int64)))], schema.names)
        give_back()

    return docs.mapInArrow(profile, schema)


def tiled(sets: DataFrame, key: str) -> DataFrame:
    """Place sets that share ``key`` in tiles in which every pair of similar size meets.

    A size band spans a factor of 4/3, so sets at 0.75 or more lie in one band or in neighbouring ones. A band
    with more sets than a tile holds is cut into parts, and each pair of parts is a tile.
    """
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / float(np.log(4 / 3) * 1.0001)).cast("int")
    banded = sets.withColumn("band", F.explode(F.array(band, band + 1)))
    parts = banded.groupBy(key, "band").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"),
                                            F.count("*").alias("sets")).where("sets > 1").drop("sets")
    part = F.pmod(F.xxhash64("mark"), F.col("parts")).cast("int")
    return (banded.join(parts, [key, "band"]).withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("tile", F.xxhash64(key, "band", F.least("part", "other"), F.greatest("part", "other")))
            .drop("band", "parts", "part", "other", key))


def hang_together(tiles: DataFrame, compare: Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Links ``a``, ``b`` that connect the sets of a tile as the pairs do that ``compare`` accepts."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            tile = table["tile"].to_numpy()
            ends = np.searchsorted(tile, tile, side="right")
            root = np.arange(len(tile))
            for left, right in pairs(ends):
                open_pairs = root[left] != root[right]
                left, right = left[open_pairs], right[open_pairs]
                good = compare(table, left, right)
                known = np.flatnonzero(root != np.arange(len(root)))
                root = forest(len(tile), np.append(known, left[good]), np.append(root[known], right[good]))
            linked = np.flatnonzero(root != np.arange(len(root)))
            marks = table["mark"].combine_chunks()
            yield pa.RecordBatch.from_arrays([marks.take(pa.array(linked)), marks.take(pa.array(root[linked]))],
                                             ["a", "b"])
        give_back()

    return (tiles.repartition("tile").sortWithinPartitions("tile", "n_shingles", "mark")
            .mapInArrow(link, "a binary, b binary").distinct())


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by tile in tables that never cut one."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        tile = batch["tile"].to_numpy()
        if kept and len(tile) and tile[-1] != kept[0]["tile"][0].as_py():
            cut = int(np.searchsorted(tile, tile[-1]))
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
            kept = [batch.slice(cut)]
        elif len(tile):
            cut = int(np.searchsorted(tile, tile[-1])) if not kept else 0
            if cut:
                yield pa.Table.from_batches([batch.slice(0, cut)])
            kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)


def pairs(ends: np.ndarray, most: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every row with every later row before its tile's end, about ``most`` pairs at a time."""
    counts = ends - np.arange(len(ends)) - 1
    until = np.cumsum(counts)
    low = 0
    while low < len(ends):
        high = max(int(np.searchsorted(until, (until[low - 1] if low else 0) + most, side="right")), low + 1)
        left = np.repeat(np.arange(low, high), counts[low:high])
        begin = np.repeat(until[low:high] - counts[low:high], counts[low:high]) - (until[low - 1] if low else 0)
        yield left, left + 1 + np.arange(len(left)) - begin
        low = high


def may_be_similar(table: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pairs whose bitmaps leave room for a similarity of 0.75: 7 × shared >= 3 × both sizes."""
    sizes = table["n_shingles"].to_numpy()
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(table), -1)
    both = sizes[left] + sizes[right]
    apart = np.zeros(len(left), np.int64)
    for word in bits.T:
        apart += np.bitwise_count(word[left] ^ word[right])
    apart = np.maximum(apart, np.abs(sizes[left] - sizes[right]))
    return 7 * (both - apart) >= 6 * both


def are_similar(table: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pairs with 100 × intersection >= 75 × union, by their sorted shingle arrays. Pairs that earlier ones have
    connected already may be left out."""
    good = np.flatnonzero(may_be_similar(table, left, right))
    sets = [np.frombuffer(own, np.uint64) for own in table["shingles"].to_pylist()]
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    out = np.zeros(len(left), bool)
    for pair in good.tolist():
        i, j = int(left[pair]), int(right[pair])
        a, b = find(i), find(j)
        if a != b:
            x, y = sets[i], sets[j]
            shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            if 100 * shared >= 75 * (len(x) + len(y) - shared):
                out[pair] = True
                root[b] = a
    return out


def with_shingles(docs: DataFrame) -> DataFrame:
    """Adds the set's ``mark`` and ``shingles`` (packed ascending 64-bit integers) to rows with ``_text``."""
    schema = docs.drop("_text").schema.add("own_mark", "binary").add("shingles", "binary")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "_text"):
            sets, first = shingle_sets(texts)
            packed = [sets[low:high].tobytes() for low, high in zip(first.tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(fingerprints(sets, first), pa.binary()),
                                              pa.array(packed, pa.binary())], schema.names)
        give_back()

    return docs.mapInArrow(shingle, schema)


def grouped_texts(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Per row its ``_id``, ``_row`` (a hash of id and text), ``n_shingles`` and ``root``, a name for its group of linked
    sets; null without words."""
    source = docs.select(F.col(id_column).alias("_id"), F.xxhash64(id_column, text).alias("_row"), F.col(text).alias("_text"))
    known = staged(profiles(source), "shingle-profiles")
    filled = known.where("n_shingles > 0")
    sets = staged(filled.groupBy("mark").agg(F.min("_id").alias("_id")), "shingle-sets")

    bands = filled.select("mark", F.explode("keys").alias("key"))
    mark = F.xxhash64("mark")
    shared = (bands.groupBy("key").agg(F.min(mark).alias("low"), F.max(mark).alias("high"))
              .where("low <> high").select("key"))
    met = staged(bands.join(shared, "key").distinct(), "shared-bands")
    details = (filled.join(met.select("mark").distinct(), "mark", "left_semi")
               .select("mark", "n_shingles", "bits").dropDuplicates(["mark"]))
    families = connected(hang_together(tiled(met.join(details, "mark"), "key"), may_be_similar))
    families = staged(families.unionAll(families.select(F.col("root"), F.col("root"))).distinct(), "families")

    members = (families.withColumnRenamed("node", "mark").join(sets, "mark")
               .withColumnRenamed("_id", "_of"))
    texts = (source.join(members, F.col("_id").eqNullSafe(F.col("_of"))).select("mark", "root", "_text"))
    arrays = (with_shingles(texts).where("mark = own_mark").dropDuplicates(["mark"])
              .join(details, "mark").select("mark", "root", "n_shingles", "bits", "shingles"))
    links = connected(hang_together(tiled(staged(arrays, "shingle-arrays"), "root"), are_similar))

    placed = known.select("_id", "_row", "n_shingles", "mark").join(links.withColumnRenamed("node", "mark"), "mark", "left")
    return staged(placed.select("_id", "_row", "n_shingles", F.coalesce("root", "mark").alias("root")), "placed")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id it is linked to.

    A document's set holds its distinct runs of five words in lower case (A to Z only); with fewer words, all of
    them as one. Documents link when the intersection is at least 75% of the union, and links chain. Documents
    without words have an empty set and are linked with nothing. Null ids are ignored where the smallest is
    sought; rows with equal ids and texts are equal documents.
    """
    placed = grouped_texts(docs, id_column, text)
    least = staged(placed.where("root is not null").groupBy("root").agg(F.min("_id").alias("least")), "components")
    return placed.join(least, "root", "left").select(
        F.col("_id").alias(id_column), "n_shingles",
        F.when(F.col("root").isNull(), F.col("_id")).otherwise(F.col("least")).alias("component_id"))


def first_of_each_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group one row with the smallest id stays.

    Rows are told apart by id and text, so an unrelated text that shares a copy's id stays. Of rows equal in both one
    stays. Documents without an id count after those with one; documents without words all stay.
    """
    placed = grouped_texts(docs, id_column, text).where("root is not null")
    order = F.struct(F.col("_id").isNull(), "_id", "_row")
    kept = staged(placed.groupBy("root").agg(F.min(order)["_row"].alias("kept")), "kept-texts")
    gone = placed.join(kept, "root").where("_row <> kept").select("_row").distinct()
    rows = docs.withColumn("_row", F.xxhash64(id_column, text)).join(gone, "_row", "left_anti")
    copy = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    wordless = F.coalesce(F.rtrim(text, F.lit(" \t\n\x0b\f\r")) == "", F.lit(True))
    return rows.withColumn("_copy", copy).where((F.col("_copy") == 1) | wordless).select(*docs.columns)
