"""Audit how document filters overlap: what each one removes in every order they could be applied in.

Four filters judge a document alone. The fifth removes texts that an earlier document holds too. A counting Bloom
filter goes first: every task counts hashes of its texts in a sketch, the sketches are added up, and a text with a
cell that nothing else fell into occurs once. Only the texts left over, those that may repeat, are shuffled and
compared whole. Since a document's failures do not depend on the order of the filters, the documents are counted
once by the set of filters they fail, and all orders follow from these counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudflow.llm.stage import staged
from fraudflow.llm.text import SPACES, chunks, owners, prefixes, runs, span_hashes

FILTERS = "ABCDE"
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
# A sketch is cut into segments of this many cells. A text's cells all lie in one segment.
SEGMENT_CELLS = 1 << 15
CELLS_PER_TEXT = 3
# The merged sketch, one bit a cell, is broadcast. It has 16 cells or more for every document up to this many
# segments (64 MB); beyond, more texts that occur once are compared whole, and the result stays the same.
MOST_SEGMENTS = 1 << 14
SEGMENT_BITS, CELL_BITS = 14, 15
# Cells a task counts before it hands a sketch on.
SKETCH_CELLS = 1 << 22


def failures(docs: DataFrame) -> DataFrame:
    """Replaces ``_text`` by ``alone``, the letters of the filters that a text fails by itself.

    A: under 50 words. B: under 65 distinct words in a hundred. C: over 5 capitals (A to Z) in a hundred characters.
    D: any of ``#$%&*|``. Words are runs without white space and keep their case; a null text counts as empty.
    """
    schema = docs.drop("_text").schema.add("alone", "string")
    names = pa.array(["".join(letter for k, letter in enumerate("ABCD") if code >> k & 1) for code in range(16)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "_text"):
            starts, ends, first = runs(texts, ~SPACES[texts.data])
            n_words = np.diff(first)
            words, owner = span_hashes(prefixes(texts.data), starts, ends), owners(first)
            order = np.lexsort((words, owner))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(owner[order]) != 0) | (np.diff(words[order]) != 0)
            distinct = np.bincount(owner[order][new], minlength=len(texts))
            capitals = texts.count((texts.data >= ord("A")) & (texts.data <= ord("Z")))
            characters = texts.count((texts.data & 0xC0) != 0x80)
            fails = [n_words < 50, 100 * distinct < 65 * n_words, 100 * capitals > 5 * characters,
                     texts.count(SYMBOLS[texts.data]) > 0]
            code = sum(fail.astype(np.int64) << k for k, fail in enumerate(fails))
            yield pa.RecordBatch.from_arrays([*rows.drop_columns(["_text"]).columns, names.take(pa.array(code))], schema.names)

    return docs.mapInArrow(judge, schema)


def segment(mark: str, segments: int) -> Column:
    """The segment of a text's hash; ``segments`` is a power of two."""
    return F.col(mark).bitwiseAND(segments - 1).cast("int")


def cells(marks: np.ndarray) -> np.ndarray:
    """The cells of text hashes within their segments, one row for each of a text's cells."""
    shifts = np.arange(CELLS_PER_TEXT, dtype=np.int64)[:, None] * CELL_BITS + SEGMENT_BITS
    return (marks >> shifts) & (SEGMENT_CELLS - 1)


def repeated_cells(marks: DataFrame, segments: int) -> DataFrame:
    """The merged sketch of a column ``mark``: per ``segment`` the ``bits`` (array of longs) of the cells that two texts
    or more fell into."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            own = batch["mark"].to_numpy()
            waiting.append(((own & (segments - 1)) * SEGMENT_CELLS + cells(own)).ravel())
            size += len(waiting[-1])
            if size > SKETCH_CELLS:
                yield from sketch(np.concatenate(waiting))
                waiting, size = [], 0
        if size:
            yield from sketch(np.concatenate(waiting))

    def sketch(places: np.ndarray) -> Iterator[pa.RecordBatch]:
        # A count of two stands for any larger one.
        places, counts = np.unique(places, return_counts=True)
        owner, first = np.unique(places // SEGMENT_CELLS, return_index=True)
        ends = np.append(first, len(places)).astype(np.int32)
        packed = ((places % SEGMENT_CELLS) * 2 + (counts > 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(owner.astype(np.int32)), pa.ListArray.from_arrays(ends, packed)],
                                         ["segment", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, np.zeros(SEGMENT_CELLS, np.uint8)
        for batch in batches:
            for own, packed in zip(batch["segment"].to_pylist(), batch["cells"]):
                if own != current:
                    if current is not None:
                        yield full(current, counts)
                    current, counts = own, np.zeros(SEGMENT_CELLS, np.uint8)
                packed = packed.values.to_numpy()
                counts[packed >> 1] = np.minimum(counts[packed >> 1] + 1 + (packed & 1), 2)
        if current is not None:
            yield full(current, counts)

    def full(own: int, counts: np.ndarray) -> pa.RecordBatch:
        bits = np.packbits(counts > 1, bitorder="little").view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array([own], pa.int32()), pa.array([bits], pa.list_(pa.int64()))],
                                          ["segment", "bits"])

    return (marks.select("mark").mapInArrow(count, "segment int, cells array<int>")
            .repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, "segment int, bits array<long>"))


def may_repeat(rows: DataFrame, sketch: DataFrame, segments: int) -> DataFrame:
    """Adds ``repeats`` to rows with a ``mark``: false only for texts that certainly occur once."""
    def is_set(k: int) -> Column:
        cell = F.shiftright("mark", SEGMENT_BITS + k * CELL_BITS).bitwiseAND(SEGMENT_CELLS - 1).cast("int")
        return F.getbit(F.get("bits", F.shiftright(cell, 6)), cell.bitwiseAND(63)) == 1

    found = reduce(and_, map(is_set, range(CELLS_PER_TEXT)))
    return (rows.withColumn("segment", segment("mark", segments)).join(F.broadcast(sketch), "segment", "left")
            .withColumn("repeats", F.coalesce(found, F.lit(False))).drop("segment", "bits"))


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``part`` (its source, empty if null), ``fails`` (letters of the filters it fails, in
    order), ``good`` and ``toxic``.

    Filter E fails a document whose text a document with a smaller id has too, in any part. Documents without an id
    pass it and have no labels; of rows with equal ids and texts all pass or all fail. A document counts as good or
    toxic if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    alone = staged(failures(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                                        F.xxhash64(text).alias("mark"), F.col("text").alias("_text"))), "lone-failures")
    segments = 1 << max(alone.count() * 16 // SEGMENT_CELLS, 1).bit_length()
    segments = min(segments, MOST_SEGMENTS)
    sketch = staged(repeated_cells(alone, segments), "repeat-sketch")

    possible = may_repeat(docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("mark")), sketch, segments)
    firsts = (possible.where("repeats").groupBy("text").agg(F.min("doc_id").alias("doc_id"))
              .select("doc_id", F.xxhash64("text").alias("mark"), F.lit(True).alias("first")).where("doc_id is not null"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copied = F.col("repeats") & F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (may_repeat(alone, sketch, segments).join(firsts, ["doc_id", "mark"], "left").join(known, "doc_id", "left")
            .select("doc_id", "part", F.concat("alone", F.when(copied, "E").otherwise("")).alias("fails"),
                    F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))


def order_effects(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at its place in every order, per part.

    ``judged`` has ``part``, ``fails``, ``good`` and ``toxic`` per document. One row per part, order and step, with counts
    of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail this filter but were gone
    already), ``unique_fails`` (they fail no other filter), ``good_lost`` and ``toxic_lost`` among the removed, and
    ``shapley``, what the step's filter removes summed over all orders. A table without rows has no parts.
    """
    counts = judged.groupBy("part", "fails").agg(F.count("*").alias("n"), F.count_if("good").alias("n_good"),
                                                 F.count_if("toxic").alias("n_toxic"))
    orders = ["".join(order) for order in permutations(filters)]
    steps = (counts.withColumn("filter_order", F.explode(F.lit(orders)))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))))
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    earlier = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    passes = lambda some: F.call_function("translate", some, F.col("fails"), F.lit("")) == some
    total = lambda count, when: F.sum(F.when(when, F.col(count)).otherwise(0)).alias
    failing, survived = ~passes(F.col("own")), passes(F.col("earlier"))
    # Of the orders, as many put this filter first among those that a document fails as any other of them.
    share = F.col("n") * len(orders) / F.length("fails")
    return (steps.withColumn("own", own).withColumn("earlier", earlier).groupBy("part", "filter_order", "step").agg(
        total("n", survived & ~failing)("kept"), total("n", survived & failing)("removed"),
        total("n", ~survived & failing)("redundant"), total("n", F.col("fails") == F.col("own"))("unique_fails"),
        total("n_good", survived & failing)("good_lost"), total("n_toxic", survived & failing)("toxic_lost"),
        F.sum(F.when(failing, share).otherwise(0)).cast("long").alias("shapley")))


def interaction_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of the five filters does to ``docs`` at its place in every order."""
    return order_effects(judged_documents(docs, labels))
