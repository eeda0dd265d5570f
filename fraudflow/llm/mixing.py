"""Mix sources to target weights by systematic sampling, with DataFrame functions alone.

A source's target divided by its size is the number of copies each of its documents should appear in. Laid
end to end these shares form a line; a document is emitted once for every whole number its stretch of the
line crosses, after one random offset per source. Documents lie on the line by size, so long and short ones
are taken alike.

No window spans a source, which may hold a third of all rows: documents fall into size classes and hashed
slices, positions are counted within a slice, and a small table of slice counts turns them into positions on
the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (3, 1, 2)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Words of a text, as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, keys: list[str], weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``sizes`` (one row per source with its ``source_size``) with each source's ``target``.

    Sources in the order of ``keys`` weigh ``weights``, repeating, and share ``share`` times all sizes. A
    target stops at ``most`` times its source's size; the excess goes to the others by weight. So a target is
    the smaller of that limit and weight × level, where one level fits all: with sources sorted by limit per
    weight, it is the highest that does not exceed the limits of those it is shared among.
    """
    everything = Window.partitionBy()
    by_ratio = everything.orderBy("_ratio", *keys)
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rank = F.row_number().over(everything.orderBy(*keys))
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / F.sum("_weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes
            .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (rank - 1) % len(weights) + 1))
            .withColumn("_limit", F.col("source_size") * most)
            .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
            .withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(everything))
            .withColumn("target", F.least("_limit", F.col("_weight") * F.coalesce("_level", F.lit(0.0))))
            .drop("_weight", "_limit", "_ratio", "_level"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text",
                seed: int = 7, slices: int = 256, **targets) -> DataFrame:
    """All rows and columns of ``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``, how
    often the mix takes the document.

    Runs with the same ``seed`` agree, however the rows are partitioned. A null source is a source of its own
    and comes last; empty texts take no words. Columns of those four names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    keys, place = ["_no_source", "_source"], ["_class", "_slice"]
    sized = (docs
             .withColumn("size", word_count(text))
             .withColumn("_no_source", F.col(source).isNull())
             .withColumn("_source", F.coalesce(F.col(source).cast("string"), F.lit("")))
             .withColumn("_class", F.floor(F.log2(F.col("size") + 1) * 4).cast("int"))
             .withColumn("_slice", F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(slices)).cast("int")))
    counts = sized.groupBy(*keys, *place).agg(F.count("*").alias("_rows"), F.sum("size").alias("_words"))
    targets = source_targets(counts.groupBy(*keys).agg(F.sum("_words").alias("source_size")), keys, **targets)
    earlier = Window.partitionBy(*keys).orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
              .drop("_rows", "_words").join(targets, keys))
    within = Window.partitionBy(*keys, *place).orderBy("size", id_column)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("_no_source", "_source", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    place_on_line = F.col("_before") + F.col("_nth")
    return (sized.withColumn("_nth", F.row_number().over(within)).join(starts, [*keys, *place])
            .withColumn("copies", (F.floor(share * place_on_line + offset)
                                   - F.floor(share * (place_on_line - 1) + offset)).cast("long"))
            .select(*docs.columns, "size", "source_size", "target", "copies"))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text",
                    **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    inner = {name: f"_column{i}" for i, name in enumerate(docs.columns)}
    taken = mix_sources(docs.toDF(*inner.values()), inner[id_column], inner[source], inner[text], **options)
    return (taken.where(F.col("copies") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*inner.values()).toDF(*inner))


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size and source's size, its source's target, and the words the mix takes of it."""
    return (mix_sources(docs.select("doc_id", "source", "text"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
