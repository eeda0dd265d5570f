"""Find and remove passages of evaluation benchmarks in training documents.

Every run of ten words of a benchmark item, lower-cased and without punctuation, becomes a row of a hash set
that is broadcast to all tasks. They look up each run of words of their documents in it, so no document text is
shuffled: only hits and one small row per document leave the scan. A hit counts when the words themselves are
equal, not just their hashes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudflow.llm.stage import staged

WINDOW_WORDS = 10
# Characters between words, for classes of regular expressions: ASCII without letters and digits.
OTHER_CHARACTERS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Benchmark windows broadcast at once, about 200 bytes each. A larger benchmark is looked up in several passes.
BROADCAST_WINDOWS = 500_000


def benchmark_words(text: str | Column) -> Column:
    """The words of a text with A to Z in lower case; none for a null text."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.array_remove(F.split(lowered, f"[{OTHER_CHARACTERS}]+"), ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Each run of ten words of each item with its hash: ``item``, ``mark``, ``gram``. An item of fewer words is one
    run, and one without words gives none."""
    words = items.select(F.col(item_id).cast("string").alias("item"), benchmark_words(text).alias("words"))
    width = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    start = F.explode(F.sequence(F.lit(1), F.size("words") - width + 1))
    grams = words.where(F.size("words") > 0).withColumn("start", start).select(
        "item", F.slice("words", F.col("start"), width).alias("gram"))
    return grams.select("item", F.xxhash64("gram").alias("mark"), "gram").distinct()


def window_hits(docs: DataFrame, grams: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Occurrences of ``grams`` (``mark``, ``gram``) in documents, and a row with start -1 for every document.

    Columns: ``_id``, ``_text`` (a hash that tells texts with the same id apart), ``n_words``, ``start`` and ``end``
    (words from 0, end exclusive) and ``mark``.
    """
    widths = sorted(row[0] for row in grams.select(F.size("gram")).distinct().collect())  # ten values at most
    blocks = -(-grams.count() // BROADCAST_WINDOWS) or 1
    source = docs.select(F.col(id_column).alias("_id"), F.xxhash64(text).alias("_text"),
                         benchmark_words(text).alias("words"))
    source = source.withColumn("n_words", F.size("words"))
    count = max(len(widths), 1)
    place = F.explode_outer(F.sequence(F.lit(-1), F.col("n_words") * count - 1))
    width = F.element_at(F.array(*[F.lit(w) for w in widths or [1]]), F.pmod(F.col("place"), F.lit(count)) + 1)
    start = F.when(F.col("place") >= 0, F.floor(F.col("place") / count).cast("int")).otherwise(-1)
    runs = source.withColumn("place", place).withColumn("start", start).withColumn("width", width)
    own = F.slice("words", F.greatest(F.col("start"), F.lit(0)) + 1, F.col("width"))
    runs = (runs.where((F.col("start") < 0) | (F.col("start") + F.col("width") <= F.col("n_words")))
            .withColumn("own", F.when(F.col("start") >= 0, F.xxhash64(own))))
    found = []
    for block in range(blocks):
        part = grams.where(F.pmod("mark", F.lit(blocks)) == block)
        met = runs.join(F.broadcast(part), (F.col("own") == F.col("mark")) & (own == F.col("gram")), "left")
        found.append(met.where(F.col("mark").isNotNull() | ((F.col("start") < 0) if block == 0 else F.lit(False))))
    end = F.when(F.col("start") >= 0, F.col("start") + F.col("width")).otherwise(-1)
    return reduce(DataFrame.unionAll, found).select("_id", "_text", "n_words", "start", end.alias("end"), "mark")


def covered_spans(hits: DataFrame) -> DataFrame:
    """Per document text: ``n_words``, ``spans`` (maximal runs of hit words, in order) and ``copies``, the rows that
    hold this id and text."""
    before = Window.partitionBy("_id", "_text").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy("_id", "_text").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.col("start") > F.coalesce(F.max("end").over(before), F.lit(-2))
    runs = (hits.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(until))
            .groupBy("_id", "_text", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("n_words").alias("n_words"),
                 F.count_if(F.col("start") < 0).alias("copies")))
    span = F.when(F.col("start") >= 0, F.struct("start", "end"))
    return runs.groupBy("_id", "_text").agg(F.max("n_words").alias("n_words"), F.sum("copies").alias("copies"),
                                            F.sort_array(F.collect_list(span)).alias("spans"))


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``spans`` of hit words and ``items``, the sorted ids (as strings)
    of the benchmark items that hit it.

    A word is hit when it stands in a run of ten words that an item holds too; an item of fewer words must occur
    whole. Null texts and texts without words hit nothing and are never hit; items without an id hit words but are
    not named. Repeated rows of ``docs`` each give a row.
    """
    windows = staged(item_windows(items, item_id, item_text), "benchmark-windows")
    hits = staged(window_hits(docs, windows.select("mark", "gram").distinct(), id_column, text), "benchmark-hits")
    named = (hits.where("mark is not null").select("_id", "_text", "mark").distinct()
             .join(windows.where("item is not null").select("mark", "item").distinct(), "mark")
             .groupBy("_id", "_text").agg(F.sort_array(F.collect_set("item")).alias("items"))
             .withColumnsRenamed({"_id": "_named", "_text": "_named_text"}))
    same = F.col("_id").eqNullSafe(F.col("_named")) & (F.col("_text") == F.col("_named_text"))
    each = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return (covered_spans(hits).join(named, same, "left").withColumn("copy", each)
            .select(F.col("_id").alias(id_column), "n_words", "spans",
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), "_text"))


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, those hit, the number and digest of the items found, and whether there are any."""
    n_hit = F.aggregate("spans", F.lit(0), lambda total, span: total + span["end"] - span["start"])
    return contamination(docs, items).select(
        "doc_id", F.col("n_words").cast("long"), n_hit.cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def without_benchmarks(docs: DataFrame, items: DataFrame, whole: bool = False, id_column: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """The documents without benchmark passages: hit words go, with what follows them up to the next word, or,
    if ``whole``, every document with a hit. Columns and untouched rows stay as they are."""
    hit = (contamination(docs, items, id_column, text).where(F.size("spans") > 0)
           .select(F.col(id_column).alias("_hit"), F.col("_text").alias("_hit_text"), "spans").dropDuplicates(["_hit", "_hit_text"]))
    same = F.col(id_column).eqNullSafe(F.col("_hit")) & (F.xxhash64(text) == F.col("_hit_text"))
    if whole:
        return docs.join(hit, same, "left_anti")
    # A piece is a word with what follows it; text before the first word is a piece of its own.
    pieces = F.split(text, f"(?<=[{OTHER_CHARACTERS}])(?=[^{OTHER_CHARACTERS}])")
    ahead = F.col(text).rlike(f"^[{OTHER_CHARACTERS}]").cast("int")
    inside = lambda word: F.exists("spans", lambda span: (span["start"] <= word) & (word < span["end"]))
    rest = F.array_join(F.filter(pieces, lambda piece, place: ~inside(place - ahead)), "")
    kept = F.when(F.col("spans").isNull(), F.col(text)).otherwise(rest)
    return docs.join(hit, same, "left").withColumn(text, kept).select(*docs.columns)
