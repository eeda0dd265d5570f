"""Remove every byte that stands in a long string which also occurs elsewhere, by merging sorted suffixes.

Sorting a suffix at every byte is not needed. In each string of the given length one place is chosen by the
hashes of its parts, so equal strings choose equal places, about one in fifty bytes. Suffixes are sorted from
those places only whose next bytes occur twice or more: every task sorts its own, front-codes the run (each
suffix keeps what differs from the one before) and sends it to the task that merges runs with equal beginnings.
A loser tree merges them and never compares a prefix again that it knows to be common. Suffixes that hang
together in the merged order are then compared on both sides of their places, which gives the exact strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudflow.llm.stage import staged
from fraudflow.llm.text import Texts, chunks, mix, powers, prefixes, span_hashes

LENGTH = 200
PART = LENGTH // 2
SLIDE = LENGTH - PART  # places a part can take in a string, less one
SEGMENT = 1 << 22
BUCKET_ROWS = 20_000


def chosen_places(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The places chosen in all strings of ``LENGTH`` bytes, ascending, and the hash of the part at each.

    A string's place is where its part of least hash begins, the leftmost of equals.
    """
    inside = np.zeros(len(texts.data) + 1, np.int8)
    long = texts.ends - texts.starts >= LENGTH
    np.add.at(inside, texts.starts[long], 1)
    np.add.at(inside, texts.ends[long] - LENGTH + 1, -1)
    strings = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    if not len(strings):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(texts.data) - PART + 1)
    parts = span_hashes(prefixes(texts.data), at, at + PART)
    found = []
    for low in range(0, len(parts), SEGMENT):  # the low bits number the places of one segment
        own = parts[low:low + SEGMENT + SLIDE]
        least = (own & ~np.uint64(2 * SEGMENT - 1)) | np.arange(len(own), dtype=np.uint64)
        width = 1
        while 2 * width <= SLIDE + 1:
            least = np.minimum(least[:-width], least[width:]) if len(least) > width else least[:0]
            width *= 2
        rest = SLIDE + 1 - width
        least = np.minimum(least[:-rest], least[rest:]) if len(least) > rest else least[:0]
        some = strings[np.searchsorted(strings, low):np.searchsorted(strings, low + min(SEGMENT, len(least)))] - low
        found.append(np.unique(least[some] & np.uint64(2 * SEGMENT - 1)).astype(np.int64) + low)
    places = np.unique(np.concatenate(found))
    return places, parts[places]


def places_in(docs: DataFrame) -> DataFrame:
    """The chosen places of rows with ``mark`` and ``_text``: ``part`` (its hash), ``mark`` and ``at``."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "_text"):
            places, parts = chosen_places(texts)
            owner = np.searchsorted(texts.ends, places, side="right")
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts.view(np.int64)), rows.column("mark").take(pa.array(owner)),
                 pa.array(places - texts.starts[owner], pa.int32())], ["part", "mark", "at"])

    return docs.select("mark", "_text").mapInArrow(choose, "part long, mark binary, at int")


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree in their first ``known`` bytes."""
    high = min(len(a), len(b))
    if a[known:high] == b[known:high]:
        return high
    while high - known > 1:
        middle = (known + high) // 2
        if a[known:middle] == b[known:middle]:
            known = middle
        else:
            high = middle
    return known


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs of strings, each with its strings' common prefix with the one before.

    Returns the merged order as (run, number in the run) and each string's common prefix with the one before it.
    Inner nodes of the tree hold the losers of their matches. Every waiting string knows its common prefix with
    the last winner: the longer prefix is the smaller string, and only equals are compared, from there on.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    now: list[bytes | None] = [run[0][0] if run[0] else None for run in runs] + [None] * (size - len(runs))
    common, number = [0] * size, [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser) of a match."""
        x, y = now[a], now[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        shared = common_prefix(x, y, common[a])
        first, second = (a, b) if x[shared:shared + 1] <= y[shared:shared + 1] else (b, a)
        common[second] = shared
        return first, second

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if size > 1 else 0
    order, shared = [], []
    while now[winner] is not None:
        order.append((winner, number[winner]))
        shared.append(common[winner])
        number[winner] += 1
        strings, prefix = runs[winner]
        if number[winner] < len(strings):
            now[winner], common[winner] = strings[number[winner]], prefix[number[winner]]
        else:
            now[winner] = None
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return order, shared


RUN = "bucket int, size int, places binary, marks binary, at binary, common binary, lengths binary, rests binary, before binary"


def sorted_runs(texts: DataFrame, buckets: int) -> DataFrame:
    """One row per task's chunk and bucket: the front-coded run of its suffixes of ``LENGTH`` bytes, with up to
    ``SLIDE`` bytes that stand before each. Suffixes with equal first parts go to the same bucket; those equal on
    both sides are one suffix with several places, so what many documents share stays small."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "_text"):
            spots = rows.column("spots")
            owner = np.repeat(np.arange(len(texts)), np.diff(spots.offsets.to_numpy()))
            at = spots.flatten().to_numpy().astype(np.int64)
            place = at + texts.starts[owner]
            bucket = span_hashes(prefixes(texts.data), place, place + PART) % np.uint64(buckets)
            data, marks = texts.data.tobytes(), rows.column("mark").to_pylist()
            after = [data[p:min(p + LENGTH, e)] for p, e in zip(place.tolist(), texts.ends[owner].tolist())]
            before = [data[max(p - SLIDE, s):p] for p, s in zip(place.tolist(), texts.starts[owner].tolist())]
            alike: dict[tuple[bytes, bytes], list[int]] = {}
            for i, around in enumerate(zip(before, after)):
                alike.setdefault(around, []).append(i)
            groups: dict[int, list[int]] = {}
            for first, *_ in alike.values():
                groups.setdefault(int(bucket[first]), []).append(first)
            out = []
            for b, own in groups.items():
                own.sort(key=after.__getitem__)
                common = [0, *(common_prefix(after[i], after[j], 0) for i, j in zip(own, own[1:]))]
                places = [alike[before[i], after[i]] for i in own]
                every = [i for some in places for i in some]
                out.append({
                    "bucket": b, "size": len(own), "places": np.array([len(x) for x in places], "<i4").tobytes(),
                    "marks": b"".join(marks[owner[i]] for i in every),
                    "at": at[every].astype("<i4").tobytes(), "common": bytes(common),
                    "lengths": bytes(len(after[i]) for i in own) + bytes(len(before[i]) for i in own),
                    "rests": b"".join(after[i][c:] for i, c in zip(own, common)),
                    "before": b"".join(before[i] for i in own)})
            if out:
                yield pa.RecordBatch.from_pylist(out, pa.schema([
                    ("bucket", pa.int32()), ("size", pa.int32()),
                    *((name, pa.binary()) for name in ("places", "marks", "at", "common", "lengths", "rests", "before"))]))

    return texts.select("mark", "spots", "_text").mapInArrow(sort, RUN)


def read_run(run: dict) -> tuple[list[bytes], list[int], list[bytes]]:
    """A front-coded run's suffixes, their common prefixes, and the bytes before them."""
    size, common = run["size"], list(run["common"])
    suffixes, before, last, rest, left = [], [], b"", 0, 0
    for shared, length, ahead in zip(common, run["lengths"][:size], run["lengths"][size:]):
        last = last[:shared] + run["rests"][rest:rest + length - shared]
        suffixes.append(last)
        before.append(run["before"][left:left + ahead])
        rest, left = rest + length - shared, left + ahead
    return suffixes, common, before


def repeated_strings(before: list[bytes], after: list[bytes], group: np.ndarray,
                     places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Strings of ``LENGTH`` bytes around the places that occur twice or more within a group, or in a row that
    stands for several ``places``: for each row with any, (row, start, end) of their unions, relative to its place. Compares 64-bit hashes."""
    n, width = len(after), SLIDE + LENGTH
    rows = np.frombuffer(b"".join(b.rjust(SLIDE, b"\0") + a.ljust(LENGTH, b"\0") for b, a in zip(before, after)),
                         np.uint8).reshape(n, width)
    left, right = np.array([len(b) for b in before]), np.array([len(a) for a in after])
    total = np.zeros((n, width + 1), np.uint64)
    np.cumsum((rows.astype(np.uint64) + np.uint64(1)) * powers(width)[0][:width], axis=1, out=total[:, 1:])
    salt = mix(group.astype(np.uint64) + np.uint64(1))
    twice = np.zeros((n, SLIDE + 3), bool)  # by distance of the string's start before the place, from column 1
    for back in range(SLIDE + 1):
        whole = np.flatnonzero((left >= back) & (right >= LENGTH - back))
        start = SLIDE - back
        own = mix((total[whole, start + LENGTH] - total[whole, start]) * powers(width)[1][start]) ^ salt[whole]
        order = np.argsort(own)
        same = np.flatnonzero(own[order][1:] == own[order][:-1])
        twice[whole, back + 1] = places[whole] > 1
        twice[whole[order[same]], back + 1] = twice[whole[order[same + 1]], back + 1] = True
    row, first = np.nonzero(twice[:, 1:] & ~twice[:, :-1])
    _, last = np.nonzero(twice[:, :-1] & ~twice[:, 1:])
    return row, -(last - 1), LENGTH - first


def merged_repeats(runs: DataFrame) -> DataFrame:
    """Merge each bucket's runs and return the repeated stretches: ``mark``, ``low`` and ``high``."""
    def merge(table: pa.Table) -> pa.Table:
        runs = table.to_pylist()
        read = [read_run(run) for run in runs]
        order, common = merge_runs([(suffixes, shared) for suffixes, shared, _ in read])
        group = np.cumsum(np.array(common) < PART)
        counts = [np.frombuffer(run["places"], "<i4").astype(np.int64) for run in runs]
        begins = [np.cumsum(count) - count for count in counts]
        row, low, high = repeated_strings([read[r][2][i] for r, i in order], [read[r][0][i] for r, i in order], group,
                                          np.array([counts[r][i] for r, i in order]))
        # Each stretch holds at every place that its row stands for.
        run_of, number = (np.array(order, np.int64).reshape(-1, 2)[row].T)
        sizes = np.array([counts[r][i] for r, i in zip(run_of, number)], np.int64)
        first = np.array([begins[r][i] for r, i in zip(run_of, number)], np.int64)
        which = np.repeat(first, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        which += np.cumsum([0, *(count.sum() for count in counts)])[np.repeat(run_of, sizes)]
        at = np.frombuffer(b"".join(run["at"] for run in runs), "<i4")
        place = at[which]
        marks = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(16), len(at), [None, pa.py_buffer(b"".join(run["marks"] for run in runs))]).take(pa.array(which))
        return pa.table({"mark": marks.cast(pa.binary()), "low": place + np.repeat(low, sizes),
                         "high": place + np.repeat(high, sizes)})

    return runs.groupBy("bucket").applyInArrow(merge, "mark binary, low long, high long")


def drop_stretches(texts: DataFrame) -> DataFrame:
    """Per row with ``_text`` and its ``stretches``: ``mark``, n_removed, n_spans and the bytes left, ``kept``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "_text"):
            found = rows.column("stretches")
            owner = np.repeat(np.arange(len(texts)), np.diff(found.offsets.to_numpy()))
            edge = np.zeros(len(texts.data) + 1, np.int64)
            low, high = (found.flatten().field(k).to_numpy() + texts.starts[owner] for k in (0, 1))
            np.add.at(edge, low, 1)
            np.add.at(edge, high, -1)
            out = np.cumsum(edge[:-1]) > 0
            begins = out.copy()
            begins[1:] &= ~out[:-1]
            begins[texts.starts[texts.starts < len(out)]] |= out[texts.starts[texts.starts < len(out)]]
            kept = [texts.data[s:e][~out[s:e]].tobytes() for s, e in zip(texts.starts.tolist(), texts.ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column("mark"), pa.array(texts.count(out)), pa.array(texts.count(begins)),
                 pa.array(kept, pa.binary())], ["mark", "n_removed", "n_spans", "kept"])

    return (texts.select("mark", "stretches", "_text")
            .mapInArrow(cut, "mark binary, n_removed long, n_spans long, kept binary"))


def drop_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, n_bytes, n_removed, n_spans (maximal removed stretches) and ``kept_sha256``,
    a digest of the remaining bytes.

    Removed is every byte inside a string of 200 bytes that also starts anywhere else, in the same document or
    another; all occurrences go, and strings may overlap. A null text counts as an empty one.
    """
    source = docs.select(F.col(id_column).alias("_id"), F.coalesce(text, F.lit("")).alias("_text"))
    source = source.withColumn("mark", F.unhex(F.md5("_text")))
    known = staged(source.select("_id", "mark", F.octet_length("_text").cast("long").alias("n_bytes"),
                                 F.sha2("_text", 256).alias("sha256")), "text-marks")
    single = staged(known.groupBy("mark").agg(F.min("_id").alias("_of"), F.count("*").alias("copies")), "distinct-texts")

    places = places_in(source)
    place = F.xxhash64("mark", "at")
    again = (places.groupBy("part").agg(F.min(place).alias("low"), F.max(place).alias("high"))
             .where("low <> high").select("part"))
    again = staged(again, "repeated-parts")
    spots = places.join(again, "part").groupBy("mark").agg(F.collect_set("at").alias("spots"))
    one = spots.join(single, "mark").withColumnRenamed("mark", "_mark").drop("copies")
    texts = staged(source.join(one, (F.col("mark") == F.col("_mark")) & F.col("_id").eqNullSafe(F.col("_of")))
                   .select("mark", "spots", "_text"), "texts-with-repeats")

    size = texts.agg(F.sum(F.size("spots"))).first()[0] or 0
    stretches = (merged_repeats(sorted_runs(texts, size // BUCKET_ROWS + 1)).distinct().groupBy("mark")
                 .agg(F.collect_list(F.struct("low", "high")).alias("stretches")))
    cut = staged(drop_stretches(texts.join(stretches, "mark"))
                 .select("mark", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")).distinct(), "cut-texts")

    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= LENGTH)
    return known.join(single.drop("_of"), "mark").join(cut, "mark", "left").select(
        F.col("_id").alias(id_column), "n_bytes",
        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copied, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"))
