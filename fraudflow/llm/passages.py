"""Remove passages that repeat across documents, sentence by sentence.

From every sentence a run of consecutive sentences goes on until it is long enough to count, and to every sentence
one comes from as far back as it must. All runs of the corpus meet in one shuffle by their hashes. A run that stands
somewhere earlier too is a repeat, and the sentences it covers go; the first occurrence stays. A repeated passage of
any length is covered whole by such runs, however short its sentences are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudflow.llm.text import SPACES, Texts, chunks, mix, owners, prefixes, runs, span_hashes

ENDS = np.isin(np.arange(256), list(b".!?"))
FULL_STOPS = [0xE38082, 0xEFBC81, 0xEFBC9F]  # in UTF-8, as those below
# Letters written without spaces between words: Thai, Lao and Tibetan; Burmese; Khmer; Chinese and Japanese.
UNSPACED = [(0xE0B880, 0xE0BFBF), (0xE18080, 0xE1829F), (0xE19E80, 0xE19FBF), (0xE2BA80, 0xE9BFBF),
            (0xEFA480, 0xEFABBF), (0xEFBC80, 0xEFBE9F), (0xF0A080, 0xF0B3BF)]
# A word counts as two of these letters.
WORD, LETTER = 2, 1
# A longer sentence is cut after words chosen by their hash, one in so many, so that its copies are cut alike.
LONG, ONE_IN = 12, 6


def unspaced_letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte (exclusive) of each letter of a script without spaces, and its first three bytes."""
    at = np.flatnonzero(data[:max(len(data) - 2, 0)] >= 0xE0)
    code = (data[at].astype(np.int64) << 16) | (data[at + 1].astype(np.int64) << 8) | data[at + 2]
    known = np.zeros(len(at), bool)
    for low, high in UNSPACED:
        known |= (code >= low) & (code <= high)
    at, code = at[known], code[known]
    return at, at + 3 + (code >= 0xF00000), code


def sentences(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sentences end with a full stop, ``!`` or ``?`` before a space, at a line end, or where a long one is cut.
    In scripts without spaces every letter is a word, and their full stops need no space.

    Returns the first byte of each sentence and the text it belongs to; the first word of each and the length before
    it, both with one more entry that closes the last; and prefix sums of the word hashes.
    """
    letters, after, code = unspaced_letters(texts.data)
    starts, ends, first = runs(texts, ~SPACES[texts.data], np.append(letters, after))
    owner = owners(first)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(1, np.int64),) * 2 + (np.zeros(1, np.uint64),)
    hashes = span_hashes(prefixes(texts.data), starts, ends)
    lines = np.searchsorted(np.flatnonzero(texts.data == 10), starts)
    last = ENDS[texts.data[ends - 1]]
    last[np.searchsorted(starts, letters[np.isin(code, FULL_STOPS)])] = True
    last[:-1] |= (lines[1:] != lines[:-1]) | (owner[1:] != owner[:-1])
    last[-1] = True
    size = np.full(len(starts), WORD)
    size[np.searchsorted(starts, letters)] = LETTER
    before = np.append(0, np.cumsum(size))
    begins = np.flatnonzero(np.append(True, last))
    long = np.repeat(np.diff(before[begins]) > LONG * WORD, np.diff(begins))
    last |= long & (hashes % np.uint64(ONE_IN) == 0)
    begins = np.flatnonzero(np.append(True, last))
    return starts[begins[:-1]], owner[begins[:-1]], begins, before[begins], prefixes(hashes)


def shortest_runs(owner: np.ndarray, before: np.ndarray, length: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last sentence (exclusive) of the shortest runs within a text that have ``length`` sentences and the
    length ``least``: one from every sentence, and one up to every sentence.

    Of a longer repeated passage the runs from its sentences miss the last ones and those up to them miss the first;
    together they cover it.
    """
    n = len(owner)
    begin = np.arange(n)
    end = np.maximum(begin + length, np.searchsorted(before, before[:-1] + least))
    until = begin + 1
    start = np.minimum(until - length, np.searchsorted(before, before[1:] - least, side="right") - 1)
    forth = end <= np.searchsorted(owner, owner, side="right")
    back = start >= np.searchsorted(owner, owner)
    back[back] = end[start[back]] != until[back]  # else it is the run from its first sentence
    return np.append(begin[forth], start[back]), np.append(end[forth], until[back])


def standing_earlier(run: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which of the runs stand at a smaller place too."""
    order = np.lexsort((place, run))
    new = np.append(True, run[order][1:] != run[order][:-1])[:len(run)]
    first = place[order][new][np.cumsum(new) - 1]
    earlier = np.zeros(len(run), bool)
    earlier[order] = place[order] != first
    return earlier


def document_places(rows: pa.RecordBatch) -> np.ndarray:
    """The documents numbered by ``_id`` and ``_print``, nulls first; rows that agree in both share a number."""
    ids = pc.rank(rows.column("_id"), "ascending", null_placement="at_start", tiebreaker="dense").to_numpy()
    prints = rows.column("_print").to_numpy()
    order = np.lexsort((prints, ids))
    places = np.zeros(len(order), np.int64)
    places[order[1:]] = np.cumsum((np.diff(ids[order]) != 0) | (prints[order][1:] != prints[order][:-1]))
    return places


def sentence_runs(docs: DataFrame, length: int, least_words: int) -> DataFrame:
    """One row per run of ``shortest_runs``: the document's columns ``_id`` and ``_print``, the run's first sentence
    ``at``, its number of sentences ``size`` and the hash ``run`` of its words.

    A run that stands earlier among the texts at hand is ``known`` as a repeat and needs no comparison with others. Its
    ``run`` is a number of its own, so that the copies of a frequent passage do not all meet in one place.
    """
    schema = (docs.drop("_text").schema.add("at", "integer").add("size", "integer").add("run", "long")
              .add("known", "boolean"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "_text"):
            _, owner, words, before, total = sentences(texts)
            begin, end = shortest_runs(owner, before, length, least_words * WORD)
            order = np.argsort(begin, kind="stable")
            begin, end = begin[order], end[order]
            number = begin - np.searchsorted(owner, owner[begin])
            run = span_hashes(total, words[begin], words[end])
            place = (document_places(rows)[owner[begin]] << 32) + number
            known = standing_earlier(run, place)
            run[known] = mix(run[known] + place[known].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [*(column.take(pa.array(owner[begin])) for column in rows.columns[:-1]), pa.array(number, pa.int32()),
                 pa.array(end - begin, pa.int32()), pa.array(run.view(np.int64)), pa.array(known)], schema.names)

    return docs.mapInArrow(hashed, schema)


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 2,
                           least_words: int = 12) -> DataFrame:
    """One row per document: its id, ``n_sentences``, ``n_removed`` and the text left.

    Removed is every sentence inside a run of ``length`` sentences and ``least_words`` words or more that also
    stands earlier: in a document with a smaller id, or further up in the same one. Words are compared as
    written, spaces between them are not; in scripts without spaces two letters count as a word. Rows that agree in id and text are one document and all keep what it
    keeps. A null text stays null; documents without repeats keep their text byte for byte.
    """
    marked = docs.select(F.col(id_column).alias("_id"), F.xxhash64(text).alias("_print"), F.col(text).alias("_text"))
    # Every run is shuffled once. Equal places have equal ranks, so rows that are one document are first together.
    same = Window.partitionBy("known", "run").orderBy("_id", "_print", "at")
    repeats = (sentence_runs(marked, length, least_words).withColumn("_rank", F.rank().over(same))
               .where("known or _rank > 1")
               .groupBy("_id", "_print").agg(F.collect_set(F.struct("at", "size")).alias("_runs"))
               .withColumnsRenamed({"_id": "_of", "_print": "_of_print"}))
    joined = marked.join(repeats, F.col("_id").eqNullSafe(F.col("_of")) & (F.col("_print") == F.col("_of_print")), "left")
    schema = (marked.select(F.col("_id").alias(id_column)).schema.add("n_sentences", "long").add("n_removed", "long")
              .add("text", "string"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "_text"):
            starts, owner, *_ = sentences(texts)
            first = np.searchsorted(owner, np.arange(len(texts) + 1))
            values, gone = rows.column("_text").to_pylist(), np.zeros(len(texts), np.int64)
            for i, own in enumerate(rows.column("_runs").to_pylist()):
                if own:
                    drop = np.zeros(first[i + 1] - first[i], bool)
                    for run in own:
                        drop[run["at"]:run["at"] + run["size"]] = True
                    edges = [*starts[first[i]:first[i + 1]].tolist(), int(texts.ends[i])]
                    values[i] = b"".join(texts.data[low:high].tobytes() for low, high, out
                                         in zip(edges, edges[1:], drop.tolist()) if not out).decode()
                    gone[i] = drop.sum()
            yield pa.RecordBatch.from_arrays([rows.column("_id"), pa.array(np.diff(first)), pa.array(gone),
                                              pa.array(values, pa.string())], schema.names)

    return joined.select("_id", "_runs", "_text").mapInArrow(remove, schema)
