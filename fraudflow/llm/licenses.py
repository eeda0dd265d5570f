"""Find licence notices in texts, also misspelt ones.

Every notice is cut into one more piece than the edits it may suffer, so at least one piece of a damaged
notice stands unharmed: those exact pieces are looked up first, and only around them does the regular
expression library's bounded-error matching verify the notice and give its span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudflow.llm.text import LOWER, chunks


@dataclass(frozen=True)
class Notice:
    """A phrase in lower case with single spaces, and the edits (letters added, lost or changed) allowed."""

    label: str
    phrase: str
    edits: int = 2


BASE_NOTICES = [
    Notice("mit", "under the mit license", 2),
    Notice("apache-2", "apache license version 2", 2),
    Notice("cc-by-nc", "cc by nc", 0),
]
MORE_NOTICES = [
    Notice("gpl", "gnu general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mpl-2", "mozilla public license version 2", 3),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 6),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-nc", "creative commons attribution non commercial", 3),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("cc-by-sa", "creative commons attribution share alike", 3),
    Notice("cc-by-nd", "creative commons attribution noderivatives", 3),
]

# Word characters: digits, lower-case letters and everything beyond ASCII; the rest separates words.
NORMAL = LOWER.copy()
for low, high in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
    NORMAL[low:high + 1] = 0x20

FOUND = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()), T.StructField("phrase", T.StringType()),
    T.StructField("first_word", T.LongType()), T.StructField("edits", T.IntegerType())]))


def normal_words(texts: list[bytes]) -> np.ndarray:
    """The texts' words in lower case, one space before and after each, a line end after each text."""
    joined = np.frombuffer(b" " + b" \n ".join([*texts, b""]), np.uint8)
    data = NORMAL[joined]
    data[np.cumsum([len(text) + 3 for text in texts], dtype=np.int64) - 1] = 10
    blank = data == 0x20
    blank[1:] &= blank[:-1]
    blank[0] = False
    return data[~blank]


def places(data: bytes, piece: bytes) -> list[int]:
    """Every start of ``piece``, overlapping ones too."""
    found, at = [], data.find(piece)
    while at >= 0:
        found.append(at)
        at = data.find(piece, at + 1)
    return found


def pieces(notice: Notice) -> list[tuple[int, bytes]]:
    """The phrase cut into ``edits + 1`` pieces of about equal length, with their offsets."""
    text = f" {notice.phrase} ".encode() if not notice.edits else notice.phrase.encode()
    cuts = [len(text) * k // (notice.edits + 1) for k in range(notice.edits + 2)]
    return [(low, text[low:high]) for low, high in zip(cuts, cuts[1:])]


def search_notices(data: bytes, notices: list[Notice]) -> list[tuple[int, int, int]]:
    """Notices in normal words: (start of the first word, index of the notice, edits), by start. A phrase that
    stands there word for word has no edits. Where a phrase goes on as a longer one, only the longer one counts: it may
    allow less."""
    found: dict[tuple[int, int], int] = {}
    for n, notice in enumerate(notices):
        found.update(((at + 1, n), 0) for at in places(data, f" {notice.phrase} ".encode()))
        if not notice.edits:
            continue
        phrase = regex.escape(notice.phrase, literal_spaces=True)
        pattern = regex.compile(f"(?b)(?:{phrase}){{e<={notice.edits}}}".encode())
        near = sorted((at - offset - notice.edits, at) for offset, piece in pieces(notice)
                      for at in places(data, piece))
        done = 0
        for low, at in near:
            if at < done:
                continue
            low = max(low, data.rfind(b"\n", 0, at) + 1, 0)
            high = min(low + len(notice.phrase) + 3 * notice.edits, data.find(b"\n", at) % (len(data) + 1))
            match = pattern.search(data, low, high)
            if match:
                start = match.start() + (data[match.start()] == 0x20)
                found.setdefault((data.rfind(b" ", 0, start) + 1, n), max(sum(match.fuzzy_counts), 1))
                done = match.end()
    longer = {n: [m for m, other in enumerate(notices) if other.phrase.startswith(f"{notice.phrase} ")]
              for n, notice in enumerate(notices)}
    return sorted((start, n, edits) for (start, n), edits in found.items()
                  if not any((start, m) in found for m in longer[n]))


def find_notices(docs: DataFrame, keep: list[str], text: str = "text",
                 notices: list[Notice] = [*BASE_NOTICES, *MORE_NOTICES]) -> DataFrame:
    """Each document's ``keep`` columns, ``n_words`` and ``notices``: label, phrase, position of the first
    word, and edits, which are 0 only where the phrase stands word for word. A null or empty text has neither words nor notices."""
    source = docs.select(*keep, F.col(text).alias("_text"))
    schema = source.drop("_text").schema.add("n_words", "long").add("notices", FOUND)
    kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.string()), ("first_word", pa.int64()),
                               ("edits", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "_text"):
            data = normal_words([texts.text(i) for i in range(len(texts))])
            ends = np.flatnonzero(data == 10)
            spaces = np.flatnonzero(data == 0x20)
            until = np.searchsorted(spaces, ends)
            begin = np.append(0, until[:-1])
            column: list[list[dict]] = [[] for _ in ends]
            for start, n, edits in search_notices(data.tobytes(), notices):
                own = int(np.searchsorted(ends, start))
                word = int(np.searchsorted(spaces, start) - begin[own]) - 1
                column[own].append({"label": notices[n].label, "phrase": notices[n].phrase, "first_word": word,
                                    "edits": edits})
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array(np.maximum(until - begin - 1, 0), pa.int64()), pa.array(column, kind)],
                [*rows.schema.names[:-1], "n_words", "notices"])

    return source.mapInArrow(search, schema)


def notice_digest(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document: its words, the exact places of the base phrases, the labels of these and of all notices,
    and a score: 1 for a notice word for word, less by the share of letters that differ, 0 for none."""
    base = F.filter("notices", lambda n: (n["edits"] == 0) & n["phrase"].isin([b.phrase for b in BASE_NOTICES]))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))),
                                          ",")
    closeness = F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["phrase"]))
    return find_notices(docs, [id_column]).withColumn("_base", base).select(
        id_column, "n_words", F.size("_base").cast("long").alias("n_base"),
        F.array_min(F.transform("_base", lambda n: n["first_word"])).alias("first_word"),
        F.array_max(F.transform("_base", lambda n: n["first_word"])).alias("last_word"),
        labels(F.col("_base")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"))
