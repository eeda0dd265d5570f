"""Find credentials in texts: one automaton for all rules reads every byte once, and only the few stretches
where it sees a match are read by the rules' own expressions, which give the exact spans."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudflow.llm.automaton import Automaton, compile_rules
from fraudflow.llm.text import chunks


@dataclass(frozen=True)
class Rule:
    """``pattern`` gives the spans, leftmost first and as long as it can; spans whose ``group`` is shorter
    than ``least`` are dropped. ``sign`` is what any kept span contains, for the automaton."""

    kind: str
    pattern: str
    sign: str
    group: int = 0
    least: int = 1


def any_case(word: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)


NAMES = "|".join(map(any_case, ["password", "passwd", "secret", "token", "api_?key"]))
ASSIGNED = rf"""({NAMES})["']?\x20*[:=]\x20*["']?"""
BASE_RULES = [
    Rule("assign", ASSIGNED + r"([A-Za-z0-9+/_.=-]+)", ASSIGNED + r"[A-Za-z0-9+/_.=-]", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]", 0, 20),
    Rule("hex", r"[0-9a-f]+", r"[0-9a-f]{24}", 0, 24),
]
# Published prefixes of further credentials: code hosting and chat tokens, signed web tokens, private keys.
MORE_RULES = [
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", r"gh[pousr]_[A-Za-z0-9]", 0, 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", r"xox[abprs]-[A-Za-z0-9-]", 0, 15),
    Rule("signed", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", r"\.eyJ[A-Za-z0-9_-]", 0, 30),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"PRIVATE KEY-----"),
]
RULES = [*BASE_RULES, *MORE_RULES]
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))


def find_spans(texts: list[bytes], rules: list[Rule], automaton: Automaton) -> dict[int, list[tuple[int, int, int]]]:
    """Per text that has any: (start, rule, end) in code points, in this order."""
    # A line end between texts is no part of any rule, so no match crosses it.
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    found = automaton.found[automaton.scan(data)]
    hits = np.flatnonzero(found)
    if not len(hits):
        return {}
    whole = data.tobytes()
    ends = np.cumsum([len(text) + 1 for text in texts])
    resets = np.flatnonzero(automaton.resets[data])
    after = np.searchsorted(resets, hits)  # between two resets stand whole matches only
    spans: dict[int, list[tuple[int, int, int]]] = {}
    for r, rule in enumerate(rules):
        pattern = re.compile(rule.pattern.encode())
        for gap in np.unique(after[found[hits] >> r & 1 == 1]).tolist():
            low, high = int(resets[gap - 1]) + 1 if gap else 0, int(resets[gap])
            text = int(np.searchsorted(ends, low, side="right"))
            for match in pattern.finditer(whole, low, high):
                if match.end(rule.group) - match.start(rule.group) >= rule.least:
                    spans.setdefault(text, []).append((match.start(), r, match.end()))
    for text, own in spans.items():
        start = int(ends[text]) - len(texts[text]) - 1
        if texts[text].isascii():
            own[:] = sorted((s - start, r, e - start) for s, r, e in own)
        else:
            points = np.cumsum((data[start:ends[text]] & 0xC0) != 0x80) - 1
            own[:] = sorted((int(points[s - start]), r, int(points[e - start])) for s, r, e in own)
    return spans


def find_secrets(docs: DataFrame, keep: list[str], text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """Each document's ``keep`` columns and ``secrets``: kind, start and end (exclusive) of every span in code
    points, by start. Spans of one kind do not overlap, those of different kinds may. A null or empty text
    has none."""
    automaton = compile_rules([rule.sign for rule in rules])
    if not automaton.resets[10]:
        raise ValueError("secrets may not contain line ends")
    source = docs.select(*keep, F.col(text).alias("_text"))
    schema = source.drop("_text").schema.add("secrets", SPANS)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "_text"):
            spans = find_spans([texts.text(i) for i in range(len(texts))], rules, automaton)
            column = [[{"kind": rules[r].kind, "start": s, "end": e} for s, r, e in spans.get(i, [])]
                      for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(column, kind)],
                                             [*rows.schema.names[:-1], "secrets"])

    return source.mapInArrow(search, schema)


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]", rules: list[Rule] = RULES) -> DataFrame:
    """The same rows and columns with every found span replaced by ``mask``; overlapping spans are one."""
    automaton = compile_rules([rule.sign for rule in rules])
    at = docs.columns.index(text)

    def clean(value: str, spans: list[tuple[int, int, int]]) -> str:
        parts, done = [], 0
        for start, _, end in spans:
            if start >= done:
                parts += [value[done:start], mask]
            done = max(done, end)
        return "".join([*parts, value[done:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, text):
            spans = find_spans([texts.text(i) for i in range(len(texts))], rules, automaton)
            if spans:
                values = rows.column(at).to_pylist()
                for i, own in spans.items():
                    values[i] = clean(values[i], own)
                rows = rows.set_column(at, rows.schema.field(at), pa.array(values, rows.schema.field(at).type))
            yield rows

    return docs.mapInArrow(replace, docs.schema)


def secret_digest(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document: spans of each base kind counted, a digest of the base spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")
    line = lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    base = F.filter("secrets", lambda span: span["kind"].isin([rule.kind for rule in BASE_RULES]))
    return find_secrets(docs, [id_column]).select(
        id_column,
        *(count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(F.array_join(F.transform(base, line), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", line), ",").alias("spans"))
