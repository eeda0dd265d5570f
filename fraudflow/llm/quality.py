"""Quality verdicts by weak supervision: simple rules vote good, bad or abstain, expectation-maximisation
estimates how far each rule can be trusted, and a document stays when it is probably good.

No single rule has to pass. The votes of all documents are counted by pattern first (a few thousand
patterns at most, whatever the corpus), and the rules' accuracies are fitted to those counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudflow.llm.stage import staged
from fraudflow.llm.text import Texts, chunks, owners, prefixes, runs, SPACES, span_hashes, windows

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
LETTERS = np.isin(np.arange(256) | 32, list(range(ord("a"), ord("z") + 1)))
FACTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters",
         "n_shouts", "n_plain_words"]
SHORT = 50  # words

# Before any evidence: the share of good documents, and how often a rule abstains, votes bad and votes good
# on a bad document (first row) and on a good one.
GOOD_PRIOR = 0.9
VOTE_PRIOR = np.array([[0.5, 0.45, 0.05], [0.5, 0.03, 0.47]])


def text_facts(texts: Texts) -> dict[str, np.ndarray]:
    """Counts per text; see ``quality_facts``."""
    spaces = SPACES[texts.data]
    starts, ends, first = runs(texts, ~spaces)
    total = prefixes(texts.data)
    line_starts, line_ends, first_line = runs(texts, texts.data != 10)
    wordy = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_owner = owners(first_line)[wordy]
    lines = np.stack([line_owner.astype(np.uint64), span_hashes(total, line_starts[wordy], line_ends[wordy])])
    distinct = np.unique(lines, axis=1)[0].astype(np.int64) if lines.size else np.zeros(0, np.int64)
    n_lines = np.bincount(line_owner, minlength=len(texts))
    hashes, at = windows(span_hashes(total, starts, ends), first, 3)
    owner = owners(first)
    order = np.lexsort((hashes, owner[at]))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[at][order][1:] == owner[at][order][:-1])
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    repeated = np.zeros(len(starts), bool)
    for k in range(3):
        repeated[at[twice] + k] = True
    noise = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(SYMBOLS[texts.data] | (texts.data == ord("!")), out=noise[1:])
    return {
        "n_words": np.diff(first),
        "word_chars": texts.count(~spaces & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.count(SYMBOLS[texts.data]),
        "n_dup_lines": n_lines - np.bincount(distinct, minlength=len(texts)),
        "n_repeat_words": np.bincount(owner[repeated], minlength=len(texts)),
        "n_lines": n_lines,
        "n_upper": texts.count(UPPER[texts.data]),
        "n_letters": texts.count(LETTERS[texts.data]),
        "n_shouts": texts.count(texts.data == ord("!")),
        "n_plain_words": np.bincount(owner[noise[starts] == noise[ends]], minlength=len(texts)),
    }


def quality_facts(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """What the rules look at, one row per document with its ``keep`` columns.

    Words are runs of anything but spaces, tabs and line ends. ``word_chars`` counts their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier
    line, ``n_repeat_words`` the words inside three-word windows that occur twice or more in the text.
    A null text counts as an empty one.
    """
    source = docs.select(*keep, F.col(text).alias("_text"))
    schema = source.drop("_text").schema
    for fact in FACTS:
        schema = schema.add(fact, "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "_text"):
            facts = text_facts(texts)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], *(pa.array(facts[x], pa.int64()) for x in FACTS)],
                [*rows.schema.names[:-1], *FACTS])

    return source.mapInArrow(count, schema)


def votes() -> list[Column]:
    """Each rule's vote: 2 good, 1 bad, 0 abstain.

    Only plain wording speaks for a document, and not when most of it is the same words again; the other rules
    each know one kind of fault and abstain where they do not see it. In a short text a single repeated phrase is
    most of the words, so there repeats say nothing.
    """
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    fault = lambda seen: F.when(seen, 1).otherwise(0)
    plain, length = per("n_plain_words", "n_words"), per("word_chars", "n_words")
    enough = F.col("n_words") >= SHORT
    return [
        F.when((plain >= 0.95) & ~(enough & mostly_repeats()), 2).when(plain <= 0.8, 1).otherwise(0),
        fault(per("n_symbols", "word_chars") >= 0.05),
        fault(per("n_upper", "n_letters") >= 0.3),
        fault(per("n_shouts", "n_words") >= 0.2),
        fault(per("n_dup_lines", "n_lines") >= 0.3),
        fault(enough & (per("n_repeat_words", "n_words") >= 0.3)),
        fault(~length.between(2.5, 13)),
        fault(F.col("n_words") < SHORT),
    ]


def mostly_repeats() -> Column:
    """Over half of all words stand in repeated three-word windows."""
    return 100 * F.col("n_repeat_words") > 50 * F.col("n_words")


def base_failed() -> Column:
    """The two hard rules: fewer than 50 words, or over half of all words repeated in three-word windows."""
    return (F.col("n_words") < SHORT) | mostly_repeats()


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability of being good for each vote pattern, by expectation-maximisation.

    ``patterns`` holds one row per distinct pattern. Each rule has its own rates of good, bad and no vote
    among good and among bad documents; as many made-up votes as 1% of the documents keep the rates near
    their priors where there is little evidence, so a corpus without bad documents loses none.
    """
    n_rules = patterns.shape[1]
    weight = max(counts.sum() * 0.01, 1.0)
    rates = np.repeat(VOTE_PRIOR[:, None, :], n_rules, axis=1)
    good = GOOD_PRIOR
    posterior = np.full(len(patterns), good)
    for _ in range(rounds):
        score = np.array([np.log([1 - good, good][c]) + np.log(rates[c, np.arange(n_rules), patterns]).sum(axis=1)
                          for c in (0, 1)])
        posterior = 1 / (1 + np.exp(np.clip(score[0] - score[1], -500, 500)))
        for c, share in ((0, 1 - posterior), (1, posterior)):
            for vote in range(3):
                seen = (share * counts) @ (patterns == vote)
                rates[c, :, vote] = seen + weight * VOTE_PRIOR[c, vote]
            rates[c] /= rates[c].sum(axis=1, keepdims=True)
        good = (posterior @ counts + GOOD_PRIOR * weight) / (counts.sum() + weight)
    return posterior


def judge_quality(docs: DataFrame, keep: list[str], text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The facts of ``quality_facts`` with ``quality`` (the probability of being good), ``base_failed`` and
    ``kept``: false when a hard rule failed or the probability is below ``threshold``.

    Empty and null texts fail. An empty table gives an empty result.
    """
    rules = votes()
    pattern = reduce(lambda code, vote: code * 3 + vote, rules, F.lit(0))
    facts = staged(quality_facts(docs, keep, text).withColumn("_pattern", pattern), "quality-facts")
    counted = facts.groupBy("_pattern").count().orderBy("_pattern").collect()  # at most 3 ** rules rows
    codes = np.array([row["_pattern"] for row in counted], np.int64)
    split = codes[:, None] // 3 ** np.arange(len(rules))[::-1] % 3
    fitted = fit_votes(split, np.array([row["count"] for row in counted], float)) if counted else []
    scores = docs.sparkSession.createDataFrame(
        [(int(code), float(p)) for code, p in zip(codes, fitted)], "_pattern int, quality double")
    return (facts.join(F.broadcast(scores), "_pattern", "left").drop("_pattern")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))


def good_documents(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are good with a probability of ``threshold`` or more, with their columns.

    All rules are weighed together and none has to pass, so a clean short text stays. Texts without words go.
    """
    inner = {name: f"_column{i}" for i, name in enumerate(docs.columns)}
    judged = judge_quality(docs.toDF(*inner.values()), list(inner.values()), inner[text])
    return judged.where((F.col("quality") >= threshold) & (F.col("n_words") > 0)).select(*inner.values()).toDF(*inner)
