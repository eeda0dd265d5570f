"""Byte-level byte-pair encoding as recursive queries.

Each task loads the merge table into an in-process SQL engine. A text splits into pieces by the
vocabulary's pattern; of all pieces that are new to the task, token-position rows join the merge table, and
every round contracts each piece's leftmost pair of lowest rank until no pair is left. Decoding is an
ordered aggregation of the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudflow.llm.text import chunks, give_back

# The split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as Unicode defines it, whatever the regular expression library's \s holds.
SPACE = r"\t-\r \x85\xa0  -     　"
SPLIT = PATTERN.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"(?!\S)", f"(?![^{SPACE}])")

# Encoded pieces a worker remembers from task to task: the newest this many, and as many that were met before them.
REMEMBERED = 250_000
# Bytes of new pieces in one recursive query, or tokens in one decoding query, each a row in memory.
BATCH_ROWS = 100_000
# Bytes of text that are split into pieces at a time.
CHUNK = 2 << 20

# One row per token of a piece: place, piece, token, next token, next and previous place, and the pair's merge
# as (rank of the merged token, place), so that the least is the leftmost pair of lowest rank. Only the latest row of
# each place is kept. A round gives new rows to the places around each piece's merge; a place merged away has no token.
ENCODE = """
WITH RECURSIVE step(i, w, t, nt, n, p, k) USING KEY (i) AS (
    SELECT a.i, a.w, a.t, a.nt, a.n, a.p, (m.merged::BIGINT << 32) | a.i
    FROM (SELECT i, w, t, lead(t) OVER o AS nt, lead(i) OVER o AS n, lag(i) OVER o AS p
          FROM bytes WINDOW o AS (PARTITION BY w ORDER BY i)) a
    LEFT JOIN merges m ON m.l = a.t AND m.r = a.nt
    UNION
    SELECT a.i, a.w, a.t, a.nt, a.n, a.p, (m.merged::BIGINT << 32) | a.i
    FROM (SELECT s.i, s.w,
                 CASE WHEN s.i = u.gone THEN NULL WHEN s.i = u.b THEN u.merged ELSE s.t END AS t,
                 CASE WHEN s.i = u.gone THEN NULL WHEN s.i = u.b THEN u.nt WHEN s.n = u.b THEN u.merged ELSE s.nt END AS nt,
                 CASE WHEN s.i = u.b THEN u.n ELSE s.n END AS n,
                 CASE WHEN s.p = u.gone THEN u.b ELSE s.p END AS p
          FROM (SELECT g.b, g.merged, c.i AS gone, c.nt, c.n, unnest([g.b, c.i, own.p, c.n]) AS i
                FROM (SELECT w, (min(k) & 4294967295)::INT AS b, (min(k) >> 32)::INT AS merged
                      FROM recurring.step WHERE w IN (SELECT w FROM step) GROUP BY w HAVING min(k) IS NOT NULL) g
                JOIN recurring.step own ON own.i = g.b
                JOIN recurring.step c ON c.i = own.n) u
          JOIN recurring.step s ON s.i = u.i) a
    LEFT JOIN merges m ON m.l = a.t AND m.r = a.nt
)
SELECT w, t FROM step WHERE t IS NOT NULL ORDER BY i
"""
# One thread runs the query, so the rows reach the aggregation in the order of the subquery. Sorting all of them
# at once takes a quarter of the time that string_agg(s, '' ORDER BY i) needs to sort text by text.
DECODE = "SELECT d, string_agg(s, '') AS s FROM (SELECT d, s FROM ids JOIN tokens USING (t) ORDER BY i) GROUP BY d"


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens and ranks of a vocabulary file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Pieces:
    """Encoded pieces of one vocabulary, which the tasks of a worker share."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def renew(self) -> None:
        """Once enough pieces are known, forget those not met since the last time."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known


_pieces = Pieces("")


def shared_pieces(vocabulary: str) -> Pieces:
    """The worker's encoded pieces; those of another vocabulary are given up."""
    global _pieces
    if _pieces.vocabulary != vocabulary:
        _pieces = Pieces(vocabulary)
    return _pieces


class Codec:
    """Encodes and decodes with one vocabulary; the engine and its tables live as long as a task."""

    def __init__(self, ranks: dict[bytes, int], pieces: Pieces):
        self.ranks = ranks
        self.pieces = pieces
        self.split = regex.compile(SPLIT)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[token[:k]], ranks[token[k:]], rank) for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        self.sql = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        self._table("new_merges", l=[p[0] for p in pairs], r=[p[1] for p in pairs], merged=[p[2] for p in pairs])
        self.sql.execute("CREATE TABLE merges AS FROM new_merges")
        # A byte stands for the character with its number, so that text functions can join tokens.
        tokens = pa.table({"t": pa.array(list(ranks.values()), pa.int32()), "s": [t.decode("latin-1") for t in ranks]})
        self.sql.register("new_tokens", tokens)
        self.sql.execute("CREATE TABLE tokens AS FROM new_tokens")

    def _table(self, name: str, **columns) -> None:
        self.sql.register(name, pa.table({key: pa.array(value, pa.int32()) for key, value in columns.items()}))

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces by the recursive query; a piece that is a token itself needs none."""
        todo = []
        for piece in pieces:
            rank = self.ranks.get(piece.encode())
            if rank is None:
                todo.append(piece)
            else:
                self.pieces.known[piece] = rank.to_bytes(4, "little")
        sizes = np.array([len(piece.encode()) for piece in todo], np.int64)
        groups = np.cumsum(sizes) // BATCH_ROWS
        for group in np.unique(groups):
            low, high = np.searchsorted(groups, [group, group + 1])
            data = np.frombuffer("".join(todo[low:high]).encode(), np.uint8)
            self._table("bytes", i=np.arange(len(data)), w=np.repeat(np.arange(high - low), sizes[low:high]),
                        t=self.single[data])
            made = self.sql.sql(ENCODE).to_arrow_table()
            ids = made["t"].to_numpy().astype("<u4").tobytes()
            ends = (np.searchsorted(made["w"].to_numpy(), np.arange(high - low + 1)) * 4).tolist()
            for piece, start, end in zip(todo[low:high], ends, ends[1:]):
                self.pieces.known[piece] = ids[start:end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        split = [self.split.findall(text) for text in texts]
        self.pieces.renew()
        known, older = self.pieces.known, self.pieces.older
        new = set().union(*split) - known.keys()
        met = new & older.keys()
        known.update((piece, older[piece]) for piece in met)
        self._learn(sorted(new - met))
        return [b"".join(map(known.__getitem__, own)) for own in split]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each list of ids (as ``encode`` gives them) stands for."""
        sizes = np.array([len(own) // 4 for own in ids], np.int64)
        groups = np.cumsum(sizes) // BATCH_ROWS
        out = [b""] * len(ids)
        for group in np.unique(groups):
            low, high = np.searchsorted(groups, [group, group + 1])
            flat = np.frombuffer(b"".join(ids[low:high]), "<u4").astype(np.int32)
            self._table("ids", d=np.repeat(np.arange(low, high), sizes[low:high]), t=flat, i=np.arange(len(flat)))
            made = self.sql.sql(DECODE).to_arrow_table()
            for text, value in zip(made["d"].to_pylist(), made["s"].to_pylist()):
                out[text] = value.encode("latin-1")
        return out


def encode_texts(docs: DataFrame, keep: list[str], vocabulary: str, text: str = "text") -> DataFrame:
    """Each document's ``keep`` columns, ``token_ids`` (packed as little-endian unsigned 32-bit integers) and
    ``decoded``, the bytes these ids stand for.

    ``vocabulary`` is the path of the file with the tokens' ranks; it is read once and sent to the tasks. Every
    match of the split pattern is encoded separately and no text is read as a special token. A null text
    counts as an empty one, which has no tokens.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    source = docs.select(*keep, F.col(text).alias("_text"))
    schema = source.drop("_text").schema.add("token_ids", "binary").add("decoded", "binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back()
        codec = Codec(ranks.value, shared_pieces(vocabulary))
        for rows, _ in chunks(batches, "_text", CHUNK):
            ids = codec.encode(pc.fill_null(rows.column("_text"), "").to_pylist())
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(ids, pa.binary()), pa.array(codec.decode(ids), pa.binary())],
                                             [*rows.schema.names[:-1], "token_ids", "decoded"])
            give_back()
        codec.sql.close()
        give_back()

    return source.mapInArrow(encode, schema)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digest(docs: DataFrame, vocabulary: str, id_column: str = "doc_id") -> DataFrame:
    """Per document: its number of tokens, and digests of the packed ids and of the bytes they decode to."""
    return encode_texts(docs, [id_column], vocabulary).select(
        id_column, (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
