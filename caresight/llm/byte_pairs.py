"""Byte-level byte-pair encoding and decoding of whole texts, with DuckDB queries inside Spark's tasks.

A text is cut into pieces (words with the space before them, numbers, punctuation, white space), and each
piece is encoded by itself: the bytes are its first tokens, and the leftmost adjacent pair whose union has the lowest
rank is joined until no pair has one.  A recursive query does so for all new pieces of a batch.  Decoding joins the
tokens with the vocabulary and puts their bytes together in order.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from caresight.llm.storage import saved
from caresight.llm.text_arrays import Texts, chunks
from caresight.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Bytes of text encoded at once, and pieces remembered by a worker before it starts afresh.  Both bound memory only.
BATCH_BYTES, KNOWN_PIECES = 1 << 22, 1_000_000
#: Longer pieces join every occurrence of the best pair in one round: a run of one character can be as long as its text.
SHORT_BYTES = 32

LETTER, NUMBER, SPACE, OTHER = range(4)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# A row of ``token`` is a token of a piece, with its right neighbour.  Rank and places of a pair fit into one number, as
# there are at most 32 places.
JOIN_SHORT = """
WITH RECURSIVE token(round, piece, place, id, next_place, next_id) AS (
    SELECT 0, piece, place, id, lead(place) OVER w, lead(id) OVER w FROM start WHERE NOT long WINDOW w AS (PARTITION BY piece ORDER BY place)
    UNION ALL
    (WITH best AS (
        SELECT piece, min(joined * 1024 + place * 32 + next_place) AS pair FROM token JOIN merge ON first = id AND second = next_id GROUP BY piece),
     found AS (SELECT piece, pair // 1024 AS joined, pair // 32 % 32 AS one, pair % 32 AS two FROM best),
     pair AS MATERIALIZED (
        SELECT piece, joined, one, two, next_place AS after, next_id AS after_id FROM found JOIN token USING (piece) WHERE place = two)
     SELECT round + 1, piece, place, CASE WHEN place = one THEN joined ELSE id END, CASE WHEN place = one THEN after ELSE next_place END,
            CASE WHEN place = one THEN after_id WHEN next_place = one THEN joined ELSE next_id END
     FROM token JOIN pair USING (piece) WHERE place <> two))
SELECT piece, list(id ORDER BY place) AS ids
FROM token JOIN (SELECT piece, max(round) AS round FROM token GROUP BY piece) USING (piece, round) GROUP BY piece
"""

# Here a round only returns what changed, and a token that went into its left neighbour has no id any more.  Of pairs
# that overlap, every other one is joined.  Where a new token could join a neighbour at a rank below its own
# (``early``), the piece takes only its leftmost pair in this round.
JOIN_LONG = """
WITH RECURSIVE token(piece, place, id) USING KEY (piece, place) AS (
    SELECT piece, place, id FROM start WHERE long
    UNION
    SELECT piece, unnest([place, next_place]), unnest([joined, NULL]) FROM (
        SELECT *, row_number() OVER (PARTITION BY piece, run ORDER BY n) AS nth, min(n) OVER (PARTITION BY piece) AS leftmost,
               bool_or((before_id, joined) IN (FROM early) OR (joined, after_id) IN (FROM early) OR (joined, joined) IN (FROM early))
                   OVER (PARTITION BY piece) AS alone
        FROM (
            SELECT *, n - row_number() OVER (PARTITION BY piece ORDER BY n) AS run FROM (
                SELECT *, min(joined) OVER (PARTITION BY piece) AS best FROM (
                    SELECT piece, place, id, lead(id) OVER w AS next_id, lead(place) OVER w AS next_place, row_number() OVER w AS n,
                           coalesce(lag(id) OVER w, -1) AS before_id, coalesce(lead(id, 2) OVER w, -1) AS after_id
                    FROM recurring.token WHERE id IS NOT NULL AND piece IN (SELECT piece FROM token)
                    WINDOW w AS (PARTITION BY piece ORDER BY place)) JOIN merge ON first = id AND second = next_id)
            WHERE joined = best))
    WHERE nth % 2 = 1 AND (NOT alone OR n = leftmost))
SELECT piece, list(id ORDER BY place) AS ids FROM token WHERE id IS NOT NULL GROUP BY piece
"""


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], dtype=np.uint8)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def piece_starts(texts: Texts) -> np.ndarray:
    """Where each piece begins.  Pieces fill the texts, so one ends where the next begins.

    They are those of the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    data, n = texts.data, len(texts.data)
    places = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of every character
    code = data[places].astype(np.int32)
    wide = np.flatnonzero(code >= 0x80)
    first, at = code[wide], places[wide]
    length = 2 + (first >= 0xE0) + (first >= 0xF0)
    value = first & (0x7F >> length)
    for k in (1, 2, 3):
        more = length > k
        value[more] = value[more] << 6 | data[at[more] + k] & 0x3F
    code[wide] = value
    kind = character_kinds()[code]
    m = len(code)
    edge = np.zeros(m + 1, dtype=bool)
    edge[np.searchsorted(places, texts.offsets[texts.offsets < n])] = True
    edge[m] = True
    start = edge[:m].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # the last white space before anything else is a piece, or belongs to the next one if it is a plain space
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:m])
    start[last] = True
    start[last[code[last] == 32] + 1] = False
    # endings such as 's end a piece, unless a space or another sign stands before the apostrophe
    padded = np.append(code, [0, 0, 0])
    quote = np.flatnonzero(start & (code == 39))
    one, two = padded[quote + 1], padded[quote + 2]
    size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 2, 0)
    for ending in ("re", "ve", "ll"):
        size[(one == ord(ending[0])) & (two == ord(ending[1])) & ~edge[np.minimum(quote + 2, m)]] = 3
    size[edge[np.minimum(quote + 1, m)]] = 0
    quote, size = quote[size > 0], size[size > 0]
    start[quote + 1] = False
    after = quote + size
    start[after[after < m]] = True
    return places[start]


class Vocabulary:
    """The tokens of a rank file, the pairs that join to one of them, and the pieces encoded so far."""

    def __init__(self, ranks: bytes):
        lines = [line.split() for line in ranks.splitlines() if line]
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        joins = [(ids[t[:k]], ids[t[k:]], i) for t, i in ids.items() for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids]
        self.bytes = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int32)
        # nothing is written to disk: what a query needs is bounded by the batch
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        first, second, joined = (pa.array(column, pa.int32()) for column in zip(*joins))
        self.table("merge", {"first": first, "second": second, "joined": joined})
        self.db.execute("CREATE TABLE early AS SELECT first, second FROM merge WHERE joined < greatest(first, second)")
        self.table("vocabulary", {"id": pa.array(ids.values(), pa.int32()), "bytes": pa.array(ids, pa.binary())})
        self.forget()

    def table(self, name: str, columns: dict[str, pa.Array]) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS FROM given")
        self.db.unregister("given")

    def forget(self) -> None:
        """Start with the pieces that are tokens themselves."""
        self.db.execute("CREATE OR REPLACE TABLE known AS SELECT bytes AS piece, [id] AS ids FROM vocabulary")

    def encode(self, pieces: pa.Array) -> pa.Array:
        """The tokens of each of these different pieces."""
        if self.db.execute("SELECT count(*) FROM known").fetchall()[0][0] > KNOWN_PIECES:
            self.forget()
        self.table("wanted", {"n": pa.array(np.arange(len(pieces), dtype=np.int32)), "piece": pieces})
        new = self.db.sql("SELECT piece FROM wanted ANTI JOIN known USING (piece)").to_arrow_table()["piece"].combine_chunks()
        if len(new):
            offsets = np.frombuffer(new.buffers()[1], dtype=np.int32)[new.offset:new.offset + len(new) + 1]
            sizes = np.diff(offsets)
            data = np.frombuffer(new.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
            self.table("start", {"piece": pa.array(np.repeat(np.arange(len(new), dtype=np.int32), sizes)),
                                 "place": pa.array((np.arange(len(data)) - np.repeat(offsets[:-1] - offsets[0], sizes)).astype(np.int32)),
                                 "id": pa.array(self.bytes[data]), "long": pa.array(np.repeat(sizes > SHORT_BYTES, sizes))})
            self.table("fresh", {"piece": pa.array(np.arange(len(new), dtype=np.int32)), "bytes": new})
            for query in (JOIN_SHORT, JOIN_LONG):
                self.db.execute(f"INSERT INTO known SELECT bytes, ids FROM ({query}) JOIN fresh USING (piece)")
        return self.db.sql("SELECT ids FROM wanted JOIN known USING (piece) ORDER BY n").to_arrow_table()["ids"].combine_chunks()

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of tokens; a token that the vocabulary lacks has none."""
        sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        self.db.register("token", pa.table({"text": np.repeat(np.arange(len(ids), dtype=np.int32), sizes),
                                            "n": np.arange(sizes.sum(), dtype=np.int64), "id": ids.flatten()}))
        rows = self.db.sql("SELECT text, list(bytes ORDER BY n) AS parts FROM token JOIN vocabulary USING (id) GROUP BY text").to_arrow_table().to_batches()
        out: list[bytes] = [b""] * len(ids)
        for batch in rows:
            parts = batch["parts"]
            ends = np.frombuffer(parts.values.buffers()[1], dtype=np.int32)[parts.values.offset:]
            data = parts.values.buffers()[2]
            at = ends[parts.offsets.to_numpy()]
            for text, start, end in zip(batch["text"].to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                out[text] = data[start:end].to_pybytes()
        self.db.unregister("token")
        return pa.array(out, pa.binary())


@lru_cache(maxsize=1)
def _vocabulary(ranks: Broadcast) -> Vocabulary:
    """One for all tasks of a worker, so that it encodes a piece only once."""
    return Vocabulary(ranks.value)


def _encoded(texts: Texts, vocabulary: Vocabulary) -> pa.Array:
    if not len(texts.data):
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    starts = piece_starts(texts).astype(np.int32)
    bounds = np.append(starts, np.int32(len(texts.data)))
    pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(texts.data)]).dictionary_encode()
    tokens = vocabulary.encode(pieces.dictionary).take(pieces.indices)
    ends = tokens.offsets.to_numpy()[np.searchsorted(starts, texts.offsets)]
    return pa.ListArray.from_arrays(pa.array(ends), tokens.flatten())


class BytePairs:
    """Encodes text columns by the ranks of ``path``, a file with one token in base64 and its rank per line.

    A null text counts as empty, and so has no tokens.  No token is special: their names are ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            # a vocabulary has a fixed size, whatever the texts
            ranks = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf(ArrayType(IntegerType()))
        def encode(column: pa.Array) -> pa.Array:
            parts = [_encoded(texts, _vocabulary(ranks)) for texts in chunks(column, BATCH_BYTES)]
            return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

        @F.arrow_udf(BinaryType())
        def decode(column: pa.Array) -> pa.Array:
            return _vocabulary(ranks).decode(column)

        self.encode, self.decode = encode, decode


def token_digests(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every document, and return its number of tokens and digests of both results.

    ``rank_file`` defaults to the 50k vocabulary in the folder that TOKENIZER_DIR names.
    """
    codec = BytePairs(spark, rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    tokens = read_table(spark, root, "documents").select("doc_id", codec.encode("text").alias("ids"))
    both = tokens.select("doc_id", "ids", codec.decode("ids").alias("bytes"))
    return saved(both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                             F.sha2("bytes", 256).alias("decoded_sha256")), "token-digests")
