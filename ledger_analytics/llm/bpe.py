"""Byte-level BPE encoding and decoding of whole texts of any length.

A long text is cut into chunks that overlap.  Each chunk is split into
pre-tokens on its own, in parallel; a cut is then moved to the first position
in the overlap where both neighbours start a pre-token after a character that is
not white space.  The split pattern never looks back, so from such a position on
both agree.  It looks ahead only at the end of white space, so the piece before is
split as in the whole text too, and encoding each piece gives exactly its ids.
"""

from __future__ import annotations

import base64

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from ledger_analytics.llm.common import id_and_text, map_rows, written

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CHUNK = 65_536
OVERLAP = 1_024


def read_ranks(path: str) -> bytes:
    """The content of a rank file: base64 token and rank on each line."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines()) if token}


def chunk_edges(text: str, is_first: bool, is_last: bool, chunk: int, overlap: int) -> tuple:
    """Pre-token starts in the overlaps at both ends of a chunk, relative to the overlap's start.

    Those at the end leave out starts after white space, where no cut is safe.
    """
    starts = [m.start() for m in regex.finditer(PATTERN, text)]
    # The last pre-token of a chunk may go on beyond its end, so positions after
    # it prove nothing; those up to its start do.
    head = [] if is_first else [s for s in starts if s < overlap]
    tail = [] if is_last else [s - chunk for s in starts if s >= chunk and not text[s - 1].isspace()]
    return head, tail


def cut_positions(heads: list[list[int]], tails: list[list[int]], chunk: int) -> list[int]:
    """Where the pieces of a text start, from the edges of its chunks in order.

    Each cut is the first position where two neighbours agree.  A chunk without
    such a position (one unbroken run longer than the overlap) breaks the chain:
    from the last sure cut on the text then stays one piece.
    """
    cuts = [0]
    for k in range(1, len(heads)):
        common = set(heads[k]) & set(tails[k - 1])
        if not common:
            break
        cuts.append(k * chunk + min(common))
    return cuts


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
           chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(doc_id, token_ids): each whole text as ids, packed as little-endian unsigned 32-bit integers.

    Special tokens are ordinary text.  Null or empty text gives no ids.  Every
    input row gives one row, repeated ids included.
    """
    texts = id_and_text(docs, id_col, text_col)
    is_long = F.length("text") > chunk
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast({"ranks": ranks})

    def encoder():
        # A worker process keeps the broadcast value, and with it the encoding, for all its tasks.
        held = vocabulary.value
        if "encoding" not in held:
            held["encoding"] = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                                                 mergeable_ranks=parse_ranks(held["ranks"]))
        return lambda *row: (*row[:-1], np.array(held["encoding"].encode_ordinary(row[-1]), "<u4").tobytes())

    short = map_rows(texts.where(~is_long), "doc_id long, token_ids binary", encoder)

    # A row number of its own keeps repeated ids apart.
    long_texts = written(texts.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    chunks = map_rows(
        long_texts.select("row", "text"), "row long, chunks array<string>",
        lambda: lambda row, text: (row, [text[at:at + chunk + overlap] for at in range(0, len(text), chunk)]),
    ).select("row", F.size("chunks").alias("n"), F.posexplode("chunks").alias("k", "text")).select("row", "k", "n", "text")
    edges = map_rows(
        chunks.repartition("row", "k"), "row long, k int, head array<int>, tail array<int>",
        lambda: lambda row, k, n, text: (row, k, *chunk_edges(text, k == 0, k == n - 1, chunk, overlap)))
    bounds = map_rows(
        edges.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("k", "head", "tail"))).alias("edges")),
        "row long, cuts array<int>",
        lambda: lambda row, edges: (row, cut_positions([e["head"] for e in edges], [e["tail"] for e in edges], chunk)))
    pieces = map_rows(
        long_texts.join(bounds, "row").select("row", "doc_id", "text", "cuts"),
        "row long, doc_id long, pieces array<string>",
        lambda: lambda row, doc_id, text, cuts: (row, doc_id, [text[a:b] for a, b in zip(cuts, [*cuts[1:], None])]),
    ).select("row", "doc_id", F.posexplode("pieces").alias("k", "text"))
    encoded = map_rows(pieces.repartition("row", "k"), "row long, doc_id long, k int, token_ids binary", encoder)
    joined = map_rows(
        encoded.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.struct("k", "token_ids"))).alias("parts")),
        "doc_id long, token_ids binary",
        lambda: lambda row, doc_id, parts: (doc_id, b"".join(p["token_ids"] for p in parts)))
    return short.unionByName(joined)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with ``content``: the bytes of each row's packed ``token_ids``."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(ranks)
    columns = encoded.columns
    at = columns.index("token_ids")

    def make():
        pieces = [b""] * (1 + max((tokens := parse_ranks(vocabulary.value)).values()))
        for token, rank in tokens.items():
            pieces[rank] = token
        return lambda *row: (*row, b"".join(
            [pieces[i] for i in np.frombuffer(row[at] or b"", "<u4").tolist()]))

    return map_rows(encoded, StructType([*encoded.schema, StructField("content", BinaryType())]), make)
