"""Byte-level BPE token ids of whole texts, and back.

Long texts are cut into overlapping chunks that are split into pre-tokens in parallel. A chunk's
split starts at an arbitrary character, so its first pre-tokens may be wrong; but once it has a
boundary where the previous chunk has one, both agree from there on. The chunks are cut at these
places, and the pieces are encoded like separate texts: BPE never merges across pre-tokens. No cut
lies between white space and a word: white space splits differently at the end of a text.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemart.llm.rows import ROW, numbered, whole_text

#: The split pattern that belongs to the rank file.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 2_048
#: Pre-tokens that start this close to a chunk's end may be parts of a contraction.
UNSURE_CHARS = 3
#: Texts up to this length are split by the encoder alone.
PLAIN_CHARS = 100_000
#: A long run of white space: all of it at the end of a text, all but its last character elsewhere.
LONG_SPACE = regex.compile(r"\s{10000,}(?!\S)")


def rank_path(tokenizer_dir: str) -> str:
    return f"{tokenizer_dir.rstrip('/')}/{RANK_FILE}"


def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoder of a rank file; special tokens in a text are ordinary text."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(path),
                             special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(path).items()}


def _map_column(df: DataFrame, column: str, to: str, kind: str,
                function: Callable[[object], object]) -> DataFrame:
    """The frame with ``column`` replaced by the function's value of it, named ``to``."""
    at = df.columns.index(column)
    kept = [f for f in df.schema.fields if f.name != column]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                        f"`{to}` {kind}"])
    arrow = {"binary": pa.binary()}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One value at a time: long texts and their ids are never all held as Python objects.
            values = pa.concat_arrays([pa.array([function(x.as_py())], arrow)
                                       for x in batch.column(at)] or [pa.array([], arrow)])
            rest = [batch.column(i) for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays([*rest, values], [*(f.name for f in kept), to])

    return df.mapInArrow(run, schema)


def _ids(text: str, encoder: tiktoken.Encoding) -> bytes:
    """The ids of a text. The encoder's split overflows on very long white space before a word. Such a
    run is one pre-token, so it is encoded as one, apart from the text on either side."""
    parts, at = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) > PLAIN_CHARS else ():
        parts += [encoder.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                  np.array(encoder._encode_single_piece(run.group()), "<u4")]
        at = run.end()
    parts.append(encoder.encode_to_numpy(text[at:], disallowed_special=()))
    return b"".join(part.tobytes() for part in parts)


def _encode(df: DataFrame, path: str) -> DataFrame:
    return _map_column(df, "text", "ids", "binary", lambda text: _ids(text, encoding(path)))


def boundaries(text: str) -> list[int]:
    """Where the pre-tokens of a text start."""
    return [m.start() for m in regex.finditer(PATTERN, text)]


def _overlap_boundaries(chunk: Column, chunk_chars: int, overlap_chars: int) -> Column:
    """Sure pre-token starts in a chunk's first and last ``overlap_chars`` characters; of the last
    ones, those where the text before can end."""

    @F.pandas_udf("head array<int>, tail array<int>")
    def split(chunks: pd.Series) -> pd.DataFrame:
        found = []
        for text in chunks:
            sure = [p for p in boundaries(text) if p <= len(text) - UNSURE_CHARS]
            found.append(([p for p in sure if p < overlap_chars],
                          [p - chunk_chars for p in sure if p >= chunk_chars
                           and not regex.match(r"\s\S", text[p - 1:p + 1])]))
        return pd.DataFrame(found, columns=["head", "tail"])

    return split(chunk)


def _long_pieces(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """``(row, id, text)`` -> ``(row, id, chunk, text)`` pieces that can be encoded separately.
    A text in which two chunks never agree within their overlap (one word or one run of white space
    fills it) stays whole."""
    count = F.ceil(F.length("text") / chunk_chars).cast("int")
    chunks = texts.select(ROW, "doc_id", "text", F.explode(
        F.sequence(F.lit(0), count - 1)).alias("chunk")).select(
        ROW, "doc_id", "chunk", F.substring(
            F.col("text"), F.col("chunk") * chunk_chars + 1, F.lit(chunk_chars + overlap_chars))
        .alias("text"))
    chunks = chunks.withColumn("starts", _overlap_boundaries(F.col("text"), chunk_chars,
                                                             overlap_chars))
    ordered = Window.partitionBy(ROW).orderBy("chunk")
    agreed = F.array_min(F.array_intersect("starts.tail", F.lead("starts.head").over(ordered)))
    last = F.lead("chunk").over(ordered).isNull()
    cut = chunks.select(ROW, "doc_id", "chunk", "text", last.alias("last"), agreed.alias("until"))
    cut = cut.withColumn("since", F.coalesce(F.lag("until").over(ordered), F.lit(0))).withColumn(
        "apart", F.min(F.col("last") | F.col("until").isNotNull()).over(
            Window.partitionBy(ROW)))
    length = F.when(F.col("last"), F.length("text")).otherwise(F.col("until") + chunk_chars)
    # Chunks of a text that stays whole are one piece: they are put together again.
    apart, since = F.col("apart"), F.col("since")
    own = F.when(apart, F.substring(F.col("text"), since + 1, length - since)).otherwise(
        F.substring("text", 1, chunk_chars)).alias("text")
    return cut.select(ROW, "doc_id", F.when(apart, F.col("chunk")).otherwise(0).alias("piece"),
                      F.struct("chunk", own).alias("part")).groupBy(ROW, "piece").agg(
        F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list("part")).alias("parts")
    ).select(ROW, "doc_id", F.col("piece").alias("chunk"),
             F.array_join("parts.text", "").alias("text"))


def encode_texts(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id",
                 text_col: str = "text", chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids as little-endian unsigned 32-bit integers, of every
    row's whole text.

    Null and empty texts have no ids; repeated rows give repeated results; other columns are not
    read. ``tokenizer_dir`` must exist on the executors.
    """
    path = rank_path(tokenizer_dir)
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    short = _encode(texts.where(F.length("text") <= chunk_chars), path)
    long = numbered(texts).where(F.length("text") > chunk_chars)
    parts = _encode(_long_pieces(long, chunk_chars, overlap_chars), path)
    ordered = F.sort_array(F.collect_list(F.struct("chunk", F.hex("ids").alias("ids"))))
    joined = parts.groupBy(ROW).agg(F.first("doc_id").alias("doc_id"), ordered.alias("parts"))
    return short.union(joined.select("doc_id", F.unhex(F.array_join("parts.ids", "")).alias("ids")))


def decode_ids(encoded: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``ids`` replaced by ``decoded``, the concatenated bytes of the tokens."""
    path = rank_path(tokenizer_dir)
    return _map_column(encoded, "ids", "decoded", "binary", lambda ids: b"".join(
        map(_token_bytes(path).__getitem__, np.frombuffer(ids, "<u4").tolist())))
