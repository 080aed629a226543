"""Encode texts to byte-level BPE token ids with a local rank file, and decode ids to bytes."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.common import read
from marketpulse.llm.words import slices

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's split pattern: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_TEXT = 1 << 16
# No match of the split pattern has white space after another character.
BOUNDARY = regex.compile(r"(?<=\S)(?=\s)")
# White space that is one match of its own. The tokenizer's regular expressions
# look back through all of it, which exhausts their stack when it is very long.
BLANK = regex.compile(r"\s{4096,}(?!\S)")


class Tokenizer:
    """Ids of texts of any length, as the tokenizer gives them for the whole text at once."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._pieces = tiktoken.Encoding("pieces", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=table, special_tokens={})
        self.decode = self._pieces.decode_bytes

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= LONG_TEXT:
            return np.array(self._pieces.encode_ordinary(text), np.uint32)
        parts, start = [], 0
        for blank in BLANK.finditer(text):
            parts += map(self._pieces.encode_ordinary, cut(text[start:blank.start()]))
            parts.append(self._whole.encode_ordinary(blank[0]))
            start = blank.end()
        parts += map(self._pieces.encode_ordinary, cut(text[start:]))
        return np.concatenate([np.array(p, np.uint32) for p in parts])


def cut(text: str) -> Iterator[str]:
    """Parts of about ``LONG_TEXT`` characters that can be split into pieces independently."""
    start = 0
    while (at := BOUNDARY.search(text, start + LONG_TEXT)) is not None:
        yield text[start:at.start()]
        start = at.start()
    yield text[start:]


@lru_cache(maxsize=1)
def tokenizer(ranks: bytes) -> Tokenizer:
    return Tokenizer(ranks)


def read_ranks(tokenizer_dir: str) -> bytes:
    """The rank file, read where the job starts; tasks get its content."""
    with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and token ``ids`` of every text.

    A null or empty text has no ids. Special tokens inside a text are ordinary text.
    Repeated rows are encoded each, an empty table gives no rows and other columns
    are left out.
    """
    ranks = read_ranks(tokenizer_dir)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks).encode
        for batch in slices(batches, 1):
            ids = [encode(text.as_py() or "") for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate(ids).view(np.int32), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, values)], schema=schema)

    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return source.mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Adds ``data``, the bytes that the token ``ids`` stand for, to encoded rows.

    Bytes come back as they are, so ids that were cut in the middle of a character
    can be decoded too. Null ids give null.
    """
    ranks = read_ranks(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = tokenizer(ranks).decode
        for batch in batches:
            data = [decode(ids.values.to_pylist()) if ids.is_valid else None for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], names=["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary")


def token_digests(decoded: DataFrame) -> DataFrame:
    """Per document its number of tokens and the SHA-256 of its ids (32-bit little-endian) and of its decoded bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.values.to_numpy().astype("<u4") for x in batch.column(1)]
            columns = [
                batch.column(0), pa.array([len(x) for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column(2)], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return decoded.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the bytes decoded from them."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_digests(decode_ids(encode_texts(read(spark, sf_dir, "documents"), folder), folder))
