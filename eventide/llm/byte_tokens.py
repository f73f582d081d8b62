"""Byte-level BPE encoding and decoding with the tiktoken library."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from eventide.llm.batches import kept_by_worker, slices, texts

# How the vocabularies in ``TOKENIZER_DIR`` split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts longer than this many characters are encoded in pieces.
PIECE_CHARS = 1 << 16

# A single space between two other characters always begins a new match of the
# split pattern, so encoding the two sides apart gives the same ids.
_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")


def load_encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a local rank file (base64 token and rank per line)."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` into pieces of about ``size`` characters at safe boundaries."""
    start = 0
    while len(text) - start > size and (cut := _BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a whole text, without special tokens."""
    if len(text) <= PIECE_CHARS:
        return encoding.encode_ordinary(text)
    return [i for piece in safe_pieces(text) for i in encoding.encode_ordinary(piece)]


def encode_documents(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id``, ``ids`` (the token ids) and ``n_tokens`` of every document."""
    def run(batches):
        encoding = kept_by_worker(f"tiktoken:{rank_file}:{pattern}", lambda: load_encoding(rank_file, pattern))
        for batch in slices(batches):
            ids = [encode(encoding, text) for text in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int64())],
                ["doc_id", "ids", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, n_tokens long")


def decode_documents(encoded: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and the decoded ``bytes`` of rows with ``ids``.

    The bytes of a part of a text need not be valid UTF-8, so they stay binary.
    """
    def run(batches):
        encoding = kept_by_worker(f"tiktoken:{rank_file}:{pattern}", lambda: load_encoding(rank_file, pattern))
        for batch in slices(batches):
            data = [encoding.decode_bytes(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(data, pa.binary())], ["doc_id", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, bytes binary")


def token_digests(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Digests of a full round trip: text to ids and ids back to bytes.

    Per row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (the decoded bytes).
    Encoding and decoding happen in one pass, so the ids of a large corpus
    never leave the task. Null and empty texts have no tokens.
    """
    def run(batches):
        encoding = kept_by_worker(f"tiktoken:{rank_file}:{pattern}", lambda: load_encoding(rank_file, pattern))
        for batch in slices(batches):
            counts, ids_digests, text_digests = [], [], []
            for text in texts(batch):
                ids = encode(encoding, text)
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
                text_digests.append(hashlib.sha256(encoding.decode_bytes(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(text_digests, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
