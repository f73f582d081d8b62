"""Packing documents into training sequences by harmonic classes.

Piece lengths are put into reciprocal classes: class ``j`` holds pieces of at
most ``capacity // j`` tokens, and each of its sequences takes exactly ``j`` of
them. A task fills the sequences of all classes on its own, so the packing
needs no shuffle and no coordination, and keeps at most one open sequence for
each class. A document that would leave more than a small share of its slot
empty is cut at the next smaller slot size; what is left in open sequences at
the end of a task is joined into full sequences and into sequences whose
length is a power of two, which need no padding.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from eventide.llm.batches import kept_by_worker, slices, texts

CAPACITY = 4096
# A piece is cut when it would leave more than this share of its slot empty.
SLACK = 1 / 64
# Shortest piece that a cut may leave.
SHORTEST = 16
# Words whose ids a worker remembers before it starts again.
REMEMBERED_WORDS = 1_500_000
# Documents whose words are told apart at a time; more of them share more words.
DOCUMENTS_AT_ONCE = 1024
# New words of letters encoded in one call.
WORDS_AT_ONCE = 100

_ID_BYTES = 4
_MARKS = string.punctuation
# Characters that Arrow splits at but the tokenizer's white-space rule does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


class _Known(dict):
    """Ids of words and marks; None for new ones."""

    def __missing__(self, part: str) -> None:
        return None


class WordTokens:
    """Token ids of texts, by a tokenizer that drops white space between words.

    Words between white space are encoded once and remembered, which gives the
    ids of encoding the whole text because no token spans white space. Arrow
    finds the different words of many texts, so only these are looked up, in
    lower case and without the marks after them. New words of letters skip the
    general splitter: many are encoded in one call and told apart by the
    end-of-word mark in their last token.
    """

    def __init__(self, tokenizer_file: str):
        self.general = Tokenizer.from_file(tokenizer_file)
        self.general.encode_special_tokens = True
        self.normalizer = self.general.normalizer
        self.general.normalizer = normalizers.Sequence([])
        self.letters = Tokenizer.from_file(tokenizer_file)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.letters.encode_special_tokens = True
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        vocabulary = self.general.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known = _Known()

    def _encode(self, normal: list[str]) -> Iterator[bytes]:
        """The ids of normalised texts."""
        for encoding in self.general.encode_batch_fast(normal, add_special_tokens=False):
            yield _to_bytes(encoding.ids)

    def _learn(self, parts: list[str]) -> dict[str, bytes]:
        """The ids of new words and marks, which are remembered."""
        if len(self.known) + len(parts) > REMEMBERED_WORDS:
            self.known.clear()
        other = [part for part in parts if not part.isalpha()]
        learnt = dict(zip(other, self._encode(other)))
        letters = sorted((part for part in parts if part.isalpha()), key=str.isascii)
        for start in range(0, len(letters), WORDS_AT_ONCE):
            some = letters[start:start + WORDS_AT_ONCE]
            # letters of ASCII are their own bytes in the vocabulary
            spelt = some if some[0].isascii() else [self.to_bytes.pre_tokenize_str(part)[0][0] for part in some]
            [encoding] = self.letters.encode_batch_fast([" ".join(spelt)], add_special_tokens=False)
            ids = np.array(encoding.ids, "<u4")
            ends = ((np.flatnonzero(self.last[ids]) + 1) * _ID_BYTES).tolist()
            learnt.update(zip(some, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends)), strict=True))
        self.known.update(learnt)
        return learnt

    def _parts(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Normalised words, and the marks cut off from those of letters, else null."""
        other = pc.invert(pc.string_is_ascii(words))
        normal = self.normalizer.normalize_str(" ".join(_strings(words.filter(other)))).split()
        words = pc.replace_with_mask(pc.ascii_lower(words), other, pa.array(normal, words.type))
        # letters are told after normalising, which can bring in combining marks that stay with the marks behind them
        letters = pc.ascii_rtrim(words, characters=_MARKS)
        marked = pc.and_(pc.utf8_is_alpha(letters), pc.not_equal(letters, words))
        marks = [word[length:] for word, length in zip(
            _strings(words.filter(marked)), pc.utf8_length(letters.filter(marked)).to_numpy().tolist())]
        return (pc.if_else(marked, letters, words),
                pc.replace_with_mask(pa.nulls(len(words), words.type), marked, pa.array(marks, words.type)))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of different words."""
        parts = pa.concat_arrays(self._parts(words)).dictionary_encode()
        names = _strings(parts.dictionary)
        found = list(map(self.known.__getitem__, names))
        if new := [name for name, ids in zip(names, found) if ids is None]:
            learnt = self._learn(new)
            found = [learnt[name] if ids is None else ids for name, ids in zip(names, found)]
        ids = pa.array(found, pa.large_binary()).take(parts.indices)
        return pc.binary_join_element_wise(ids[:len(words)], ids[len(words):], pa.scalar(b"", pa.large_binary()),
                                           null_handling="replace", null_replacement="")

    def encode(self, batch: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        whole = [any(s in text for s in _SEPARATORS) for text in batch]
        split = pc.utf8_split_whitespace(pa.array(
            [None if alone or not text else text for text, alone in zip(batch, whole)], pa.large_string()))
        words = split.values.dictionary_encode()
        _, ends, ids = self._word_ids(words.dictionary).take(words.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        ids = memoryview(ids or b"")
        return [next(self._encode([self.normalizer.normalize_str(text)])) if alone else ids[start:end].tobytes()
                for text, alone, start, end in zip(batch, whole, ends, ends[1:])]


def _strings(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


def _to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def cut_lengths(length: int, capacity: int = CAPACITY) -> Iterator[tuple[int, int]]:
    """Pieces of a document as (length, class), in order."""
    while length >= capacity:
        yield capacity, 1
        length -= capacity
    while length:
        count = capacity // length
        slot, smaller = capacity // count, capacity // (count + 1)
        if slot - length <= slot * SLACK or smaller < 2 * SHORTEST or length < 2 * SHORTEST:
            yield length, count
            return
        piece = min(smaller, length - SHORTEST)
        yield piece, count + 1
        length -= piece


class Packer:
    """Fills sequences from a stream of pieces and gives one row per piece."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.next_sequence, self.capacity = first_sequence, capacity
        self.open: dict[int, list[tuple]] = {}

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            length = len(ids) // _ID_BYTES
            yield doc_id, start, length, zlib.crc32(ids), doc_tokens, self.next_sequence, offset
            offset += length
        self.next_sequence += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Place a document; gives the rows of the sequences that it fills."""
        total, start = len(ids) // _ID_BYTES, 0
        for length, count in cut_lengths(total, self.capacity):
            piece = ids[start * _ID_BYTES:(start + length) * _ID_BYTES]
            waiting = self.open.setdefault(count, [])
            waiting.append((doc_id, start, piece, total))
            start += length
            if len(waiting) == count:
                yield from self._sequence(self.open.pop(count))

    def finish(self) -> Iterator[tuple]:
        """Join what is left into full sequences, then into powers of two."""
        rest = [piece for count in sorted(self.open) for piece in self.open[count]]
        self.open = {}
        left = sum(len(piece[2]) for piece in rest) // _ID_BYTES
        rest.reverse()
        while left:
            room = size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            taken = []
            while room:
                doc_id, start, ids, total = rest.pop()
                if len(ids) > room * _ID_BYTES:
                    rest.append((doc_id, start + room, ids[room * _ID_BYTES:], total))
                    ids = ids[:room * _ID_BYTES]
                taken.append((doc_id, start, ids, total))
                room -= len(ids) // _ID_BYTES
            yield from self._sequence(taken)
            left -= size


PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
_TYPES = pa.schema([(part.split()[0], pa.int64()) for part in PIECES.split(", ")])


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Gives one row per piece: ``doc_id``, ``start`` and ``length`` in the
    document's tokens, ``ids_crc32`` of its ids as little-endian unsigned
    32-bit integers, ``doc_tokens``, ``sequence_id`` and ``offset`` there. Each
    document ends with ``end_id``, so a null or empty text has one token.
    Sequences shorter than ``capacity`` are to be padded to it unless their
    length is a power of two. Ids of sequences are unique but not consecutive.
    """
    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = kept_by_worker(f"word tokens:{tokenizer_file}", lambda: WordTokens(tokenizer_file))
        packer = Packer(TaskContext.get().partitionId() << 40, capacity)
        end = end_id.to_bytes(_ID_BYTES, "little")
        for batch in slices(batches, DOCUMENTS_AT_ONCE):
            rows = [row for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokens.encode(texts(batch)))
                    for row in packer.add(doc_id, ids + end)]
            if rows:
                yield _batch(rows)
        if rows := list(packer.finish()):
            yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], schema=_TYPES)
