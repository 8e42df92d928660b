"""Packing tokenized documents into fixed-length training sequences.

Documents longer than a sequence are first cut into full ones. What is left,
and every shorter document, is packed longest first, each piece into the open
sequence with the least room that still holds it. A segment tree over the
remaining room finds that sequence.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame

from canopy.llm.rows import text_slices
from canopy.session import ship_package

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
#: Bytes of token ids that are packed together. Each such window leaves a few sequences part full.
WINDOW_BYTES = 32 << 20
#: Pieces packed together at most, so that many tiny documents don't fill the memory either.
WINDOW_PIECES = 100_000
#: Bytes that a worker spends on each of the two halves of its remembered words.
WORD_BYTES = 24 << 20
#: What a remembered word takes besides its characters and ids.
_WORD_OVERHEAD = 170


#: How the tokenizer divides a word into pieces that it encodes one by one.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words of these characters are not changed by normalization but for their case.
_PLAIN = regex.compile(r"[\x21-\x7E\xA1-\xAC\xAE-\xFF]+")
_SHOWN = (range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100))


def _byte_letters() -> dict[int, int]:
    """The letter by which a byte-level vocabulary writes each byte: printable
    ones stand for themselves, the others follow from 256 on."""
    shown = {b for part in _SHOWN for b in part}
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer(dict):
    """Token ids of texts, made once for each distinct word.

    Works for a byte-level tokenizer that ignores case, never joins characters
    across white space and divides words as ``_PIECES`` does, so that a text's
    ids are those of the pieces of its words in a row. Words with unusual
    characters go to the tokenizer whole.

    The words are remembered in two halves of ``WORD_BYTES`` each. When the
    newer half is full it becomes the older one, and words used again move
    back, so frequent words stay and memory is bounded.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._older: dict[bytes, bytes] = {}
        self._size = 0

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        if b"<|" in word or not _PLAIN.fullmatch(text):
            return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)
        parts = _PIECES.findall(text.lower())
        if len(parts) > 1:
            return b"".join([self[p.encode()] for p in parts])
        written = parts[0] if parts[0].isascii() else parts[0].encode().decode("latin-1").translate(self._letters)
        return _packed([t.id for t in self._model.tokenize(written)])

    def __missing__(self, word: bytes) -> bytes:
        made = self._older.get(word)
        if made is None:
            made = self._encode(word)
        self._size += len(word) + len(made) + _WORD_OVERHEAD
        if self._size > WORD_BYTES:
            self._older = dict(self)
            self.clear()
            self._size = 0
        self[word] = made
        return made

    def ids(self, text: str | None) -> bytes:
        """Ids of a whole text as unsigned 32-bit little-endian numbers."""
        data = (text or "").encode()
        # Special tokens are written in lower case and only then special.
        return b"".join(map(self.__getitem__, (data if b"<|" in data else data.lower()).split()))


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


class RoomTree:
    """A segment tree over amounts of room: which of them some open sequence has."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += by
            at >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """The open sequence with the least room of at least ``least``, and its room."""
        count, at = self.count, least + self.leaves
        while not count[at]:
            while at & 1:  # no larger room below this parent
                at >>= 1
            if not at:
                return None
            at += 1
            if at & (at - 1) == 0:  # past the last node of its level
                return None
        while at < self.leaves:
            at = 2 * at + (not count[2 * at])
        room = at - self.leaves
        self._change(room, -1)
        return self.open[room].pop(), room


def best_fit(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed longest first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, used = RoomTree(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length) if length < size else None
        if found is None:
            found = used, size
            used += 1
        number, room = found
        sequence[i], offset[i] = number, size - room
        if room > length:
            tree.add(room - length, number)
    return sequence, offset


class _Window:
    """Pieces of documents that wait to be packed together."""

    def __init__(self):
        self.owners: list[pa.Array] = []
        self.start: list[int] = []
        self.total: list[int] = []
        self.ids: list[bytes] = []
        self.size = 0

    def add(self, owner: pa.Array, documents: list[bytes]) -> None:
        """Cut the ids of whole documents, whose values of doc_id are in ``owner``."""
        width, at = 4 * SEQUENCE_TOKENS, []
        for i, data in enumerate(documents):
            for start in range(0, len(data), width):
                at.append(i)
                self.start.append(start // 4)
                self.total.append(len(data) // 4)
                self.ids.append(data[start:start + width])
            self.size += len(data)
        self.owners.append(owner.take(pa.array(at, pa.int32())))

    def packed(self, first: int) -> tuple[list[pa.RecordBatch], int]:
        """The pieces with their places in sequences numbered from ``first``, and the next number."""
        length = np.fromiter(map(len, self.ids), np.int64, len(self.ids)) // 4
        number, offset = best_fit(length)
        table = pa.Table.from_arrays(
            [pa.chunked_array(self.owners), pa.array(self.start, pa.int64()), pa.array(length), pa.array(self.total, pa.int64()),
             pa.array(self.ids, pa.binary()), pa.array(number + first), pa.array(offset)],
            names=["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"])
        return table.to_batches(max_chunksize=1000), first + int(number.max()) + 1


def pack(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every piece of every document, its token ids and its place in a sequence.

    Returns doc_id, start, length, doc_tokens, ids (unsigned 32-bit
    little-endian numbers), sequence_id and offset. Each document ends with
    ``END_TOKEN``; null and empty texts have no other token. Repeated rows are
    packed like any others, and without documents the result is empty.

    A task packs its own documents, ``WINDOW_BYTES`` of ids at a time, so no row
    is shuffled and memory does not grow with the table. Only the last sequences
    of a window have room left.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = _packed([END_TOKEN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        window, following = _Window(), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, last in text_slices(texts):
                window.add(batch.column(0).slice(first, last - first), [tokenizer.ids(t) + end for t in texts[first:last]])
                if window.size >= WINDOW_BYTES or len(window.ids) >= WINDOW_PIECES:
                    made, following = window.packed(following)
                    window = _Window()
                    yield from made
        if window.ids:
            yield from window.packed(following)[0]

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long")
