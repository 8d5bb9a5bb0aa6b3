"""Packing documents into token sequences of a fixed length by minimum bin slack.

Each task tokenises its documents and packs them as they come, so no rows are shuffled and a lost task is
simply run again with the same result. A document longer than a sequence fills whole sequences first; what
remains waits in a pool. For every next sequence, subset sums over the pool's lengths, held as the bits of one
integer, find the multiset of lengths that fills it best, and walking back through the sums gives how many of each
length to take. The pool always holds many more tokens than a sequence, so an exact fill nearly always exists;
where none does, one document is cut to close the gap. The last tokens of a task go into sequences whose lengths
are powers of two.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

_POOL_SEQUENCES = 64
_CACHED_WORDS = 800_000
_ROWS_PER_BATCH = 20_000


class WordTokenizer:
    """Token ids of texts for tokenizers that ignore the case of A to Z and never join characters across white space.

    Words repeat, so each is tokenised once and remembered, punctuation at its end apart; the memory is bounded and
    starts afresh when full.
    """

    _ENDING = re.compile(rb"(?s)(.*[0-9a-z])([!-&(-/:-@\[-`{-~]+)\Z")

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[bytes, bytes] = {b"": b""}

    def _learn(self, words: list[bytes]) -> None:
        if len(self._known) > _CACHED_WORDS:
            self._known = {b"": b""}
        known = self._known
        parts = {w: m.groups() if (m := self._ENDING.match(w)) else (w,) for w in words if w not in known}
        new = list({x for p in parts.values() for x in p if x not in known})
        for part, found in zip(new, self._tokenizer.encode_batch_fast([x.decode() for x in new], add_special_tokens=False)):
            known[part] = np.array(found.ids, dtype="<u4").tobytes()
        for word, p in parts.items():
            known[word] = b"".join([known[x] for x in p])

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        if "<|" in text:  # may hold special tokens, whose case counts
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        words = text.encode().lower().replace(b"\n", b" ").split(b" ")
        try:
            known = self._known
            return b"".join([known[w] for w in words])
        except KeyError:
            self._learn(words)
            known = self._known
            return b"".join([known[w] for w in words])


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks that a worker process runs, so that it knows the words of earlier ones."""
    return WordTokenizer(definition)


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to ``capacity`` from below.

    The longest piece is always taken, so that long pieces don't pile up.
    """
    lengths = sorted(counts, reverse=True)
    room = capacity - lengths[0]
    left = counts | {lengths[0]: counts[lengths[0]] - 1}
    sums, before, mask = 1, [], (1 << (room + 1)) - 1
    for length in lengths:
        copies = min(left[length], room // length)
        before.append((length, sums))
        step = 1
        while copies > 0:
            step = min(step, copies)
            sums |= (sums << (length * step)) & mask
            copies -= step
            step *= 2
        if sums >> room:
            break
    rest = sums.bit_length() - 1
    taken = defaultdict(int, {lengths[0]: 1})
    for length, reached in reversed(before):
        while not reached >> rest & 1:
            rest -= length
            taken[length] += 1
    return dict(taken)


class SequencePacker:
    """Takes documents one by one and yields their pieces with a sequence and a place in it.

    A piece is (document, start, ids, tokens of the document).
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.waiting = 0

    def _keep(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        self.pool[length].append(piece)
        self.waiting += length

    def _take(self, length: int) -> tuple:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.waiting -= length
        return piece

    def _sequence(self, pieces: Iterable[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.next_sequence, offset)
            offset += len(piece[2]) // 4
        self.next_sequence += 1

    def _cut(self, room: int) -> tuple:
        """The first ``room`` tokens of the longest waiting piece; the rest waits on."""
        doc, start, ids, total = self._take(max(self.pool))
        if len(ids) > 4 * room:
            self._keep((doc, start + room, ids[4 * room :], total))
        return doc, start, ids[: 4 * room], total

    def _fill(self, room: int) -> Iterator[tuple]:
        pieces = []
        for length, copies in best_fill({k: len(v) for k, v in self.pool.items() if k <= room}, room).items():
            pieces += [self._take(length) for _ in range(copies)]
        slack = room - sum(len(p[2]) // 4 for p in pieces)
        while slack:
            pieces.append(self._cut(slack))
            slack -= len(pieces[-1][2]) // 4
        return self._sequence(pieces)

    def add(self, doc: object, ids: bytes) -> Iterator[tuple]:
        total, start = len(ids) // 4, 0
        while total - start >= self.capacity:
            yield from self._sequence([(doc, start, ids[4 * start : 4 * (start + self.capacity)], total)])
            start += self.capacity
        if start < total:
            self._keep((doc, start, ids[4 * start :], total))
        while self.waiting > 2 * _POOL_SEQUENCES * self.capacity or self.waiting > _POOL_SEQUENCES * self.capacity and len(self.pool) > _POOL_SEQUENCES:
            yield from self._fill(self.capacity)

    def finish(self) -> Iterator[tuple]:
        while self.waiting >= self.capacity:
            yield from self._fill(self.capacity)
        while self.waiting:
            room, pieces = 1 << (self.waiting.bit_length() - 1), []
            while room:
                pieces.append(self._cut(room))
                room -= len(pieces[-1][2]) // 4
            yield from self._sequence(pieces)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True
) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer definition that the calling program can read; its content travels
    to the tasks. ``end_id`` is added after each document. One row comes back per piece: the document's id,
    ``start`` (its tokens before the piece), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and, on demand, the ``ids`` themselves.

    A null or empty text is a document of the end id alone. Repeated rows are packed each for itself. Other columns
    are ignored. An empty table gives no rows.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids

    def to_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        doc, start, ids, total, sequence, offset = zip(*rows)
        columns = [pa.array(doc, kind), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64()), *(pa.array(x, pa.int64()) for x in (total, sequence, offset))]
        if with_ids:
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))))
        return pa.RecordBatch.from_arrays(columns, names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(definition.value)
        packer = SequencePacker(capacity, TaskContext.get().partitionId() << 33)
        rows: list[tuple] = []
        held, kind = 0, pa.int64()
        for batch in batches:
            kind = batch.schema.field(0).type
            for doc, text in zip(batch.column(0), batch.column(1)):
                for row in packer.add(doc.as_py(), encoder.encode(text.as_py() or "") + end):
                    rows.append(row)
                    held += len(row[2])
                if len(rows) >= _ROWS_PER_BATCH or held >= 1 << 24:
                    yield to_batch(rows, kind)
                    rows, held = [], 0
        rows += packer.finish()
        if rows:
            yield to_batch(rows, kind)

    schema = f"`{id_col}` {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    return docs.select(id_col, text_col).mapInArrow(pack, schema)
