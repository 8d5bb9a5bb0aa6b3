"""Aligning the tokens that two tokenizers make of the same texts, by lockstep vectorised merging.

Both tokenizers cover the same bytes, so their token ends are two rising sequences. One state vector holds, for every
document of a batch, the next token of either side. Each step compares all pairs of ends at once, moves on whichever
token ends first and, where both end at one byte, closes a group there: its tokens are linked with each other.
Documents that are through leave the vector. Long documents take part in several stretches, cut where a word ends for
both tokenizers, so that they don't keep the others' vector waiting.

How many documents link a pair of ids is counted over the whole corpus. A batch asks once for each pair that it holds,
however many of its documents do, and gets the counts back as one group.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.storage import stored
from verdant.llm.texts import text_slices

_SLICE_BYTES = 1 << 20
_CACHED_BYTES = 128 << 20
_WORD_BYTES = 200  # what a remembered word takes besides its text
_STRETCH_WORDS = 32
_ID_BITS = 20  # vocabularies have fewer ids than this can count

# The split pattern of the byte-level tokenizer.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORDS = re.compile(r"(?<=\S)(?= )")


def byte_level_table() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelTokenizer:
    """Byte-level pair encoding from a ``tokenizers`` definition; special tokens' strings are plain text."""

    def __init__(self, definition: str):
        import tiktoken

        table = byte_level_table()
        parsed = json.loads(definition)
        special = {t["content"] for t in parsed["added_tokens"]}
        ranks = {bytes(table[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.bytes_of = {i: token for token, i in ranks.items()}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(w) for w in words]


class PieceTokenizer:
    """A sentencepiece model that puts a space before the text."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        self.bytes_of = {i: bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)}
        self._space = [self._model.piece_to_id("▁")]

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of words that begin with a space, which is the one that the model adds."""
        return [ids if len(w) > 1 else self._space for w, ids in zip(words, self._model.encode([w[1:] for w in words], num_threads=1))]


class WordIds:
    """Token ids of words under both tokenizers.

    Neither joins characters across the end of a word and the space after it, so a text's ids are those of its words,
    each with the space before it. Words are tokenised once and remembered, up to a number of bytes.
    """

    def __init__(self, definition: str, model: bytes):
        self._tokenizers = ByteLevelTokenizer(definition), PieceTokenizer(model)
        self.lengths = []
        for t in self._tokenizers:
            lengths = np.zeros(max(t.bytes_of) + 1, dtype=np.int64)
            lengths[list(t.bytes_of)] = [len(b) for b in t.bytes_of.values()]
            self.lengths.append(lengths)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._held = 0
        self._ids = array("i"), array("i")
        self._ends = array("q", [0]), array("q", [0])
        self._sound = array("b")

    def _learn(self, words: list[str]) -> None:
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        sound = np.ones(len(words), dtype=bool)
        for t, lengths, ids, ends in zip(self._tokenizers, self.lengths, self._ids, self._ends):
            found = t.encode(words)
            counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            flat = array("i", chain.from_iterable(found))
            ends.frombytes((len(ids) + np.cumsum(counts)).tobytes())
            ids.extend(flat)
            covered = np.concatenate(([0], np.cumsum(lengths[np.frombuffer(flat, dtype=np.int32)])))[np.cumsum(counts)]
            made = b"".join(map(t.bytes_of.__getitem__, flat))
            if made != b"".join(raw) or (covered != np.cumsum(sizes)).any():
                sound &= [made[b - n : b] == r for b, n, r in zip(covered.tolist(), np.diff(covered, prepend=0).tolist(), raw)]
        self._sound.frombytes(sound.tobytes())
        self._known.update(zip(words, count(len(self._known))))
        self._held += int(sizes.sum()) + _WORD_BYTES * len(words)

    def of(self, texts: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Each text's number of words; then, for either tokenizer, all ids and the number of ids of each word.

        A text whose tokens don't add up to its bytes has no words, as has an empty one.
        """
        if self._held > _CACHED_BYTES:
            self._forget()
        split = [_WORDS.split(" " + t) if t else [] for t in texts]
        words = [w for s in split for w in s]
        new = [w for w in dict.fromkeys(words) if w not in self._known]
        if new:
            self._learn(new)
        at = np.fromiter(map(self._known.__getitem__, words), dtype=np.int64, count=len(words))
        counts = np.array([len(s) for s in split], dtype=np.int64)
        text = np.repeat(np.arange(len(texts)), counts)
        good = np.bincount(text, 1 - np.frombuffer(self._sound, dtype=np.int8)[at], minlength=len(texts)) == 0
        at = at[good[text]]
        out = []
        for ids, ends in zip(self._ids, self._ends):
            ends = np.frombuffer(ends, dtype=np.int64)
            sizes = ends[at + 1] - ends[at]
            place = np.arange(sizes.sum()) + np.repeat(ends[at] - (np.cumsum(sizes) - sizes), sizes)
            out.append((np.frombuffer(ids, dtype=np.int32)[place] if len(place) else np.zeros(0, dtype=np.int32), sizes))
        return np.where(good, counts, 0), out


@lru_cache(maxsize=1)
def word_ids(definition: str, model: bytes) -> WordIds:
    """One instance for all tasks that a worker process runs, so that it knows the words of earlier ones."""
    return WordIds(definition, model)


def lockstep_groups(ends_a: np.ndarray, ends_b: np.ndarray, begins_a: np.ndarray, begins_b: np.ndarray, stops_a: np.ndarray) -> np.ndarray:
    """The smallest groups of tokens that cover the same bytes, in order.

    ``ends_a`` and ``ends_b`` are the last bytes of all tokens. Stretch ``i`` has the tokens ``begins_a[i]`` to
    ``stops_a[i]`` of one side and those that cover the same bytes, from ``begins_b[i]`` on, of the other. Returned are
    four rows: the first token of a group and the one after its last, for either side.
    """
    live = begins_a < stops_a
    a, b, stop = begins_a[live], begins_b[live], stops_a[live]
    from_a, from_b, closed = a, b, [np.zeros((4, 0), dtype=np.int64)]
    while len(a):
        at_a, at_b = ends_a[a], ends_b[b]
        a, b, cut = a + (at_a <= at_b), b + (at_b <= at_a), at_a == at_b
        closed.append(np.stack([from_a[cut], a[cut], from_b[cut], b[cut]]))
        from_a, from_b = np.where(cut, a, from_a), np.where(cut, b, from_b)
        live = a < stop
        if not live.all():
            a, b, stop, from_a, from_b = a[live], b[live], stop[live], from_a[live], from_b[live]
    groups = np.concatenate(closed, axis=1)
    # Each group has a first token of its own, so its place in order needs no sorting.
    at = np.full(len(ends_a), -1)
    at[groups[0]] = np.arange(groups.shape[1])
    return groups[:, at[at >= 0]]


def _distinct(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different ids of each group: the group, the id and how often it is there."""
    keys, times = np.unique(groups << _ID_BITS | ids, return_counts=True)
    return keys >> _ID_BITS, keys & ((1 << _ID_BITS) - 1), times


def linked_pairs(groups: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of ids linked in each group, as one number, with its group and how many links it stands for."""
    of = np.arange(groups.shape[1])
    group_a, a, times_a = _distinct(np.repeat(of, groups[1] - groups[0]), ids_a)
    group_b, b, times_b = _distinct(np.repeat(of, groups[3] - groups[2]), ids_b)
    first_b = np.searchsorted(group_b, of)
    partners = np.bincount(group_b, minlength=len(of))[group_a]
    left = np.repeat(np.arange(len(a)), partners)
    right = first_b[group_a[left]] + np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
    return a[left] << _ID_BITS | b[right], group_a[left], times_a[left] * times_b[right]


def group_texts(groups: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray, texts_a: np.ndarray, texts_b: np.ndarray) -> np.ndarray:
    """All ids in order as byte strings that, joined, read ``a1,a2|b1;a3|b2,b3;``.

    ``texts_a`` has each id before a comma and, in a second row, before the bar; ``texts_b`` before a comma and a
    semicolon.
    """
    out = np.empty(len(ids_a) + len(ids_b), dtype=object)
    last_a, last_b = np.zeros(len(ids_a), dtype=np.int64), np.zeros(len(ids_b), dtype=np.int64)
    last_a[groups[1] - 1] = 1
    last_b[groups[3] - 1] = 1
    # Before a token stand all earlier ones of its own side, and the other side's up to this group or through it.
    out[np.arange(len(ids_a)) + np.repeat(groups[2], groups[1] - groups[0])] = texts_a[last_a, ids_a]
    out[np.arange(len(ids_b)) + np.repeat(groups[1], groups[3] - groups[2])] = texts_b[last_b, ids_b]
    return out


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in every document.

    ``byte_level`` is the path of a byte-level ``tokenizers`` definition, which reads each text after a space;
    ``pieces`` that of a sentencepiece model, which adds the space itself. The calling program must be able to read
    both; their content travels to the tasks.

    One row per document: its id; ``n_a`` and ``n_b``, the tokens of either side; ``n_groups``, the smallest runs of
    tokens that cover the same bytes; ``n_links``, the pairs of tokens that share a group; ``n_best``, the links whose
    pair of ids is linked in as many documents as any pair with the same first id; ``count_sum``, that number of
    documents added up over the links; and ``groups_sha256``, of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer changes, have no tokens: all numbers are 0 and the hash is ''.
    Repeated rows are documents of their own; other columns are ignored. An empty table gives no rows.
    """
    with open(byte_level, encoding="utf-8") as first, open(pieces, "rb") as second:
        files = docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))
    id_type = docs.schema[id_col].dataType.simpleString()
    numbers = ["n_a", "n_b", "n_groups", "n_links"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_ids(*files.value)
        texts_a, texts_b = (np.array([[b"%d%s" % (i, end) for i in range(len(lengths))] for end in ends], dtype=object) for lengths, ends in zip(tokenizer.lengths, ((b",", b"|"), (b",", b";"))))
        chunk = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in text_slices(batch.column(1), _SLICE_BYTES):
                raw = part.data.tobytes()
                texts = [raw[a:b].decode() for a, b in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist())]
                words, ((ids_a, sizes_a), (ids_b, sizes_b)) = tokenizer.of(texts)
                ends_a, ends_b = np.cumsum(tokenizer.lengths[0][ids_a]), np.cumsum(tokenizer.lengths[1][ids_b])
                # Where texts and, within them, stretches begin: first in words, then in tokens.
                borders = np.concatenate(([0], np.cumsum(words)))
                parts = -(-words // _STRETCH_WORDS)
                nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                begins = np.append(np.repeat(borders[:-1], parts) + nth * _STRETCH_WORDS, borders[-1])
                before_a, before_b = (np.concatenate(([0], np.cumsum(s))) for s in (sizes_a, sizes_b))
                groups = lockstep_groups(ends_a, ends_b, before_a[begins[:-1]], before_b[begins[:-1]], before_a[begins[1:]])
                of_text = [before_a[borders], before_b[borders], np.searchsorted(groups[0], before_a[borders])]

                codes, at, times = linked_pairs(groups, ids_a.astype(np.int64), ids_b.astype(np.int64))
                encoded = pa.array(codes).dictionary_encode()
                pairs, which = encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
                text = np.searchsorted(of_text[2], at, "right") - 1
                # One entry for each text and pair, in order.
                keys, entry = np.unique(text * max(1, len(pairs)) + which, return_inverse=True)
                times = np.bincount(entry, times, minlength=len(keys)).astype(np.int64)
                text, which = np.divmod(keys, max(1, len(pairs)))
                links = np.bincount(text, times, minlength=len(texts)).astype(np.int64)

                written, places = group_texts(groups, ids_a, ids_b, texts_a, texts_b), of_text[0] + of_text[1]
                hashes = [hashlib.sha256(b"".join(written[a:b])[:-1]).hexdigest() if b > a else "" for a, b in zip(places[:-1].tolist(), places[1:].tolist())]
                entries = np.stack([np.diff(keys, prepend=0), times]).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([chunk], pa.int64()),
                        pa.array([batch.column(0).slice(part.first, len(texts))], pa.list_(batch.schema.field(0).type)),
                        *(pa.array([x], pa.list_(pa.int64())) for x in (*map(np.diff, of_text), links)),
                        pa.array([hashes], pa.list_(pa.string())),
                        pa.array([pairs], pa.list_(pa.int64())),
                        pa.array([np.bincount(which, minlength=len(pairs))], pa.list_(pa.int64())),
                        pa.array([pa.compress(entries, codec="zstd", asbytes=True)], pa.binary()),
                        pa.array([len(entries)], pa.int64()),
                    ],
                    names=["chunk", "ids", *numbers, "hashes", "pairs", "docs", "entries", "size"],
                )
                chunk += 1

    schema = f"chunk long, ids array<{id_type}>, {', '.join(f'{n} array<long>' for n in numbers)}, hashes array<string>, pairs array<long>, docs array<long>, entries binary, size long"
    aligned = stored(docs.select(id_col, text_col).mapInArrow(describe, schema), "aligned")

    asked = aligned.select("chunk", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "x")).select("chunk", "place", "x.pairs", "x.docs")
    asked = asked.repartition("pairs")
    counts = asked.groupBy("pairs").agg(F.sum("docs").alias("n"))
    first_id = F.shiftright("pairs", _ID_BITS).alias("a")
    # A row for each id of the first vocabulary at most.
    most = F.broadcast(counts.groupBy(first_id).agg(F.max("n").alias("most")))
    counts = counts.select("pairs", "n", first_id).join(most, "a").select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    answers = asked.join(counts.hint("merge"), "pairs").select(F.col("chunk").alias("of_chunk"), "place", "n", "best")

    def add_up(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        row = {name: chunks.column(name)[0] for name in chunks.column_names}
        place = answers.column("place").to_numpy()
        n, best = np.zeros(len(place), dtype=np.int64), np.zeros(len(place), dtype=np.int64)
        n[place], best[place] = answers.column("n").to_numpy(), answers.column("best").to_numpy()
        entries = pa.decompress(row["entries"].as_py(), row["size"].as_py(), codec="zstd")
        keys, times = np.frombuffer(entries, dtype=np.int64).reshape(2, -1)
        text, which = np.divmod(np.cumsum(keys), max(1, len(place)))
        ids = row["ids"].values
        sums = [np.bincount(text, times * x[which], minlength=len(ids)).astype(np.int64) for x in (best, n)]
        columns = [ids, *(row[name].values for name in numbers), *map(pa.array, sums), row["hashes"].values]
        return pa.Table.from_arrays(columns, names=[id_col, *numbers, "n_best", "count_sum", "groups_sha256"])

    result = f"`{id_col}` {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    chunks = aligned.select("chunk", "ids", *numbers, "hashes", "entries", "size")
    return chunks.groupBy("chunk").cogroup(answers.groupBy("of_chunk")).applyInArrow(add_up, result)
