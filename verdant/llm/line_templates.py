"""Removing lines and passages that recur across documents, found with a log-template tree.

Passages are cut at words that the text itself chooses, so one that stands inside a longer line, or is broken into
lines differently, is found as well. There are many of them, so they are only compared as hashes, outside the tree.

The tree has a fixed depth: a line goes to a leaf by its number of words and its leading words. Within a leaf, lines
that agree in most places are one template, whose other places are variable fields. Words with digits are fields from
the start, except in lines that consist of them to a larger part, such as rows of a table. A template that occurs in
several documents is boilerplate or copied text. Only its first document keeps the line. Two documents are enough for
equal lines, while lines that differ in words need more, as few of them may just as well say different things.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.storage import stored
from verdant.llm.texts import TextSlice, mix, run_hashes, text_slices

_LEADING = 3
_ALIKE = 0.8
_NEARBY = 4  # words before and after a passage's border that are compared with it
_PASSAGE = 16  # words that a passage has at least
_FIELD = 0  # the token of a variable field


def passages(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of overlapping passages, and the words after them; row ``i`` has the words ``rows[i]`` to ``rows[i + 1]``.

    They begin and end at words that hash lowest, with the next word, among those nearby. So they are the same wherever
    a text stands and however its lines are broken.
    """
    text = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    pairs = mix(hashes * np.uint64(3) + np.append(hashes[1:], np.uint64(0)))
    lowest = np.ones(len(hashes), dtype=bool)
    for k in range(1, min(_NEARBY, len(hashes)) + 1):
        apart = text[k:] != text[:-k]
        lowest[k:] &= apart | (pairs[k:] <= pairs[:-k])
        lowest[:-k] &= apart | (pairs[:-k] <= pairs[k:])
    lowest[rows[:-1][np.diff(rows) > 0]] = True
    begins = np.flatnonzero(lowest)
    ends = np.append(begins, len(hashes))[np.searchsorted(begins, begins + _PASSAGE)]
    ends = np.minimum(ends, rows[text[begins] + 1])
    long = ends - begins >= _PASSAGE
    return begins[long], ends[long]


@dataclass
class Stretches:
    """Lines and passages of a slice: their text, number in it (below 0 for passages), bytes, hashes and words."""

    text: np.ndarray
    number: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    leaf: np.ndarray
    whole: np.ndarray
    tokens: list[bytes | None]


def stretches(part: TextSlice, min_words: int, with_tokens: bool = True) -> Stretches:
    """The lines of ``min_words`` or more, and the passages."""
    words = part.words(lower=True)
    digits = np.concatenate(([0], np.cumsum((part.data >= 0x30) & (part.data <= 0x39))))
    hashes, numeric = words.hashes(), digits[words.ends] > digits[words.starts]
    breaks = np.flatnonzero(part.data == 0x0A)
    firsts = part.offsets[:-1]
    # Line beginnings in order; a break belongs to the text that it stands in.
    begins = np.concatenate([breaks + 1, firsts])
    text = np.concatenate([np.searchsorted(part.offsets, breaks, "right") - 1, np.arange(len(firsts))])
    order = np.lexsort((begins, text))
    begins, text = begins[order], text[order]
    number = np.arange(len(begins)) - np.searchsorted(text, text)
    borders = np.append(np.searchsorted(words.starts, begins), len(hashes))

    first, after = passages(hashes, words.rows)
    of_text = np.searchsorted(words.rows, first, "right") - 1
    to_end = after == words.rows[of_text + 1]
    next_word = np.append(words.starts, len(part.data))[after]
    starts, stops = np.concatenate([borders[:-1], first]), np.concatenate([borders[1:], after])
    ends = np.concatenate([np.append(begins[1:], len(part.data)), np.where(to_end, part.offsets[of_text + 1], next_word)])
    begins = np.concatenate([begins, words.starts[first]])
    number = np.concatenate([number, words.rows[of_text] - first - 1])
    text = np.concatenate([text, of_text])
    long = np.flatnonzero(stops - starts >= min_words)
    text, number, begins, ends, starts, stops = (x[long] for x in (text, number, begins, ends, starts, stops))

    count, before = stops - starts, np.concatenate(([0], np.cumsum(~numeric)))
    masked = (before[stops] - before[starts]) / np.maximum(count, 1) >= _ALIKE
    kinds = [hashes, np.where(numeric, np.uint64(_FIELD), hashes)]
    leaf = count.astype(np.uint64)
    for k in range(_LEADING):
        leaf = mix(leaf) + np.where(masked, kinds[1][starts + k], kinds[0][starts + k])
    whole = np.where(masked, *(run_hashes(x, starts, stops) for x in kinds[::-1]))
    # One byte tells two words apart well enough where most places of a line must agree.
    short = [np.where(x == _FIELD, 0, x % np.uint64(255) + np.uint64(1)).astype(np.uint8) for x in kinds] if with_tokens else []
    tokens = [short[m][a:b].tobytes() if n >= 0 else None for n, m, a, b in zip(number.tolist(), masked.astype(int).tolist(), starts, stops)] if with_tokens else []
    return Stretches(text, number, begins, ends, mix(leaf).view(np.int64), mix(whole + leaf).view(np.int64), tokens)


def cut_out(text: bytes, ranges: list[tuple[int, int]]) -> str:
    """The text without the given ranges of bytes; what stood in different lines stays in different lines."""
    out, at = bytearray(), 0
    for begin, end in sorted(ranges):
        out += text[at:begin]
        if b"\n" in text[max(at, begin) : end] and out and not out.endswith(b"\n"):
            out += b"\n"
        at = max(at, end)
    out += text[at:]
    if at == len(text) and out.endswith(b"\n") and not text.endswith(b"\n"):
        del out[-1]
    return out.decode()


def find_templates(variants: np.ndarray) -> np.ndarray:
    """The template of each line of one leaf, as the index of its first line.

    ``variants`` has a row of tokens for each distinct line. A line joins the template with which it agrees in most
    places, if those are enough, and places that differ become variable fields.
    """
    templates, members = np.empty_like(variants), []
    out = np.zeros(len(variants), dtype=np.int64)
    for i, line in enumerate(variants):
        if members:
            agree = ((templates[: len(members)] == line) | (templates[: len(members)] == _FIELD)).mean(axis=1)
            best = int(agree.argmax())
            fields = (templates[best] == _FIELD).mean()
            if agree[best] >= _ALIKE and fields <= 1 - _ALIKE:
                templates[best][templates[best] != line] = _FIELD
                out[i] = members[best]
                continue
        templates[len(members)] = line
        members.append(i)
        out[i] = i
    return out


def drop_recurring_lines(docs: DataFrame, min_docs: int = 2, min_words: int = 8, min_varied_docs: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take lines and passages out of ``text`` that recur in ``min_docs`` documents or more, and count the lines.

    Lines that differ in some words recur when their template occurs in ``min_varied_docs`` documents or more.
    The document with the smallest id keeps its lines; shorter lines than ``min_words`` stay unless a recurring
    passage covers them, as do lines that recur within one document only. Recurring passages are taken out of
    their lines too. ``dropped_lines`` counts whole lines and is added, or replaced; all other columns stay as they are, and so do all
    rows: a document that only repeats others ends up with little text or none. Null texts stay null. Rows with one id
    are one document; without an id, lines stay. An empty table gives no rows.
    """

    min_varied_docs = max(min_docs, min_varied_docs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                found = stretches(part, min_words)
                inner = found.number < 0
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(part.first + found.text)),
                        pa.array(found.number, pa.int32(), mask=inner),
                        pa.array(found.leaf, mask=inner),
                        pa.array(found.whole),
                        pa.array(found.tokens, pa.binary()),
                    ],
                    names=["doc", "line", "leaf", "whole", "tokens"],
                )

    found = stored(docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(describe, "doc long, line int, leaf long, whole long, tokens binary"), "lines")
    found = found.where("doc is not null and whole is not null")
    # Dealt out once, for the grouping and for the join with its result.
    passages = found.where("leaf is null").select("doc", "whole").repartition("whole")
    shared = passages.groupBy("whole").agg(F.min("doc").alias("keeper"), F.max("doc").alias("last"), F.count("doc").alias("docs"))
    shared = shared.where(f"keeper < last and docs >= {min_docs}").select("whole", "keeper")
    copied = passages.join(shared.hint("merge"), "whole").where("doc != keeper").select("doc", "whole")

    lines = found.where("leaf is not null")
    leaves = lines.groupBy("leaf").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("leaf")
    recurring = lines.join(leaves, "leaf")
    # One row for each distinct line and document, then one for each distinct line.
    held = recurring.groupBy("leaf", "whole", "doc").agg(F.min("line").alias("line"))
    counted = held.groupBy("leaf", "whole").agg(F.count("*").alias("docs"), F.min(F.struct("doc", "line")).alias("first"))
    variants = counted.select("leaf", "whole", "docs", "first.doc", "first.line").join(lines.select("doc", "line", "tokens"), ["doc", "line"])

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []

        def templates() -> pa.RecordBatch:
            found = find_templates(np.stack([np.frombuffer(r[4], dtype=np.uint8) for r in rows])) if rows else []
            docs_of, first_of = {}, {}
            for row, t in zip(rows, found):
                docs_of[t] = docs_of.get(t, 0) + row[2]
                first_of[t] = min(first_of.get(t, row[3]), row[3])
            # Lines of a rare template can still be equal to others.
            kept = [(r[1], first_of[t] if docs_of[t] >= min_varied_docs else r[3]) for r, t in zip(rows, found) if r[2] >= min_docs or docs_of[t] >= min_varied_docs]
            return pa.RecordBatch.from_arrays([pa.array([k[i] for k in kept], pa.int64()) for i in (0, 1)], names=["whole", "keeper"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != now:
                    yield templates()
                    now, rows = row[0], []
                rows.append(row)
        yield templates()

    ordered = variants.select("leaf", "whole", "docs", "doc", "tokens").repartition("leaf").sortWithinPartitions("leaf", F.desc("docs"), "whole")
    templates = ordered.mapInArrow(group, "whole long, keeper long")
    repeated = recurring.join(templates, "whole").where("doc != keeper").select("doc", "whole")
    drops = repeated.unionByName(copied).groupBy("doc").agg(F.collect_set("whole").alias("_drop"))
    joined = docs.select(F.col(id_col).cast("long").alias("doc"), F.struct("*").alias("row")).join(drops, "doc", "left")

    def shorten(texts: pa.Array, drops: pa.Array) -> pa.Array:
        out = [(None, 0)] * len(texts)
        for part in text_slices(texts):
            found = stretches(part, min_words, with_tokens=False)
            order = np.argsort(found.text, kind="stable")
            bounds = np.searchsorted(found.text[order], np.arange(part.last - part.first + 1))
            for i in range(part.last - part.first):
                drop = drops[part.first + i]
                if drop.is_valid:
                    own = order[bounds[i] : bounds[i + 1]]
                    own = own[np.isin(found.whole[own], drop.values.to_numpy())]
                    begin, end = part.offsets[i : i + 2]
                    ranges = list(zip((found.begins[own] - begin).tolist(), (found.ends[own] - begin).tolist()))
                    out[part.first + i] = cut_out(part.data[begin:end].tobytes(), ranges), int((found.number[own] >= 0).sum())
        return pa.array([{"text": t, "lines": n} for t, n in out], pa.struct([("text", pa.string()), ("lines", pa.int32())]))

    text = F.col("row")[text_col]
    joined = joined.withColumn("short", F.arrow_udf(shorten, "text string, lines int")(text.cast("string"), "_drop"))
    columns = {c: F.col("row")[c] for c in docs.columns} | {text_col: F.when(F.col("_drop").isNull() | text.isNull(), text).otherwise(F.col("short.text")), "dropped_lines": F.col("short.lines")}
    return joined.select(*(column.alias(name) for name, column in columns.items()))
