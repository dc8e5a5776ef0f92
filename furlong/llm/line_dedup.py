"""Removal of passages that repeat across documents, by windows of lines and of words.

Every three consecutive lines form a window, and windows overlap. So that
repeats inside of lines are found too, runs of ``RUN`` words form windows as well,
wherever they begin and however they are broken into lines. Of these, the one
with the smallest hash among any ``SPACING`` neighbours is used, which depends on the
words alone: every repeat of ``RUN + SPACING - 1`` words holds one, and at most
``SPACING - 1`` words are left at either end. The first and the last run of each line
are always used, so that nothing is left of a line that was a line before.

A window found before, in a document with a smaller doc_id or earlier in the same
document, is a repeat; the words of all repeats of a document are merged and
removed. Each removed passage stays in the place where it came first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.text import NON_SPACE, HashBitmap, Words, blocks, documents, mix
from furlong.session import materialize, ship_package

WINDOW = 3
RUN, SPACING = 20, 20
_NOT_NEWLINE = np.arange(256) != 10


def _sliding(pick: np.ufunc, values: np.ndarray, n: int) -> np.ndarray:
    """The minimum or maximum of every n consecutive values."""
    size = 1
    while 2 * size <= n:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[:len(values) - (n - size)], values[n - size:])


def _smallest_nearby(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each hash is the smallest of some ``SPACING`` consecutive ones of its text."""
    if len(hashes) < SPACING:
        return np.zeros(len(hashes), dtype=bool)
    lowest = _sliding(np.minimum, hashes, SPACING)
    lowest[doc[:len(lowest)] != doc[SPACING - 1:]] = 0
    around = np.zeros(SPACING - 1, dtype=np.uint64)
    return _sliding(np.maximum, np.concatenate((around, lowest, around)), SPACING) == hashes


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text index, first word, end word and two hashes of each window; lines without a word are not counted."""
    lines, words = Words(texts, _NOT_NEWLINE, lower=False), Words(texts, NON_SPACE, lower=False)
    start, end = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    worded = np.flatnonzero(end > start)
    doc, h, start, end = lines.doc[worded], lines.hashes[worded], start[worded], end[worded]
    at = np.flatnonzero(doc[:1 - WINDOW] == doc[WINDOW - 1:]) if len(doc) >= WINDOW else np.empty(0, np.int64)
    by_line = [mix(sum((h[at + k] * np.uint64(salt + 2 * k) for k in range(WINDOW)), np.zeros(len(at), np.uint64))) for salt in (11, 1000003)]

    runs, first = words.ngrams(RUN)
    edge = np.zeros(len(words.doc) + 1, dtype=bool)
    edge[start] = True
    edge[np.maximum(end - RUN, 0)] = True
    used = np.flatnonzero(_smallest_nearby(runs, words.doc[first]) | edge[first])
    runs, first = runs[used], first[used]
    # The second hash of a run comes from its halves.
    halves = words.ngrams(RUN // 2)
    half = np.zeros(len(words.doc), dtype=np.uint64)
    half[halves[1]] = halves[0]
    by_run = [runs, mix(half[first] * np.uint64(3) + half[first + RUN // 2])]

    doc = np.concatenate((doc[at], words.doc[first]))
    origin = words.first[doc]
    return (doc, np.concatenate((start[at], first)) - origin, np.concatenate((end[at + WINDOW - 1], first + RUN)) - origin,
            *(np.concatenate(both).view(np.int64) for both in zip(by_line, by_run)))


def _row_key(text: str = "text") -> Column:
    """Tells rows with one doc_id and different texts apart."""
    return F.xxhash64(F.col(text).cast("string"))


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, text_key, spans): what each text repeats, as first word (counted from 0) * 2^32 + number of words.

    The windows are read twice. The first time only their hashes are shuffled, to find those that occur again; the
    second time a bitmap of these holds back nearly all others.
    """
    def find(known: HashBitmap | None):
        def windows(batches):
            for part, texts in blocks(batches, "text"):
                doc, start, end, h1, h2 = _windows(texts)
                order = np.lexsort((start, h2, h1, doc))
                key = np.stack([doc, h1, h2])[:, order]
                again = np.zeros(len(doc), dtype=bool)
                again[order[1:]] = (key[:, 1:] == key[:, :-1]).all(axis=0)
                kept = np.arange(len(doc)) if known is None else np.flatnonzero(known.has(h1.view(np.uint64)))
                columns = [part.column(c).take(pa.array(doc[kept])) for c in ("doc_id", "text_key")]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(c[kept]) for c in ((start << 32) + end - start, h1, h2, again)],
                                                 ["doc_id", "text_key", "span", "h1", "h2", "again"])
        return rows.mapInArrow(windows, "doc_id long, text_key long, span long, h1 long, h2 long, again boolean")

    rows = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), _row_key().alias("text_key"), F.col("text").cast("string").alias("text"))
            .filter("doc_id is not null"))
    shared = materialize(find(None).groupBy("h1", "h2")
                         .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.max("again").alias("twice"))
                         .filter("last_doc > first_doc or twice").select("h1", "h2", "first_doc"))
    repeats = find(HashBitmap(shared, "h1", shared.count())).join(shared, ["h1", "h2"]).filter("doc_id > first_doc or again")
    # No more entries than the text has lines and words.
    return repeats.groupBy("doc_id", "text_key").agg(F.collect_set("span").alias("spans"))


def _without(text: bytes, spans: np.ndarray) -> bytes:
    """The text without the words of the spans; lines of which no word is left go as a whole."""
    words = Words([text], NON_SPACE, lower=False)
    depth = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(depth, spans >> 32, 1)
    np.add.at(depth, (spans >> 32) + (spans & 0xFFFFFFFF), -1)
    left = np.cumsum(depth[:-1]) == 0
    starts, ends = words.starts - 1, words.ends - 1
    kept, at, i = [], 0, 0
    for line in text.split(b"\n"):
        stop = at + len(line)
        j = i + int(np.searchsorted(starts[i:], stop))
        own = left[i:j]
        if own.all():
            kept.append(line)
        elif own.any():
            turns = i + np.flatnonzero(np.diff(np.concatenate(([False], own, [False]))))
            kept.append(b" ".join(text[at if a == i else starts[a]:stop if b == j else ends[b - 1]] for a, b in zip(turns[::2], turns[1::2])))
        at, i = stop + 1, j
    return b"\n".join(kept)


def remove_repeated_lines(docs: DataFrame, count_as: str | None = None) -> DataFrame:
    """The documents without the passages they repeat; all columns but ``text`` stay as they are.

    ``count_as`` names a new column for the number of removed windows. Null and empty
    texts, and texts of fewer than three lines and ``RUN`` words, stay as they are. Rows
    without a doc_id are neither compared nor changed. Rows that repeat a doc_id are
    versions of one document: each loses what earlier documents have, and what it repeats itself.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t if t is None or s.values is None else _without(t, s.values.to_numpy())
                         for t, s in zip(texts.cast(pa.binary()).to_pylist(), spans)], pa.binary()).cast(pa.string())

    ship_package(docs.sparkSession)
    own = "repeated"
    while any(c.lower().startswith(own) for c in docs.columns):
        own += "_"
    repeats = repeated_passages(docs).select(F.col("doc_id").alias(f"{own}_doc"), F.col("text_key").alias(f"{own}_text"), F.col("spans").alias(own))
    joined = docs.join(repeats, (F.col("doc_id") == F.col(f"{own}_doc")) & (_row_key() == F.col(f"{own}_text")), "left")
    text = F.when(F.col(own).isNull(), F.col("text")).otherwise(cut(F.when(F.col(own).isNotNull(), F.col("text")), F.col(own)))
    counted = [F.coalesce(F.size(own), F.lit(0)).alias(count_as)] if count_as else []
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns], *counted)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and how many windows it repeated."""
    return remove_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"), "repeated_windows")
