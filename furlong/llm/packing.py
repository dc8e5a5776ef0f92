"""Packing documents into token sequences of a fixed length, with little padding.

The documents of a partition form one stream of tokens, in their order. Windows of at most
``LENGTH`` tokens are cut out of it at the ends of documents and sentences. Dynamic
programming chooses the cuts: a window costs its padding, and a cut inside of a document
costs a little more. The cheapest start of a window that ends at a given place is the smallest
value within reach, which a monotone queue keeps ready. Windows whose length is a power of two
need no padding, so these few starts are tried as well.

Each task packs its own stream, so nothing is shuffled, and only its last window may be
short for want of more text.
"""

from __future__ import annotations

import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.text import blocks, documents
from furlong.llm.tokens import default_tokenizer, encoder
from furlong.session import ship_package

LENGTH = 1024
SEPARATOR = 0
# What a cut at the end of a sentence, and one elsewhere, costs in tokens of padding.
SENTENCE_CUT, OTHER_CUT = 1, 8
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def padding(length: int, full: int = LENGTH) -> int:
    """Tokens that fill up a sequence; none if its length is a power of two."""
    return 0 if length & (length - 1) == 0 else full - length


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The cheapest way to cut a stream into windows: the chosen indexes of ``places``, first and last included.

    ``places`` are the possible cuts in ascending order, no two neighbours more than ``length``
    apart; ``penalties`` what each costs.
    """
    at, extra = places.tolist(), penalties.tolist()
    # Starts from which a window is a power of two long, but not the full length.
    steps = [(end, start) for k in range((length - 1).bit_length())
             for end, start in zip(*_at_distance(places, 1 << k))]
    short: dict[int, list[int]] = {}
    for end, start in steps:
        short.setdefault(end, []).append(start)
    cost, origin = [0] * len(at), [0] * len(at)
    queue = deque([(at[0], 0)])                 # (cost + place, index), both rising
    for j in range(1, len(at)):
        here = at[j]
        while here - at[queue[0][1]] > length:
            queue.popleft()
        value, i = queue[0]
        best = value + length - here
        for k in short.get(j, ()):
            if cost[k] < best:
                best, i = cost[k], k
        cost[j], origin[j] = best + extra[j], i
        value = cost[j] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    chosen = [len(at) - 1]
    while chosen[-1]:
        chosen.append(origin[chosen[-1]])
    return np.array(chosen[::-1])


def _at_distance(places: np.ndarray, distance: int) -> tuple[list[int], list[int]]:
    start = np.searchsorted(places, places - distance)
    end = np.flatnonzero(places[start] == places - distance)
    return end.tolist(), start[end].tolist()


def _possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places to cut at and their penalties; sentences longer than a window can be cut at its length too."""
    places = np.union1d(np.flatnonzero(sentence_end[ids]) + 1, np.concatenate(([0], doc_ends)))
    cost = np.where(np.isin(places, doc_ends), 0, SENTENCE_CUT)
    more = (np.diff(places) - 1) // length
    if more.any():
        inside = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
        added = np.repeat(places[:-1], more) + inside * length
        order = np.argsort(np.concatenate((places, added)), kind="stable")
        places = np.concatenate((places, added))[order]
        cost = np.concatenate((cost, np.full(len(added), OTHER_CUT)))[order]
    return places, cost


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH) -> DataFrame:
    """Pack (doc_id, text) into sequences; one row per piece of a document.

    Gives doc_id, ``start`` (tokens of the document before the piece), ``length``, ``ids_crc32``
    (checksum of the ids as little-endian unsigned 32-bit numbers), ``doc_tokens``, and the
    sequence and the place in it that the piece takes. Each document ends with one separator
    token, so a null or empty text has one token. Repeated rows, and rows without a doc_id, are
    packed like any other. Other columns are ignored.

    ``tokenizer`` is the file of a byte-level BPE tokenizer, which every machine must be able to read.
    A task holds about a megabyte of text, or its longest text, at a time.
    """
    path = tokenizer or default_tokenizer()

    def pack(batches):
        encode = encoder(path)
        sentence_end = encode.ends_sentence
        sequence = TaskContext.get().partitionId() << 36
        # What the windows so far have left over: ids, and (doc_id, tokens before, tokens) of each document.
        left, owners = np.empty(0, np.uint32), []

        def windows(last: bool):
            nonlocal left, owners, sequence
            sizes = np.array([total - before for _, before, total in owners])
            ends = np.cumsum(sizes)
            places, cost = _possible_cuts(left, ends, sentence_end, length)
            cuts = places[choose_cuts(places, cost, length)]
            cuts = cuts if last else cuts[:-1]  # the last window grows with the next texts
            stop = int(cuts[-1])
            first = np.union1d(cuts[:-1], (ends - sizes)[ends - sizes < stop])
            after = np.append(first[1:], stop)
            doc, window = np.searchsorted(ends, first, side="right"), np.searchsorted(cuts, first, side="right") - 1
            before = np.array([o[1] for o in owners])
            rows = [pa.array([owners[i][0] for i in doc], pa.int64()), first - (ends - sizes)[doc] + before[doc], after - first,
                    [zlib.crc32(left[a:b].tobytes()) for a, b in zip(first, after)],
                    [owners[i][2] for i in doc], sequence + window, first - cuts[window]]
            names = [field.split()[0] for field in SCHEMA.split(", ")]
            batch = pa.RecordBatch.from_arrays([r if isinstance(r, pa.Array) else pa.array(r, pa.int64()) for r in rows], names)
            sequence += len(cuts) - 1
            kept = int(np.searchsorted(ends, stop, side="right"))
            owners = [(name, total - int(end) + stop if i == 0 and end - size < stop else before, total)
                      for i, ((name, before, total), end, size) in enumerate(zip(owners[kept:], ends[kept:], sizes[kept:]))]
            left = left[stop:]
            return batch

        for part, texts in blocks(batches, "text"):
            new = [np.append(ids, np.uint32(SEPARATOR)) for ids in encode.encode([t.decode() for t in texts])]
            left = np.concatenate([left, *new]).astype("<u4")
            owners += [(name, 0, len(ids)) for name, ids in zip(part.column("doc_id").to_pylist(), new)]
            if len(left) > length:
                yield windows(False)
        if owners:
            yield windows(True)

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack_documents(documents(spark, tables_dir))
