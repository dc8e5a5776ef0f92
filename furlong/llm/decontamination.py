"""Finding benchmark items in training documents, edited copies included.

Short word sequences of the test items serve as seeds. Rare ones always count:
those that chance would hardly put into a text, given how often their words
occur in the corpus. An item that leaked many times makes its own words common,
so the rarer one of every two neighbouring seeds counts as well, and any five
words in a row that a copy left unchanged hold a seed. Where a document holds a seed, the words around it
are aligned with the whole item by the Smith-Waterman algorithm, which
tolerates replaced, added and missing words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.text import Words, add_vectors, blocks, documents, vector_batch
from furlong.session import ship_package
from furlong.sources.tables import read_table

SEED_WORDS = 3
# The chance of a seed at any one place of a text of independent words.
MAX_CHANCE = 1e-8
# Each item keeps this many of its rarest seeds even if they are all common.
LEAST_SEEDS = 5
# So does each stretch of this many neighbouring seeds with its rarest one.
STRETCH = 2
THRESHOLD = 0.5
MATCH, MISMATCH, GAP = 2, -1, 1
CELLS = 1 << 18
# The items are held in memory in blocks of this size; each block is one pass over the documents.
ITEMS_PER_PASS = 20_000
_ALIGN_CELLS = 1 << 20


def word_chances(texts: DataFrame) -> np.ndarray:
    """The share of each hashed word among all words of the texts."""
    def count(batches):
        total = np.zeros(CELLS, dtype=np.int64)
        for _, block in blocks(batches, "text"):
            total += np.bincount((Words(block).hashes & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
        yield vector_batch(total)

    total = add_vectors(texts.select("text").mapInArrow(count, "v binary"))
    total = total if len(total) else np.zeros(CELLS, dtype=np.int64)
    return (total + 1) / (total.sum() + CELLS)


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of pairs of word sequences, and where in the passage the best alignment ends.

    Both arrays hold one sequence of hashes per row; 0 fills up items and 1 fills up passages.
    """
    n = passages.shape[1]
    offsets = GAP * np.arange(n + 1)
    row = np.zeros((len(items), n + 1), dtype=np.int32)
    best, end = np.zeros(len(items), dtype=np.int32), np.zeros(len(items), dtype=np.int64)
    for i in range(items.shape[1]):
        new = np.zeros_like(row)
        new[:, 1:] = np.maximum(row[:, :-1] + np.where(passages == items[:, i:i + 1], MATCH, MISMATCH), row[:, 1:] - GAP)
        np.maximum(new, 0, out=new)
        row = (np.maximum.accumulate(new + offsets, axis=1) - offsets).astype(np.int32)
        at = row.argmax(axis=1)
        top = row[np.arange(len(row)), at]
        end = np.where(top > best, at, end)
        best = np.maximum(best, top)
    return best, end


class ItemIndex:
    """A block of benchmark items with the places of their seeds."""

    def __init__(self, ids: list, texts: list[bytes], chances: np.ndarray):
        words = Words(texts)
        self.ids, self.first, self.hashes = ids, words.first, words.hashes
        seeds, at = words.ngrams(SEED_WORDS)
        log_chance = np.log(chances[(words.hashes & np.uint64(CELLS - 1)).astype(np.int64)])
        rarity = sum(log_chance[at + k] for k in range(SEED_WORDS)) if len(at) else np.empty(0)
        order = np.lexsort((rarity, words.doc[at]))
        item = words.doc[at][order]
        place = np.arange(len(order)) - np.searchsorted(item, item)
        stretch = (at - words.first[words.doc[at]])[order] // STRETCH
        _, rarest = np.unique(np.stack([item, stretch]), axis=1, return_index=True)
        kept = (place < LEAST_SEEDS) | (rarity[order] <= np.log(MAX_CHANCE))
        kept[rarest] = True
        order = order[kept]
        order = order[np.argsort(seeds[order], kind="stable")]
        self.seeds, self.item = seeds[order], words.doc[at][order]
        self.offset = at[order] - words.first[self.item]
        self.likely = np.zeros(1 << 20, dtype=bool)
        self.likely[(self.seeds >> np.uint64(44)).astype(np.int64)] = True

    def search(self, texts: list[bytes], threshold: float) -> tuple[np.ndarray, ...]:
        """(text, item, score, first word, end word) of the best alignment of each pair that reaches the threshold."""
        words = Words(texts)
        seeds, at = words.ngrams(SEED_WORDS)
        some = np.flatnonzero(self.likely[(seeds >> np.uint64(44)).astype(np.int64)])
        low, high = (np.searchsorted(self.seeds, seeds[some], side=side) for side in ("left", "right"))
        hit = np.repeat(np.arange(len(some)), high - low)
        entry = np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[hit]
        place, item = at[some[hit]], self.item[entry]
        length = self.first[item + 1] - self.first[item]
        margin = length // 4 + 4
        start = place - self.offset[entry] - margin
        # Seeds on about the same diagonal share one alignment.
        text = words.doc[place]
        _, once = np.unique(np.stack([text, item, start // margin]), axis=1, return_index=True)
        once = once[np.argsort(length[once], kind="stable")]
        text, item, length, margin, start = (x[once] for x in (text, item, length, margin, start))
        end = np.minimum(start + length + 3 * margin, words.first[text + 1])
        start = np.maximum(start, words.first[text])
        score, stop = np.zeros(len(once)), np.zeros(len(once), dtype=np.int64)
        i = 0
        while i < len(once):
            j = i + 1
            while j < len(once) and (j - i + 1) * (3 * length[j]) < _ALIGN_CELLS:
                j += 1
            best, stop[i:j] = align(_rows(self.hashes, self.first[item[i:j]], length[i:j], 0), _rows(words.hashes, start[i:j], end[i:j] - start[i:j], 1))
            score[i:j] = best / (MATCH * length[i:j])
            i = j
        good = np.flatnonzero(score >= threshold)
        good = good[np.lexsort((start[good], -score[good], item[good], text[good]))]
        pair = np.stack([text[good], item[good]])
        good = good[np.concatenate(([True], (pair[:, 1:] != pair[:, :-1]).any(axis=0)))] if len(good) else good
        ends = start[good] + stop[good] - words.first[text[good]]
        return text[good], item[good], score[good], np.maximum(ends - length[good], 0), ends


def _rows(values: np.ndarray, start: np.ndarray, length: np.ndarray, fill: int) -> np.ndarray:
    places = np.arange(int(length.max(initial=0)))
    inside = places < length[:, None]
    return np.where(inside, values[np.where(inside, start[:, None] + places, 0)], np.uint64(fill))


def _passes(benchmark: DataFrame) -> Iterator[list]:
    rows = benchmark.select("item_id", F.col("text").cast("string").alias("text")).filter("text is not null").toLocalIterator()
    while block := list(islice(rows, ITEMS_PER_PASS)):
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, item_id, score, first_word, end_word) of each document that holds a benchmark item.

    ``score`` is the alignment score as a share of that of an exact copy;
    pairs below the threshold aren't returned. The words give the passage's
    approximate place in the document. Items of fewer than three words can't be searched for.
    Null or empty texts hold nothing; repeated rows are each reported; other
    columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    item_type = benchmark.schema["item_id"].dataType
    schema = f"doc_id long, item_id {item_type.simpleString()}, score double, first_word long, end_word long"
    found = spark.createDataFrame([], schema)
    chances = None
    for block in _passes(benchmark):
        chances = word_chances(texts) if chances is None else chances
        index = ItemIndex([r.item_id for r in block], [r.text.encode() for r in block], chances)

        def search(batches, index=index):
            for part, block in blocks(batches, "text"):
                text, item, score, first, end = index.search(block, threshold)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text)), pa.array([index.ids[i] for i in item], _arrow(item_type)),
                     pa.array(score), pa.array(first), pa.array(end)], ["doc_id", "item_id", "score", "first_word", "end_word"])

        found = found.unionByName(texts.mapInArrow(search, schema))
    return found


def _arrow(data_type) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(data_type)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items found in the documents."""
    return find_leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
