"""Groups of spelling variants in the vocabulary of a corpus.

Two words are near if they differ by one inserted, deleted or replaced letter. Near words are
found in a reduced alphabet: every letter is replaced by one of a few symbols, so a word has few
reduced forms within one edit. All of them are listed, as hashes, and joined with the reduced
vocabulary; a bitmap leaves out most of those that no word has. The words that meet are compared
as they are written. Near words always meet.

A word's usual form is its most frequent near word, if that is frequent enough. Forms can have
forms themselves; following them leads to the root.

Words are counted before anything is shuffled, and everything after that works on the
vocabulary, which grows more slowly than the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.text import HashBitmap, mix
from furlong.session import materialize, ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH, LEAST_COUNT, TIMES = 6, 5, 5
FEWEST_SYMBOLS, MOST_SYMBOLS = 6, 40


def vocabulary(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words in the texts that are long and frequent enough; capital A to Z count as small letters."""
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"([A-Za-z\\u00C0-\\u00FF]{{{least_length},}})"), F.lit(1))
    as_written = docs.select(F.explode(runs).alias("written")).groupBy("written").agg(F.count("*").alias("n"))
    return (as_written.groupBy(F.translate("written", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= least_count))


def symbols_for(words: int) -> int:
    """How many symbols keep reduced forms of six letters apart in a vocabulary of this size."""
    n = FEWEST_SYMBOLS
    while n < MOST_SYMBOLS and n ** 5 < words:
        n += 1
    return n


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of the words of each length, and their code points, a word a row."""
    lengths = np.array([len(w) for w in words])
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        yield rows, np.frombuffer("".join(words[i] for i in rows).encode("utf-32-le"), dtype=np.uint32).reshape(len(rows), n)


def _symbol_at(places: np.ndarray | int, symbols: np.ndarray | int) -> np.ndarray:
    """The hash of a symbol at a place; the sum over a reduced word is the word's hash."""
    return mix(np.asarray(places, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(symbols, dtype=np.uint64) + np.uint64(1))


def _reduced(words: list[str], symbols: int) -> np.ndarray:
    """The hash of each word after its letters were replaced by symbols."""
    out = np.zeros(len(words), dtype=np.uint64)
    for rows, letters in _by_length(words):
        out[rows] = _symbol_at(np.arange(letters.shape[1]), letters % symbols).sum(axis=1, dtype=np.uint64)
    return out


def _one_edit(words: list[str], symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word indexes and hashes of each reduced word and of all strings of symbols within one edit of it, some repeatedly."""
    for rows, letters in _by_length(words):
        reduced, places = letters % symbols, np.arange(letters.shape[1])
        edge = np.zeros((len(rows), 1), dtype=np.uint64)
        here = _symbol_at(places, reduced)
        before = np.concatenate((edge, np.cumsum(here, axis=1)), axis=1)
        # What follows a place, one further to the right or left.
        right, left = (np.concatenate((np.cumsum(_symbol_at(places + k, reduced)[:, ::-1], axis=1)[:, ::-1], edge), axis=1) for k in (1, -1))
        yield rows, before[:, -1:]
        yield rows, before[:, :-1] + left[:, 1:]
        for symbol in range(symbols):
            yield rows, before + _symbol_at(np.arange(len(places) + 1), symbol) + right
            yield rows, before[:, -1:] - here + _symbol_at(places, symbol)


def near_words(words: DataFrame, symbols: int) -> DataFrame:
    """(word, n, near, near_n) of all pairs of near words among (word, n), in both directions."""
    def reduce(batches):
        for batch in batches:
            yield batch.append_column("reduced", pa.array(_reduced(batch.column("word").to_pylist(), symbols).view(np.int64)))

    def edit(batches):
        for batch in batches:
            found = []
            for rows, hashes in _one_edit(batch.column("word").to_pylist(), symbols):
                row, column = np.nonzero(existing.has(hashes))
                found.append((rows[row], hashes[row, column]))
            row, hashes = np.unique(np.stack([np.concatenate([x[i] for x in found]).astype(np.uint64) for i in (0, 1)]), axis=1) if found else ([], [])
            yield batch.select(["word", "n"]).take(pa.array(row, pa.int64())).append_column("reduced", pa.array(np.asarray(hashes, np.uint64).view(np.int64)))

    ship_package(words.sparkSession)
    reduced = materialize(words.select("word", F.col("n").cast("long")).mapInArrow(reduce, "word string, n long, reduced long"))
    existing = HashBitmap(reduced, "reduced", reduced.count())
    edited = reduced.select("word", "n").mapInArrow(edit, "word string, n long, reduced long")
    return (edited.join(reduced.select("reduced", F.col("word").alias("near"), F.col("n").alias("near_n")), "reduced")
            .filter((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)).drop("reduced"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of the words in (word, form); each round doubles the steps that are followed."""
    now = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not now.filter("moved").isEmpty():
        farther = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = materialize(now.join(farther, "root", "left")
                          .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return now.drop("moved")


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word in the column ``text``.

    ``n`` counts the word, ``n_near`` its near words. ``form`` is the near word with the largest count
    (of equal ones the first in code point order), if it occurs at least ``times`` as often as the word, else null.
    ``root`` is where the forms lead, or the word itself. Null and empty texts have no words, repeated
    rows count each, and other columns are ignored.
    """
    words = materialize(vocabulary(docs, least_length, least_count))
    near = near_words(words, symbols_for(words.count()))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))     # a word has a bounded number of near ones
    found = materialize(near.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
                        .withColumn("usual", -F.col("best.minus_n") >= times * F.col("n"))
                        .select("word", "n_near", F.when(F.col("usual"), F.col("best.near")).alias("form"),
                                F.when(F.col("usual"), -F.col("best.minus_n")).alias("form_n")))
    roots = _roots(found.filter("form is not null"))
    return (words.join(found, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
