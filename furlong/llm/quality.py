"""Document quality: repetition rules and a likelihood ratio of hashed n-grams.

Two multinomials over hashed n-grams are counted: one of documents trusted to
be good, one of the whole corpus. A document's score is the mean log ratio of
the two over its n-grams, so long texts aren't favoured. It is compared with
one fixed threshold, well below what trusted documents score, so every
document gets the same verdict in every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.text import NON_SPACE, HashBitmap, Words, add_vectors, blocks, documents, mix, vector_batch
from furlong.session import ship_package
from furlong.sources.tables import read_table

BUCKETS = 1 << 16
# The threshold lies this far below the score that 99% of the trusted documents
# reach: a text is turned away if its n-grams are clearly less likely than theirs.
MARGIN = 0.2
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5

_PUNCTUATION = np.array([0x21 <= b <= 0x7E and not chr(b).isalnum() for b in range(256)])
_LETTERS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NOT_NEWLINE = np.arange(256) != 10
_CODE_POINTS = NON_SPACE & ~((np.arange(256) >= 0x80) & (np.arange(256) < 0xC0))


def _per_text(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[starts[1:]] - sums[starts[:-1]]


def _distinct_per_text(docs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same text."""
    return mix(hashes + mix(docs.astype(np.uint64) + np.uint64(1)))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def text_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    words = Words(texts, NON_SPACE, lower=False)
    n = len(texts)
    hashes, at = words.ngrams(WINDOW)
    at = at[_repeated(_distinct_per_text(words.doc[at], hashes))]
    cover = np.bincount(at, minlength=len(words.doc) + WINDOW) - np.bincount(at + WINDOW, minlength=len(words.doc) + WINDOW)
    covered = np.cumsum(cover[:len(words.doc)]) > 0
    lines = Words(texts, _NOT_NEWLINE, lower=False)
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    keys = _distinct_per_text(lines.doc, lines.hashes)[with_word]
    _, firsts = np.unique(keys, return_index=True)
    line_docs = lines.doc[with_word]
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": _per_text(_CODE_POINTS[words.data], words.text_starts),
        "n_symbols": _per_text(_SYMBOLS[words.data], words.text_starts),
        "n_dup_lines": np.bincount(line_docs, minlength=n) - np.bincount(line_docs[firsts], minlength=n),
        "n_repeat_words": np.bincount(words.doc[covered], minlength=n),
    }


def _buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text index and bucket of every n-gram: runs of letters, runs of punctuation, and pairs of neighbours."""
    tokens = [Words(texts, inside, lower=False) for inside in (_LETTERS, _PUNCTUATION)]
    docs = np.concatenate([t.doc for t in tokens])
    hashes = np.concatenate([t.hashes for t in tokens])
    order = np.argsort(np.concatenate([t.starts for t in tokens]), kind="stable")
    docs, hashes = docs[order], hashes[order]
    together = np.flatnonzero(docs[1:] == docs[:-1])
    pairs = mix(hashes[together] * np.uint64(3) + hashes[together + 1])
    return np.concatenate([docs, docs[together]]), (np.concatenate([hashes, pairs]) >> np.uint64(48)).astype(np.int64)


class QualityModel:
    """Log ratios by bucket, and the threshold a document must reach."""

    def __init__(self, trusted: np.ndarray, corpus: np.ndarray, threshold: float = -np.inf):
        share = lambda counts: (counts + 1) / (counts.sum() + len(counts))
        self.ratios = np.log(share(trusted) / share(corpus)).astype(np.float32)
        self.threshold = threshold

    def score(self, texts: list[bytes]) -> np.ndarray:
        docs, buckets = _buckets(texts)
        return np.bincount(docs, self.ratios[buckets], len(texts)) / np.maximum(np.bincount(docs, minlength=len(texts)), 1)


def _likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, text) of all documents with one of the ids, and of few others."""
    digest = F.xxhash64(F.col("doc_id").cast("string")).alias("digest")
    known = HashBitmap(ids.select(digest), "digest", ids.count())

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(known.has(batch.column("digest").to_numpy().view(np.uint64)))).select(["doc_id", "text"])

    rows = docs.select("doc_id", "text")
    return rows.select("doc_id", "text", digest).mapInArrow(keep, rows.schema)


def fit_quality_model(docs: DataFrame, labels: DataFrame, margin: float = MARGIN) -> QualityModel:
    """Count n-grams of all documents and of those labelled as good quality, then set the threshold.

    Every good document takes part: half of them are counted, the other half sets the threshold, as texts that the counts haven't seen.
    Without any trusted document all ratios are those of a flat target and nothing is below the threshold.
    """
    def count(batches):
        total = np.zeros(BUCKETS, dtype=np.int64)
        for _, texts in blocks(batches, "text"):
            total += np.bincount(_buckets(texts)[1], minlength=BUCKETS)
        yield vector_batch(total)

    ship_package(docs.sparkSession)
    trusted = labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct()
    counted = F.xxhash64("doc_id", F.lit(2)) % 2 == 0
    # Texts are larger than anything else here, so only those of trusted documents are shuffled, whatever the number of labels.
    known, others = trusted.filter(counted), trusted.filter(~counted)
    good = _likely(docs, known).join(known.hint("merge"), "doc_id")
    totals = [add_vectors(texts.select("text").mapInArrow(count, "v binary")) for texts in (good, docs)]
    model = QualityModel(*[total if len(total) else np.zeros(BUCKETS, dtype=np.int64) for total in totals])

    def score(batches):
        for part, texts in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(texts))], ["doc_id", "score"])

    likely = _likely(docs, others)
    scores = likely.mapInArrow(score, f"doc_id {likely.schema['doc_id'].dataType.simpleString()}, score double").join(others.hint("merge"), "doc_id")
    lowest = scores.agg(F.percentile_approx("score", 0.01, 100_000)).first()[0]
    if lowest is not None:
        model.threshold = lowest - margin
    return model


def rate_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Text statistics, the base rules' verdict, the score and the final verdict of every document.

    ``base_failed`` marks texts of fewer than 10 words, or with over 20% of
    their words in repeated five-word windows. ``kept`` is false for those,
    and for scores below the model's threshold. A null or empty text has no
    words, so it fails. Repeated rows each get their own answer; other
    columns are ignored.
    """
    def rate(batches):
        for part, texts in blocks(batches, "text"):
            stats = text_statistics(texts)
            failed = (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])
            score = model.score(texts)
            columns = {"doc_id": part.column("doc_id"), **{k: pa.array(v.astype(np.int64)) for k, v in stats.items()},
                       "base_failed": pa.array(failed), "kept": pa.array(~failed & (score >= model.threshold)), "score": pa.array(score)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rate, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, measured against those labelled as good."""
    docs = documents(spark, tables_dir)
    return rate_quality(docs, fit_quality_model(docs, read_table(spark, tables_dir, "labels")))
