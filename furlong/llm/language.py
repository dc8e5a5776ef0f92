"""Language identification with language-bitmask n-gram filters.

A language's profile is the set of letter n-grams that make up at least a
given share of its text. All profiles live in one bit-sliced Bloom filter:
each slot holds one bit per language, in as many 64-bit words as it takes, so looking up an n-gram takes a few
reads and returns every language that has it. A text's n-grams are counted
per language, what the filter's false positives add is taken off, and the
language with the most n-grams wins.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.sampling import held_out, labelled_sample
from furlong.llm.text import blocks, documents
from furlong.session import ship_package

# The profiles are fitted on about this many labelled documents per language, at most.
FIT_DOCUMENTS = 2000
# An n-gram belongs to a language if it makes up this share of its n-grams,
# so a profile has at most 1 / MIN_SHARE n-grams.
MIN_SHARE = 1e-4
SLOTS = 1 << 17
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
UNDETERMINED = "und"
_ASCII_LETTER = re.compile(rb"[A-Za-z]")

# Letters keep their (lower-case) byte, everything else separates words.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0x80 else 32 for b in range(256)], dtype=np.uint8)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams of the texts' words, a separator on either side included, and where each text's begin."""
    data = _FOLD[np.frombuffer(b"  ".join([b"", *texts, b"  "]), dtype=np.uint8)]
    starts = np.cumsum([1, *(len(t) + 2 for t in texts)])
    wide = data.astype(np.uint32)
    grams = (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]
    at = np.flatnonzero((data[1:-2] != 32) & (data[2:-1] != 32))
    return grams[at], np.searchsorted(at, starts)


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    wide = grams.astype(np.uint64)
    return [((wide * np.uint64(p)) >> np.uint64(47)).astype(np.int64) for p in PROBES]


class LanguageFilter:
    """The profiles of any number of languages in one Bloom filter of language bitmasks."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = sorted(profiles)
        self.masks = np.zeros((-(-len(self.languages) // 64), SLOTS), dtype=np.uint64)
        for i, language in enumerate(self.languages):
            for slots in _slots(profiles[language]):
                self.masks[i // 64, slots] |= np.uint64(1 << i % 64)
        filled = [((self.masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(self.languages))]
        self.false_rate = np.array(filled) ** len(PROBES)

    def counts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """N-grams of each text in each language's profile, corrected for false positives, and all its n-grams."""
        grams, first = _grams(texts)
        slots, total = _slots(grams), np.diff(first)
        hits = np.zeros((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            if i % 64 == 0:
                found = np.bitwise_and.reduce([self.masks[i // 64][s] for s in slots])
            has = np.concatenate(([0], np.cumsum((found >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)))
            hits[:, i] = has[first[1:]] - has[first[:-1]]
        return np.clip((hits - total[:, None] * self.false_rate) / (1 - self.false_rate), 0, None), total

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's language (-1: the text has no letter) and the share of its n-grams in the profile."""
        counts, total = self.counts(texts)
        best = counts.argmax(axis=1) if self.languages else np.full(len(texts), -1)
        score = counts.max(axis=1, initial=0) / np.maximum(total, 1)
        for i, text in enumerate(texts):        # dashes and quotation marks have n-grams too
            if not _ASCII_LETTER.search(text) and not any(map(str.isalpha, text.decode("utf-8", "replace"))):
                best[i] = -1
        lettered = best >= 0
        return best, np.where(lettered, np.clip(score, 0, 1), 0.0)


def fit_language_filter(docs: DataFrame, per_language: int = FIT_DOCUMENTS, min_share: float = MIN_SHARE) -> LanguageFilter:
    """Learn language profiles from (doc_id, text, lang), leaving held-out documents aside."""
    def count(batches):
        for part, texts in blocks(batches, "text"):
            languages = np.array(part.column("label").to_pylist(), dtype=object)
            grams, first = _grams(texts)
            owner = np.repeat(np.arange(len(texts)), np.diff(first))
            for language in sorted(set(languages)):
                values, n = np.unique(grams[(languages == language)[owner]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(values), pa.string()), pa.array(values.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    ship_package(docs.sparkSession)
    sample = labelled_sample(docs.filter(~held_out()), "lang", per_language)
    counts = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")    # at most per_language rows a language
              .select("text", "label").mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rows = counts.join(totals, "lang").filter(F.col("n") >= min_share * F.col("total")).select("lang", "gram").toPandas()
    return LanguageFilter({lang: part.gram.to_numpy().astype(np.uint32) for lang, part in rows.groupby("lang")})


def identify_languages(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document, from its whole text.

    ``score`` is the share of the text's n-grams that the predicted language
    has. A text that is null or has no letter is ``und`` with a score of 0; a
    text with letters that no profile knows gets the first language with a
    score of 0. Repeated rows each get their own answer; columns other than
    doc_id and text are ignored.
    """
    def predict(batches):
        names = np.array([*languages.languages, UNDETERMINED], dtype=object)
        for part, texts in blocks(batches, "text"):
            best, score = languages.predict(texts)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), pa.array(names[best], pa.string()), pa.array(score)],
                                             ["doc_id", "held_out", "lang_pred", "score"])

    ship_package(docs.sparkSession)
    return (docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("text").cast("string"))
            .mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double"))


def keep_identified(docs: DataFrame, languages: LanguageFilter, least_score: float = 0.1) -> DataFrame:
    """The documents, all columns as they are, whose text is in one of the languages.

    Leaves out texts that are null, have no letter, or score below
    ``least_score``, which prose of a known language, even with much else in it, exceeds by far.
    Texts of fewer than 40 bytes are too short to tell by their score.
    """
    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        kept = []
        for _, block in blocks([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
            best, score = languages.predict(block)
            kept.append((best >= 0) & ((score >= least_score) | (np.array([len(t) for t in block]) < 40)))
        return pa.array(np.concatenate(kept) if kept else np.empty(0, bool))

    ship_package(docs.sparkSession)
    return docs.filter(known(F.col("text").cast("string")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = documents(spark, tables_dir)
    return identify_languages(docs, fit_language_filter(docs))
