"""Secret detection: patterns, and a character network over everything that looks like a key.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Beyond them every long run of key characters with a digit in it is a
candidate. A convolutional network reads its characters and those around it. It is
trained on the findings of a bounded sample of documents: candidates that the
patterns confirm against all others. Its threshold is the highest one that
still finds the wanted share of confirmed secrets set aside.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.convnet import TextConvNet
from furlong.llm.sampling import labelled_sample
from furlong.llm.text import Words, blocks, documents
from furlong.session import ship_package

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 6, 20, 24
_KEYWORDS = (b"passw", b"secret", b"token", b"api")

# Candidates: runs of these characters, at least this long, with a digit.
_KEY_CHARACTERS = np.array([chr(b).isalnum() and b < 128 or chr(b) in "+/_=-" for b in range(256)])
_HEX_CHARACTERS = np.array([chr(b) in "0123456789abcdef" for b in range(256)])
_DIGITS = np.array([48 <= b <= 57 for b in range(256)])
LEAST_CANDIDATE = 16
BEFORE, AFTER = 24, 8
FIT_DOCUMENTS = 20_000
LEAST_RECALL = 0.95


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the patterns find; ends are exclusive."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text) if len(m[0]) >= LEAST_HEX]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


class _Candidates:
    """The candidates of a block of texts: text index, place in bytes, and the characters around them."""

    def __init__(self, texts: list[bytes]):
        words = Words(texts, _KEY_CHARACTERS, lower=False)
        digits = np.concatenate(([0], np.cumsum(_DIGITS[words.data], dtype=np.int32)))
        at = np.flatnonzero((words.ends - words.starts >= LEAST_CANDIDATE) & (digits[words.ends] > digits[words.starts]))
        self.text = words.doc[at]
        origin, limit = words.text_starts[self.text], words.text_starts[self.text + 1] - 1
        self.start, self.end = words.starts[at] - origin, words.ends[at] - origin
        left = np.maximum(words.starts[at] - BEFORE, origin)
        right = np.minimum(words.ends[at] + AFTER, limit)
        self.counts = right - left
        place = np.arange(self.counts.sum()) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts) + np.repeat(left, self.counts)
        inside = (place >= np.repeat(words.starts[at], self.counts)) & (place < np.repeat(words.ends[at], self.counts))
        # Characters of the candidate and of its surroundings have ids of their own.
        self.ids = (1 + words.data[place].astype(np.int32) + 256 * inside)[:, None]


def _worth_reading(texts: list[bytes]) -> np.ndarray:
    """Texts in which some pattern may match."""
    runs = Words(texts, _HEX_CHARACTERS, lower=False)
    some = np.zeros(len(texts), dtype=bool)
    some[runs.doc[runs.ends - runs.starts >= LEAST_HEX]] = True
    for i, text in enumerate(texts):
        if not some[i]:
            lower = text.lower()
            some[i] = b"AKIA" in text or any(word in lower for word in _KEYWORDS)
    return some


def _byte_spans(text: str, spans: list) -> list[tuple[int, int]]:
    return [(len(text[:start].encode()), len(text[:end].encode())) for start, end, _ in spans]


class SecretModel:
    """The network and the log odds from which a candidate counts as a secret (without a network nothing does)."""

    def __init__(self, network: TextConvNet | None, threshold: float = 0.0):
        self.network, self.threshold = network, threshold

    def spans(self, texts: list[bytes]) -> dict[int, list[tuple[int, int, str]]]:
        """By text, the pattern findings and the network's; the latter never overlap the former."""
        found = {int(i): pattern_spans(texts[i].decode("utf-8", "replace")) for i in np.flatnonzero(_worth_reading(texts))}
        if self.network is None:
            return found
        candidates = _Candidates(texts)
        chosen = np.flatnonzero(self.network.logits(candidates.ids, candidates.counts) >= self.threshold)
        taken: dict[int, list[tuple[int, int]]] = {}
        for i in chosen.tolist():
            text, start, end = int(candidates.text[i]), int(candidates.start[i]), int(candidates.end[i])
            own = found.setdefault(text, [])
            if text not in taken:
                taken[text] = _byte_spans(texts[text].decode("utf-8", "replace"), own) if own else []
            if not any(start < e and s < end for s, e in taken[text]):
                first = len(texts[text][:start].decode("utf-8", "replace"))
                own.append((first, first + end - start, "model"))
        return {i: sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))) for i, spans in found.items() if spans}


def fit_secret_model(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS, least_recall: float = LEAST_RECALL) -> SecretModel:
    """Train the network on the candidates of a bounded, repeatable sample of documents."""
    def examples(batches):
        for _, texts in blocks(batches, "text"):
            candidates = _Candidates(texts)
            worth, known = _worth_reading(texts), {}
            first = np.concatenate(([0], np.cumsum(candidates.counts)))
            rows = []
            for i, text in enumerate(candidates.text.tolist()):
                if text not in known:
                    decoded = texts[text].decode("utf-8", "replace")
                    known[text] = _byte_spans(decoded, pattern_spans(decoded)) if worth[text] else []
                confirmed = any(s < candidates.end[i] and candidates.start[i] < e for s, e in known[text])
                rows.append((candidates.ids[first[i]:first[i + 1], 0].astype(np.int32).tobytes(), int(confirmed)))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int32())], ["ids", "label"])

    ship_package(docs.sparkSession)
    sample = labelled_sample(docs.select("doc_id", F.lit(1).alias("one")), "one", fit_documents)
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id").select("text")
            .mapInArrow(examples, "ids binary, label int").distinct().orderBy(F.xxhash64("ids")).toPandas())
    labels = rows.label.to_numpy(dtype=np.int64)
    if len(set(labels)) < 2:
        return SecretModel(None)
    ids = [np.frombuffer(b, dtype=np.int32) for b in rows.ids]
    pack = lambda part: (np.concatenate(part)[:, None], np.array([len(x) for x in part]))
    aside = len(ids) // 4
    network = TextConvNet(1 + 2 * 256, dims=12, widths=(2, 3, 5)).fit(*pack(ids[aside:]), labels[aside:], least_texts=1, drop=0.1)
    checked = aside if labels[:aside].any() else len(ids)
    confirmed = np.sort(network.logits(*pack(ids[:checked]))[labels[:checked] == 1])
    return SecretModel(network, max(0.0, float(confirmed[int(len(confirmed) * (1 - least_recall))])))


def _written(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Counts and places of the secrets in every document.

    ``spans`` lists ``kind:start:end`` in code points by start. ``base_sha256``
    is the SHA-256 of that list without the network's findings. Null and
    empty texts have none. Repeated rows each get their own answer; other
    columns are ignored.
    """
    nothing = hashlib.sha256(b"").hexdigest()

    def scan(batches):
        for part, texts in blocks(batches, "text"):
            found, rows = model.spans(texts), []
            for i in range(len(texts)):
                spans = found.get(i)
                if not spans:
                    rows.append((0, 0, 0, nothing, ""))
                    continue
                base = [s for s in spans if s[2] != "model"]
                rows.append((*(sum(s[2] == kind for s in base) for kind in KINDS[:3]),
                             hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans)))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), *(pa.array(c, pa.string()) for c in columns[3:])],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    docs = documents(spark, tables_dir)
    return scan_secrets(docs, fit_secret_model(docs))
