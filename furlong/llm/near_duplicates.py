"""Near-duplicate documents by consistent weighted sampling.

Documents are compared as weighted sets of five-word shingles; a shingle
weighs its count in the text times its inverse document frequency. Improved
consistent weighted sampling draws sixteen samples per text, and two texts
agree in a sample with the probability of their weighted Jaccard similarity.

1. Texts with the same words in the same order form one text.
2. Samples are cut into bands of 2, 4, 8 and 16. Texts that share a band meet
   in a bucket. Each bucket is compared with its most central text only, the
   one that meets the most other texts over all bands. In a family of edited
   copies that is the text they stem from. The longer bands give closer
   relatives a leader of their own. So work stays linear in the number of
   texts, however many copies a family has.
3. The weighted Jaccard similarity of each such pair is computed from the
   whole texts, and pairs of at least 0.8 are linked.
4. Linked texts form classes (connected components).
5. Two texts can be alike while neither is like their bucket's central text:
   two pages of one template that also share their own wording, or a chain of
   edits. What such texts share beyond their family is rare. So a second set of
   samples prefers rare shingles, and texts of different classes that agree in
   one of these are compared as well. They are first sorted by their other samples, and
   each meets up to ``WINDOW`` texts before it, which joins most of what belongs together.
   Then every text meets all others with the same rare shingle that are still of another class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.components import connected_components
from furlong.llm.text import Words, add_vectors, blocks, documents, mix, vector_batch
from furlong.session import materialize, ship_package

SHINGLE = 5
THRESHOLD = 0.8
SAMPLES = 16
# Pairs agreeing in fewer samples are not compared in full; two texts of
# similarity 0.8 do so with a probability of 2 in 10,000.
MIN_AGREEING = 7
CELLS = 1 << 18
# Texts before it that a text meets first, among those that share a rare shingle.
WINDOW = 50
# The meetings of more texts with one rare shingle are dealt out to several tasks.
MEETINGS_PER_TASK = 5_000_000
# The ids of the texts in up to this many pairs are broadcast (two numbers a pair).
BROADCAST_PAIRS = 250_000

_rng = np.random.default_rng(7)
_U = _rng.random((5, 1 << 16))
_R = (-np.log(_U[0] * _U[1])).astype(np.float32)
_LOG_C = np.log(-np.log(_U[2] * _U[3])).astype(np.float32)
_BETA = _U[4].astype(np.float32)
_UNIT = _LOG_C + _R * _BETA - _R                # the sampled value of a shingle of weight 1
_PICK = _rng.integers(1, 2**62, SAMPLES).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, 48-bit hash and count of each distinct shingle, in order.

    A text of fewer than five words has one shingle, the whole text.
    """
    hashes, at = words.ngrams(SHINGLE)
    found, docs = [hashes], [words.doc[at]]
    for n in range(1, SHINGLE):
        if (words.counts == n).any():
            hashes, at = words.ngrams(n)
            whole = words.counts[words.doc[at]] == n
            found.append(hashes[whole])
            docs.append(words.doc[at][whole])
    keys = (np.concatenate(docs).astype(np.uint64) << np.uint64(48)) | (np.concatenate(found) >> np.uint64(16))
    keys.sort()
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, int)
    counts = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(CELLS - 1)).astype(np.int64)


def shingle_weights(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Inverse document frequencies by hashed shingle, from all texts, mild and steep.

    The mild weight is ``log2(2 N / (N + df))``: 1 for a shingle of one text, 0 for
    one in every text. The added N keeps a family of copies, which raises the
    frequency of its own shingles, from drifting apart. Similarities use it. The
    steep weight, ``1 / df``, all but ignores what a family has in common. The table has a fixed
    size; what chance collisions add to a cell is the median cell and is taken off.
    """
    def frequencies(batches):
        total = np.zeros(CELLS + 1, dtype=np.int64)
        for _, block in blocks(batches, "text"):
            words = Words(block)
            _, hashes, _ = _shingles(words)
            total[:CELLS] += np.bincount(_cell(hashes), minlength=CELLS)
            total[CELLS] += int((words.counts > 0).sum())
        yield vector_batch(total)

    total = add_vectors(texts.select("text").mapInArrow(frequencies, "v binary"))
    if not len(total) or not total[CELLS]:
        return np.ones(CELLS, dtype=np.float32), np.ones(CELLS, dtype=np.float32)
    df = np.clip(total[:CELLS] - np.median(total[:CELLS]), 0, total[CELLS])
    return (np.maximum(np.log2(2 / (1 + df / total[CELLS])), 1e-3).astype(np.float32),
            (1 / np.maximum(df, 1)).astype(np.float32))


def _samples(docs: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Consistent weighted samples of each text that has shingles: text indexes, and one row of samples each."""
    first = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1])))
    rank = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(docs))))
    odd = np.flatnonzero(weights != 1)
    log_w = np.log(weights[odd])
    steps = np.zeros(len(docs), dtype=np.int64)
    out = np.empty((len(first), SAMPLES), dtype=np.int32)
    for k in range(SAMPLES):
        pick = ((hashes * _PICK[k]) >> np.uint64(48)).astype(np.int64)
        value = _UNIT[pick]
        if len(odd):
            r, beta = _R[pick[odd]], _BETA[pick[odd]]
            t = np.floor(log_w / r + beta)
            value[odd] = _LOG_C[pick[odd]] - r * (t - beta) - r
            steps[odd] = t.astype(np.int64)
        lowest = np.flatnonzero(value == np.minimum.reduceat(value, first)[rank])
        chosen = lowest[np.concatenate(([True], rank[lowest[1:]] != rank[lowest[:-1]]))]
        sample = mix(hashes[chosen] * np.uint64(64) + (steps[chosen] & 63).astype(np.uint64) + _PICK[k])
        out[:, k] = (sample >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return docs[first], out


def _text_digests(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each text's word sequence."""
    place = np.arange(len(words.doc), dtype=np.uint64) - words.first[words.doc].astype(np.uint64)
    out = []
    for salt in (1, 2):
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(words.hashes + mix(place * np.uint64(4) + np.uint64(salt))))))
        out.append((sums[words.first[1:]] - sums[words.first[:-1]]).view(np.int64))
    return out[0], out[1]


def signatures(texts: DataFrame, idf: np.ndarray, rarity: np.ndarray) -> DataFrame:
    """(doc_id, d1, d2, samples, rare) of each document.

    These are digests of its words, its weighted samples and its samples of rare shingles, null without words.
    """
    def lists(samples):
        return pa.ListArray.from_arrays(pa.array(np.arange(0, samples.size + 1, SAMPLES, dtype=np.int32)), pa.array(samples.ravel()))

    names = ["doc_id", "d1", "d2", "samples", "rare"]

    def sign(batches):
        for part, block in blocks(batches, "text"):
            words = Words(block)
            docs, hashes, counts = _shingles(words)
            empty = np.flatnonzero(words.counts == 0)
            if len(empty):
                nothing = [pa.nulls(len(empty), t) for t in (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(empty)), *nothing], names)
            if not len(docs):
                continue
            cells = _cell(hashes)
            rows, samples = _samples(docs, hashes, counts * idf[cells])
            _, rare = _samples(docs, hashes, rarity[cells])
            d1, d2 = _text_digests(words)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows)), pa.array(d1[rows]), pa.array(d2[rows]),
                                              lists(samples), lists(rare)], names)

    return texts.mapInArrow(sign, "doc_id long, d1 long, d2 long, samples array<int>, rare array<int>")


def _meetings(signed: DataFrame) -> DataFrame:
    """(band, text_id, n) of texts that share a band with others, n texts in all."""
    bands = [F.xxhash64(F.lit(n), F.lit(i), F.slice("samples", i + 1, n))
             for n in (2, 4, 8, 16) for i in range(0, SAMPLES, n)]
    entries = signed.select("text_id", F.explode(F.array(*bands)).alias("band"))
    return materialize(entries.join(entries.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "band"))


def _candidates(signed: DataFrame, met: DataFrame) -> DataFrame:
    """Pairs (u, v) of texts that share a band, v being the most central text there."""
    central = met.groupBy("text_id").agg(F.sum("n").alias("meets"))
    leaders = (met.join(central, "text_id").groupBy("band")
               .agg(F.max(F.struct("meets", (-F.col("text_id")).alias("minus_id"))).alias("top"))
               .select("band", (-F.col("top.minus_id")).alias("v")))
    pairs = met.join(leaders, "band").filter("text_id <> v").select(F.col("text_id").alias("u"), "v").distinct()
    of = lambda name: signed.select(F.col("text_id").alias(name), F.col("samples").alias(f"samples_{name}"))
    agreeing = F.aggregate(F.zip_with("samples_u", "samples_v", lambda a, b: (a == b).cast("int")), F.lit(0), lambda x, y: x + y)
    return pairs.join(of("u"), "u").join(of("v"), "v").filter(agreeing >= MIN_AGREEING).select("u", "v")


def _relatives(near: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (u, v) of texts of different classes that agree in a sample of rare shingles and in enough others."""
    def meet(batches):
        held = None         # the last rows of the batch before
        for batch in batches:
            rows = [batch.column(name).to_numpy() for name in ("rare", "text_id", "class_id")]
            rows.append(batch.column("sketch").flatten().to_numpy().reshape(-1, SAMPLES))
            old = 0 if held is None else len(held[0])
            rare, ids, own, sketch = held = rows if held is None else [np.concatenate(both) for both in zip(held, rows)]
            for back in range(1, WINDOW + 1):
                at = np.arange(max(old, back), len(ids))
                at = at[rare[at] == rare[at - back]]
                if not len(at):
                    break
                at = at[own[at] != own[at - back]]
                at = at[(sketch[at] == sketch[at - back]).sum(axis=1) >= MIN_AGREEING]
                yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(ids[at - back])], ["u", "v"])
            held = [column[-WINDOW:] for column in held]

    # Each sample of rare shingles sorts by another order of the other samples.
    keys = F.array(*(F.struct(F.col("rare")[i].alias("rare"),
                              F.concat(F.slice("sketch", i + 1, SAMPLES - i), F.slice("sketch", 1, i)).alias("sketch"))
                     for i in range(SAMPLES)))
    place = ["rare", "sketch", "text_id"]
    pairs = (near.join(classes, F.col("text_id") == F.col("node"), "left")
             .select("text_id", F.coalesce("component", "text_id").alias("class_id"), F.explode(keys).alias("key"))
             .select("text_id", "class_id", "key.*")
             .repartitionByRange(*place).sortWithinPartitions(*place).mapInArrow(meet, "u long, v long"))
    return pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _unmet(near: DataFrame, classes: DataFrame, compared: DataFrame) -> DataFrame:
    """All pairs (u, v) as in ``_relatives`` that aren't among those compared, however many texts share a rare shingle.

    One of both texts is outside of the largest class with that shingle, so a family that is one class costs nothing.
    """
    texts = (near.join(classes, F.col("text_id") == F.col("node"), "left")
             .select("text_id", F.coalesce("component", "text_id").alias("class_id"), "sketch", F.posexplode("rare").alias("sample", "rare")))
    shingle = ["sample", "rare"]
    n = F.sum("n")
    groups = (texts.groupBy(*shingle, "class_id").agg(F.count("*").alias("n"))
              .groupBy(*shingle).agg(F.max_by("class_id", F.struct("n", "class_id")).alias("largest"),
                                     F.ceil((n - F.max("n")) * n / F.lit(MEETINGS_PER_TASK)).cast("int").alias("parts"))
              .filter("parts > 0"))
    texts = texts.join(groups, shingle)
    part = F.pmod(F.xxhash64("text_id"), "parts").cast("int").alias("part")
    left = texts.filter("class_id <> largest").select(*shingle, part, *[F.col(c).alias(f"{c}_u") for c in ("text_id", "class_id", "sketch")])
    right = texts.select(*shingle, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "largest", "text_id", "class_id", "sketch")
    agreeing = sum((F.col("sketch_u")[i] == F.col("sketch")[i]).cast("int") for i in range(SAMPLES))
    once = (F.col("class_id") == F.col("largest")) | (F.col("text_id") < F.col("text_id_u"))
    return (left.join(right, [*shingle, "part"])
            .filter((F.col("class_id") != F.col("class_id_u")) & once & (agreeing >= MIN_AGREEING))
            .select(F.greatest("text_id_u", "text_id").alias("u"), F.least("text_id_u", "text_id").alias("v")).distinct()
            .join(compared, ["u", "v"], "left_anti"))


def _similar(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """The pairs whose weighted Jaccard similarity over whole texts reaches the threshold."""
    def compare(batches):
        for part, left in blocks(batches, "text_u"):
            right = [t or b"" for t in part.column("text_v").cast(pa.binary()).to_pylist()]
            sides = []
            for block in (left, right):
                docs, hashes, counts = _shingles(Words(block))
                weights = counts * idf[_cell(hashes)]
                sides.append(((docs.astype(np.uint64) << np.uint64(48)) | hashes, weights,
                              np.bincount(docs, weights, minlength=len(block))))
            (keys_u, w_u, sum_u), (keys_v, w_v, sum_v) = sides
            both, at_u, at_v = np.intersect1d(keys_u, keys_v, assume_unique=True, return_indices=True)
            shared = np.bincount((both >> np.uint64(48)).astype(np.int64), np.minimum(w_u[at_u], w_v[at_v]), minlength=len(left))
            good = np.flatnonzero(shared >= threshold * (sum_u + sum_v - shared) - 1e-9)
            yield part.select(["u", "v"]).take(pa.array(good))

    of = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    involved = pairs.select("u").union(pairs.select("v")).distinct()
    if pairs.count() <= BROADCAST_PAIRS:        # spares a shuffle of all texts
        involved = F.broadcast(involved)
    return (pairs.join(of("u").join(involved, "u", "left_semi"), "u")
            .join(of("v").join(involved.withColumnRenamed("u", "v"), "v", "left_semi"), "v")
            .select("u", "v", "text_u", "text_v").mapInArrow(compare, "u long, v long"))


def _joined(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes after more links between their texts."""
    return connected_components(links.unionByName(classes.select(F.col("node").alias("u"), F.col("component").alias("v"))))


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, text_id, class_id) of each document.

    ``text_id`` is the smallest doc_id with the same words, ``class_id`` the
    smallest doc_id among all its near-duplicates, itself included. Texts
    that are null or have no word are alone in their class. Rows without a
    doc_id are left out; rows that repeat a doc_id count as one document
    (which belongs to the class of each of its texts). Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "text").filter("doc_id is not null")
    idf, rarity = shingle_weights(texts)
    signed = materialize(signatures(texts, idf, rarity))
    unique = (signed.filter("samples is not null").groupBy("d1", "d2")
              .agg(F.min("doc_id").alias("text_id"), F.first("samples").alias("samples"), F.first("rare").alias("rare")))
    unique = materialize(unique)
    met = _meetings(unique)
    links = _similar(materialize(_candidates(unique, met)), texts, idf, threshold)
    classes = connected_components(links)
    # In a bucket of two, both texts were compared. One byte of a sample tells texts apart well enough here.
    sketch = F.transform("samples", lambda x: F.shiftright(F.shiftleft(x, 24), 24).cast("byte")).alias("sketch")
    near = materialize(unique.select("text_id", "rare", sketch)
                       .join(met.filter("n > 2").select("text_id").distinct(), "text_id"))
    compared = materialize(_relatives(near, classes))
    classes = _joined(classes, _similar(compared, texts, idf, threshold))
    unmet = materialize(_unmet(near, classes, compared))
    if not unmet.isEmpty():
        classes = _joined(classes, _similar(unmet, texts, idf, threshold))
    return (signed.select("doc_id", "d1", "d2").join(unique.select("d1", "d2", "text_id"), ["d1", "d2"], "left")
            .join(classes, F.col("text_id") == F.col("node"), "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("text_id", "doc_id")).alias("text_id"),
                                   F.min(F.coalesce("component", "text_id", "doc_id")).alias("class_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicate_classes(documents(spark, tables_dir))
