"""A prefix tree of conversations, for training on shared beginnings only once.

Every distinct beginning of a conversation is a node. The tree is built in three steps.

1. Each turn is hashed, and each conversation becomes the list of its prefix hashes.
2. Every task keeps a z-fast trie of the conversations it reads. Only branching points and ends
   are stored; each such node lies in a hash table under the prefix at its edge's "two-fattest"
   depth, the one divisible by the highest power of two. Thus a conversation of n turns finds the
   place where it leaves the trie in about log n lookups. After a batch of conversations the trie may be
   emptied: its edges are expanded to one row per turn, with the conversations counted.
3. Rows of equal prefixes are added up. However many conversations begin alike, each task sends their
   common beginning once.

Sums over subtrees concern the nodes shared by several conversations. They are computed by pointer
doubling: in each round a node adds what the nodes 1, 2, 4, ... levels below have gathered.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.session import materialize, ship_package

ROOT = bytes(16)
# A longer conversation is handled in pieces of so many turns, each a trie below the end of the one before.
PIECE = 1 << 12
# A task expands its trie once it stores about so many turns.
STORED = 1 << 18
# Conversation ids that are joined into one text at a time.
IDS_TOGETHER = 1 << 16
_PATHS = "conv_id long, above long, keys binary, chars array<long>, k1 long, k2 long"
_NODES = "k1 long, k2 long, p1 long, p2 long, depth long, chars long, n_convs long, conv_id long"


def fattest(a: int, b: int) -> int:
    """The number in (a, b] that is divisible by the highest power of two."""
    return b & (-1 << ((a ^ b).bit_length() - 1))


class _Node:
    """An edge and the place where it ends. Depths count from the trie's root; ``keys`` and ``chars`` belong to any conversation below."""

    __slots__ = ("start", "end", "above", "keys", "chars", "parent", "n", "conv")

    def __init__(self, start, end, above, keys, chars, parent):
        self.start, self.end, self.above, self.keys, self.chars, self.parent = start, end, above, keys, chars, parent
        self.n, self.conv = 0, None


class FatTrie:
    """A z-fast trie over prefix hashes."""

    def __init__(self):
        self.nodes: list[_Node] = []
        self.handles: dict[bytes, _Node] = {}   # by the prefix at the two-fattest depth of the edge
        self.edges: dict[bytes, _Node] = {}     # by the prefix one turn into the edge
        self.roots: dict[bytes, _Node] = {}
        self.stored = 0

    def _add(self, start, end, above, keys, chars, parent) -> _Node:
        node = _Node(start, end, above, keys, chars, parent)
        self.nodes.append(node)
        if parent is not None:
            self._place(node)
        return node

    def _place(self, node: _Node) -> None:
        self.handles[node.keys[fattest(node.start, node.end)]] = node
        self.edges[node.keys[node.start + 1]] = node

    def exit(self, keys: list[bytes]) -> tuple[_Node, int]:
        """The node on whose edge, or at whose end, the conversation leaves the trie, and the depth there."""
        node, low, high = self.roots[keys[0]], 0, len(keys) - 1
        last = high
        while low < high:
            f = fattest(low, high)
            found = self.handles.get(keys[f])
            if found is None:
                high = f - 1
            elif found.end <= last and found.keys[found.end] == keys[found.end]:
                node, low = found, found.end
            else:
                return found, self._common(found, keys, f)
        below = self.edges.get(keys[node.end + 1]) if node.end < last else None
        return (node, node.end) if below is None else (below, self._common(below, keys, node.end + 1))

    @staticmethod
    def _common(node: _Node, keys: list[bytes], low: int) -> int:
        """How deep the conversation and the edge agree, at least to ``low``."""
        high = min(node.end, len(keys) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.keys[middle] == keys[middle] else (low, middle - 1)
        return low

    def insert(self, conv: int, above: int, keys: list[bytes], chars: list[int]) -> None:
        """Add a conversation: the hashes of its prefixes, from the empty one, and the length of each turn."""
        if keys[0] not in self.roots:
            self.roots[keys[0]] = self._add(0, 0, above, keys, chars, None)
        node, depth = self.exit(keys)
        if depth < node.end:                    # split the edge
            upper = self._add(node.start, depth, node.above, node.keys, node.chars, node.parent)
            node.start, node.parent = depth, upper
            self._place(node)
            node = upper
        if depth < len(keys) - 1:
            node = self._add(depth, len(keys) - 1, above, keys, chars, node)
            self.stored += node.end - node.start
        node.n += 1
        node.conv = conv if node.conv is None else min(node.conv, conv)

    def expand(self) -> pa.RecordBatch:
        """One row per turn of every edge, and one for the empty beginning."""
        keys, parents, numbers = [], [], []
        for node in sorted(self.nodes, key=lambda x: -x.end):
            if node.parent is not None:         # all below it came before
                node.parent.n += node.n
                node.parent.conv = node.conv if node.parent.conv is None else min(node.parent.conv, node.conv)
            elif node.above == 0:
                keys.append(node.keys[0])
                parents.append(None)
                numbers.append((0, 0, node.n, node.conv))
            for d in range(node.start + 1, node.end + 1):
                keys.append(node.keys[d])
                parents.append(node.keys[d - 1])
                numbers.append((node.above + d, node.chars[d - 1], node.n, node.conv))
        own, up = (np.frombuffer(b"".join(k or ROOT for k in x), dtype="<i8").reshape(-1, 2) for x in (keys, parents))
        top = np.array([p is None for p in parents])
        columns = [own[:, 0], own[:, 1], *(pa.array(up[:, i], mask=top) for i in (0, 1)), *np.array(numbers, dtype=np.int64).reshape(-1, 4).T]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in _NODES.split(", ")])


def _paths(turns: DataFrame) -> DataFrame:
    """Each conversation, or piece of one, as its prefix hashes; (k1, k2) is the last one where the conversation ends."""
    def chain(batches):
        conv, above, keys, chars, rows = None, 0, [ROOT], [], []

        def flush(ends: bool):
            nonlocal above, keys, chars
            k1, k2 = np.frombuffer(keys[-1], dtype="<i8").tolist() if ends else (None, None)
            rows.append((conv, above, b"".join(keys), chars, k1, k2))
            above, keys, chars = above + len(chars), keys[-1:], []

        def batch():
            names = [f.split()[0] for f in _PATHS.split(", ")]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64()]
            out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
            rows.clear()
            return out

        for part in batches:
            for name, key, n in zip(*(part.column(c).to_pylist() for c in ("conv_id", "key", "chars"))):
                if name != conv:
                    if conv is not None:
                        flush(True)
                    conv, above, keys, chars = name, 0, [ROOT], []
                elif len(chars) == PIECE:
                    flush(False)
                if key is not None:
                    keys.append(hashlib.blake2b(keys[-1] + key, digest_size=16).digest())
                    chars.append(n)
            if rows:
                yield batch()
        if conv is not None:
            flush(True)
            yield batch()

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "key").mapInArrow(chain, _PATHS)


def _partial_nodes(paths: DataFrame) -> DataFrame:
    def build(batches):
        trie = FatTrie()
        for batch in batches:
            for conv, above, blob, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "above", "keys", "chars"))):
                trie.insert(conv, above, [blob[i:i + 16] for i in range(0, len(blob), 16)], chars)
            if trie.stored >= STORED:
                yield trie.expand()
                trie = FatTrie()
        if trie.nodes:
            yield trie.expand()

    return paths.select("conv_id", "above", "keys", "chars").mapInArrow(build, _NODES)


def _end_digests(paths: DataFrame) -> DataFrame:
    """(k1, k2, ends_sha256) of each prefix at which conversations end.

    Sorted ids are joined into texts by many tasks, as one prefix may end most conversations. A digest needs
    its texts in order, so one task takes those of a prefix, one after another.
    """
    def join(batches):
        key, first, ids = None, None, []
        out = []
        for batch in batches:
            for k1, k2, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if (k1, k2) != key or len(ids) == IDS_TOGETHER:
                    if ids:
                        out.append((*key, first, ",".join(ids)))
                    key, first, ids = (k1, k2), conv, []
                ids.append(str(conv))
            if out:
                yield rows(out)
                out = []
        if ids:
            yield rows([(*key, first, ",".join(ids))])

    def rows(values):
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*values), kinds)], ["k1", "k2", "first", "ids"])

    def digest(batches):
        key, state, done = None, None, []
        for batch in batches:
            for k1, k2, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (k1, k2) == key:
                    state.update(b"," + ids.encode())
                else:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = (k1, k2), hashlib.sha256(ids.encode())
            if done:
                yield digests(done)
                done = []
        if key:
            yield digests([(*key, state.hexdigest())])

    def digests(values):
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*values)], ["k1", "k2", "ends_sha256"])

    place = ["k1", "k2", "conv_id"]
    texts = (paths.filter("k1 is not null").select(*place).repartitionByRange(*place).sortWithinPartitions(*place)
             .mapInArrow(join, "k1 long, k2 long, first long, ids string"))
    return (texts.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "first")
            .mapInArrow(digest, "k1 long, k2 long, ends_sha256 string"))


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Add ``n_leaves`` and ``saved`` of all nodes below to each node (k1, k2) with the parent (p1, p2)."""
    now = materialize(nodes)
    while not now.filter("p1 is not null").isEmpty():
        below = (now.filter("p1 is not null").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2"))
                 .agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
        farther = now.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("p1").alias("next1"), F.col("p2").alias("next2"))
        now = materialize(now.join(below, ["k1", "k2"], "left").join(farther, ["p1", "p2"], "left")
                          .select("k1", "k2", F.col("next1").alias("p1"), F.col("next2").alias("p2"),
                                  (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                                  (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")))
    return now.select("k1", "k2", "n_leaves", F.col("saved").alias("saved_tokens"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of conversations, given as turns (conv_id, turn, role, text); one row per node.

    Gives ``conv_id`` (the smallest one of the node's conversations), ``depth`` in turns, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (code points
    that training on the tree saves in the subtree: those of each node's last turn, once for each conversation but
    the first), and ``ends_sha256``, a digest of the ascending ids of conversations that end there.

    Turns are ordered by ``turn``, null first, and ties by content. Null role or text is empty. Repeated
    rows are turns of their own. ``conversations`` (conv_id) may list more conversations, which have no
    turns and so consist of the root alone. Rows without a conv_id are left out; without any row there is
    no node. Other columns are ignored. One conversation is read by one task, as a stream.
    """
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = (turns.filter("conv_id is not null")
              .select(F.col("conv_id").cast("long"), "turn", F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary"))).alias("key"),
                      F.length(text).cast("long").alias("chars")))
    if conversations is not None:               # a row without a key is no turn
        hashed = hashed.unionByName(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    paths = materialize(_paths(hashed))
    nodes = materialize(_partial_nodes(paths).groupBy("k1", "k2").agg(
        *(F.min(c).alias(c) for c in ("p1", "p2", "depth", "chars", "conv_id")), F.sum("n_convs").alias("n_convs")))
    children = (nodes.filter("p1 is not null").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2"))
                .agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single")))
    with_children = nodes.join(children, ["k1", "k2"], "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "single": F.coalesce("single", F.lit(0))})
    shared = with_children.filter("n_convs > 1")
    # What hangs below a node with one conversation is a single chain of turns.
    sums = _subtree_sums(shared.select("k1", "k2", "p1", "p2", (F.col("single") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
                                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")))
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return (with_children.join(parents, ["p1", "p2"], "left").join(sums, ["k1", "k2"], "left").join(_end_digests(paths), ["k1", "k2"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
                    F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
