"""Token ids of many texts at once, equal to those of the tokenizer itself.

Byte-level BPE cuts a text into short pieces (a word with the space before it, a
number, a run of signs or of white space) and encodes each on its own. Pieces repeat
a lot, so numpy finds the pieces of a whole block, and the tokenizer encodes each
distinct one once.
"""

from __future__ import annotations

import os
import re
import unicodedata
from functools import cached_property, lru_cache

import numpy as np

from furlong.llm.text import BLOCK_BYTES, hash_spans

TOKENIZER = "byte_bpe_50k.json"
# Pieces that a Python process remembers, and the most ids of each.
SLOTS, WIDTH = 1 << 20, 12
_SPACE, _LETTER, _NUMBER, _SIGN, _BREAK = range(5)
_WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_END = 0x110000                                 # stands between two texts


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level BPE: itself if it can be printed, else one from U+0100 on."""
    printed = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in printed]
    return {b: chr(b) for b in printed} | {b: chr(0x100 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], _SIGN) for c in range(_END)] + [_BREAK], dtype=np.uint8)
    table[_WHITE_SPACE] = _SPACE
    return table


def _pieces(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, where each piece starts and ends in them, and each text's first piece."""
    joined = "\n".join(["", *texts, "", ""])
    c = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).copy()
    breaks = np.cumsum([0, *(len(t) + 1 for t in texts), 1])
    c[breaks] = _END
    kind = _classes().take(c)
    start = np.concatenate(([False], kind[1:] != kind[:-1]))
    # The last white space before a word begins a piece, and a plain space joins the word.
    word = np.flatnonzero((kind[1:] != _SPACE) & (kind[1:] != _BREAK) & (kind[:-1] == _SPACE)) + 1
    start[word - 1] = True
    start[word] = c[word - 1] != 0x20
    # Endings such as 's and 'll are pieces of their own.
    quote = np.flatnonzero((c[:-2] == ord("'")) & start[:-2])
    after, second = c[quote + 1], c[quote + 2]
    one = np.logical_or.reduce([after == ord(x) for x in "stmd"])
    two = (((after == ord("r")) | (after == ord("v"))) & (second == ord("e"))) | ((after == ord("l")) & (second == ord("l")))
    start[quote[one | two] + 1] = False
    start[np.concatenate((quote[one] + 2, quote[two] + 3))] = True
    start[breaks] = True
    at = np.flatnonzero(start)
    width = 1 + (c >= 0x80).astype(np.int64) + (c >= 0x800) + (c >= 0x10000)
    width[breaks] = 1
    place = np.concatenate(([0], np.cumsum(width)))[at]
    real = np.flatnonzero(kind[at[:-1]] != _BREAK)
    return (np.frombuffer(joined.encode(), dtype=np.uint8), place[real], place[real + 1],
            np.searchsorted(at[real], breaks[:-2]))


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, without adding special tokens.

    A table of fixed size remembers the ids of pieces. Each piece has two slots; if both
    are taken, it replaces the older one in the second. Pieces of more than ``WIDTH`` ids aren't remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.hashes = np.zeros(SLOTS, dtype=np.uint64)
        self.sizes = np.zeros(SLOTS, dtype=np.int64)
        self.ids = np.zeros((SLOTS, WIDTH), dtype=np.uint32)

    def _new_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces, and how many each has."""
        model = self.tokenizer.model
        ids = [[t.id for t in model.tokenize(p.decode("latin-1").translate(self.letters))] for p in pieces]
        return np.array([i for x in ids for i in x], dtype=np.uint32), np.array([len(x) for x in ids], dtype=np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        data, start, end, first = _pieces(texts)
        hashes = hash_spans(data, start, end)
        slot, second = ((x & np.uint64(SLOTS - 1)).astype(np.int64) for x in (hashes, hashes >> np.uint64(32)))
        slot = np.where(self.hashes[slot] == hashes, slot, second)
        missed = np.flatnonzero(self.hashes[slot] != hashes)
        size = self.sizes[slot]
        distinct, at, entry = np.unique(hashes[missed], return_index=True, return_inverse=True)
        at = missed[at]
        new_ids, new_sizes = self._new_pieces([data[a:b].tobytes() for a, b in zip(start[at], end[at])])
        size[missed] = new_sizes[entry]
        sums = np.concatenate(([0], np.cumsum(size)))
        # Ids of known pieces come from the table, those of new ones from the tokenizer.
        ids = self.ids.take(np.repeat(slot * WIDTH - sums[:-1], size) + np.arange(sums[-1]), mode="clip")
        new_first = np.concatenate(([0], np.cumsum(new_sizes)))
        more = size[missed]
        inside = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
        ids[np.repeat(sums[missed], more) + inside] = new_ids[np.repeat(new_first[entry], more) + inside]

        # Of two new pieces with one slot only one may be written, all of it.
        short = np.flatnonzero(new_sizes <= WIDTH)
        free = (distinct[short] & np.uint64(SLOTS - 1)).astype(np.int64)
        target, once = np.unique(np.where(self.hashes[free] == 0, free, slot[at[short]]), return_index=True)
        short = short[once]
        self.hashes[target], self.sizes[target] = distinct[short], new_sizes[short]
        places = new_first[short][:, None] + np.arange(WIDTH)
        self.ids[target] = new_ids[np.minimum(places, max(len(new_ids) - 1, 0))] if len(short) else 0
        return np.split(ids, sums[first[1:]])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; a long one is encoded part by part, cut where a word ends."""
        whole = [i for i, t in enumerate(texts) if any(s in t for s in self.special)]
        parts, owner = [], []
        for i, text in enumerate(texts):
            at = 0
            while len(text) - at > BLOCK_BYTES and (cut := re.compile(r"(?<=\S)[ \n]").search(text, at + BLOCK_BYTES)):
                parts, owner, at = [*parts, text[at:cut.start()]], [*owner, i], cut.start()
            parts.append(text[at:])
            owner.append(i)
        out: list[list[np.ndarray]] = [[] for _ in texts]
        i = 0
        while i < len(parts):
            j, size = i + 1, len(parts[i])
            while j < len(parts) and size + len(parts[j]) <= BLOCK_BYTES:
                size += len(parts[j])
                j += 1
            for k, ids in zip(owner[i:j], self._encode(parts[i:j])):
                out[k].append(ids)
            i = j
        for i in whole:                         # special tokens that a text spells out
            out[i] = [np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, dtype=np.uint32)]
        return [x[0] if len(x) == 1 else np.concatenate(x) for x in out]

    @cached_property
    def ends_sentence(self) -> np.ndarray:
        """For each token id, whether a sentence or a line ends with it."""
        tokens = [self.tokenizer.decode([i], skip_special_tokens=False) for i in range(self.tokenizer.get_vocab_size())]
        return np.array([bool(re.search(r"[.!?]$|\n", t)) for t in tokens])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once per Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")    # Spark runs a task on each core
    return Encoder(path)
