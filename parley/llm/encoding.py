"""A tokenizer with a memory: every distinct piece of text is encoded once per worker.

The two tokenizer families used here first part a text into words and then
encode each word by itself. So texts fall into pieces, at spaces that a rolling
hash picks. NumPy finds the pieces of a block and their
hashes, and puts new pieces together from the words in them. Only words that the
worker has not met reach Python. In those, Latin words are found with the patterns
below and only new ones reach the tokenizer's model. The whole tokenizer encodes words
with other characters.
"""

from __future__ import annotations

import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from parley.llm.blocks import SPACED_WORDS, Block, Hasher, byte_codes

#: Anything beyond plain signs, digits and Latin letters, and what may be a special token.
UNUSUAL = re.compile(r"[^\n\t -~À-ÖØ-öø-ÿ]|<\|")
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: How the byte-level tokenizer parts Latin text.
BYTE_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+")
#: How the tokenizer with word ends parts lower-case Latin text; white space is dropped.
ENDED_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^\s{LETTERS}0-9]+")
#: Words and pieces that a worker remembers; beyond it, the memory starts afresh.
REMEMBERED_WORDS, REMEMBERED_PIECES = 300_000, 1_500_000

#: One in eight spaces after a visible character is a cut.
CHUNK_BITS = 3
#: Bytes before a possible cut that decide about it.
HASHED_BYTES = 8
#: First two bytes of the three-byte characters among which there is white space.
WIDE_SPACES = (0xE19A, 0xE280, 0xE281, 0xE380)


def byte_letters() -> list[str]:
    """The visible character by which byte-level vocabularies write each of the 256 bytes."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


def cut_places(block: Block, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a block's texts may be cut, and where words surely part.

    Both are spaces after a visible character. Texts may be cut where a rolling hash of the
    bytes before ends in ``bits`` zeros. Words surely part unless the character before
    may itself be white space beyond ASCII.
    """
    data = block.data
    places = np.flatnonzero((data[1:] == 32) & SPACED_WORDS[data[:-1]]) + 1
    codes, h = byte_codes(), np.zeros(len(places), np.uint64)
    for back in range(HASHED_BYTES, 0, -1):
        h = h * np.uint64(0x9E3779B97F4A7C15) + codes[data[np.maximum(places - back, 0)]]
    before = data[places - 1].astype(np.int32), data[places - 2].astype(np.int32), data[np.maximum(places - 3, 0)].astype(np.int32)
    doubtful = (before[1] == 0xC2) & np.isin(before[0], (0x85, 0xA0)) | np.isin(before[2] << 8 | before[1], WIDE_SPACES)
    return places[h & np.uint64((1 << bits) - 1) == 0], places[~doubtful]


class _Words(dict):
    """Ids of single words, encoded when first asked for."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> list[int]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self.encode(word)
        if len(word) < 100:
            self[word] = ids
        return ids


class Memory:
    """Ids of the pieces of text that a worker has met.

    ``keys`` are the pieces' hashes, ascending; the ids of each lie in ``pool`` from ``first`` to ``last``.
    """

    def __init__(self, dtype: np.dtype):
        self.dtype = dtype
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.first = self.last = np.empty(0, np.int64)
        self.pool = np.empty(0, self.dtype)

    def learn(self, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Adds new pieces: their ascending hashes, their ids one after another, and how many each has."""
        ends = len(self.pool) + np.cumsum(sizes)
        self.pool = np.append(self.pool, ids)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.first, self.last = np.insert(self.first, at, ends - sizes), np.insert(self.last, at, ends)

    def find(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, encode) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``pool`` the ids of the given pieces begin, and how many they are; valid until the next call.

        ``encode`` gives the ids and their number for the starts and ends of new pieces.
        """
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        new = at == len(self.keys)
        new[~new] = self.keys[at[~new]] != distinct[~new]
        if new.any():
            if len(self.keys) + new.sum() > REMEMBERED_PIECES:
                self.forget()
                new[:] = True
            self.learn(distinct[new], *encode(starts[example[new]], ends[example[new]]))
            at = np.searchsorted(self.keys, distinct)
        return self.first[at][which], (self.last - self.first)[at][which]

    def ids_at(self, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The ids of several pieces, one after another."""
        done = np.cumsum(size)
        return self.pool[np.repeat(first - done + size, size) + np.arange(done[-1] if len(done) else 0)]


def part_at(places: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts each piece at the ascending ``places`` inside it: starts and ends of the parts, and each piece's first part."""
    low, high = np.searchsorted(places, starts, "right"), np.searchsorted(places, ends)
    counts = high - low + 1
    heads = np.cumsum(counts) - counts
    inner = np.repeat(low - heads - 1, counts) + np.arange(counts.sum())
    inner[heads] = 0
    begins = places[inner] if len(places) else np.zeros(len(inner), np.int64)
    begins[heads] = starts
    stops = np.append(begins[1:], 0)
    stops[heads + counts - 1] = ends
    return begins, stops, heads


class Encoder:
    """Encodes texts as the tokenizer does without added tokens."""

    def __init__(self, json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.ended = bool(self.tokenizer.model.end_of_word_suffix)
        letters, model = byte_letters(), self.tokenizer.model
        self.words = _Words(lambda w: [t.id for t in model.tokenize("".join([letters[b] for b in w.encode()]))])
        self.hasher = Hasher()
        #: Single words, and the chunks made of them.
        self.pieces, self.chunks = Memory(self.dtype), Memory(self.dtype)

    def encode_piece(self, piece: bytes) -> list[int]:
        text = piece.decode()
        if UNUSUAL.search(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        words = ENDED_WORDS.findall(text.lower()) if self.ended else BYTE_WORDS.findall(text)
        return self.words[words[0]] if len(words) == 1 else [i for w in words for i in self.words[w]]

    def find(self, block: Block, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray, memory: Memory | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Where in the memory of pieces the ids of the given ones begin, and how many they are. New ones are encoded as a whole."""
        memory = memory or self.pieces

        def encode(starts, ends):
            raw = block.raw
            ids = [self.encode_piece(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            return np.fromiter(chain.from_iterable(ids), self.dtype, sizes.sum()), sizes
        return memory.find(self.hasher.ranges(prefix, starts, ends), starts, ends, encode)

    def encode_spans(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given pieces of a block, one after another, and where the ids of each text end."""
        first, size = self.find(block, self.hasher.prefix(block.data), starts, ends)
        return self.pieces.ids_at(first, size), self.text_ends(block, starts, size)

    def encode_chunks(self, block: Block, bits: int = CHUNK_BITS) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block by way of its chunks, one after another, and where the ids of each text end.

        A chunk that the worker has met gives its ids at once; a new one is put together from its words.
        """
        cuts, sure = cut_places(block, bits)
        prefix = self.hasher.prefix(block.data)
        starts, ends = self.join_chunks(block, prefix, cuts, sure)

        def encode(starts, ends):
            begins, stops, heads = part_at(sure, starts, ends)
            first, size = self.find(block, prefix, begins, stops)
            return self.pieces.ids_at(first, size), np.add.reduceat(size, heads)

        first, size = self.chunks.find(self.hasher.ranges(prefix, starts, ends), starts, ends, encode)
        return self.chunks.ids_at(first, size), self.text_ends(block, starts, size)

    @staticmethod
    def text_ends(block: Block, starts: np.ndarray, size: np.ndarray) -> np.ndarray:
        return np.cumsum(np.bincount(block.owners(starts), weights=size, minlength=block.n).astype(np.int64))

    def exact_joins(self, block: Block, prefix: np.ndarray, cuts: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Which cuts leave the ids as they are: both sides encoded apart give the ids of both encoded as one."""
        # Few surroundings recur, so they are not remembered beyond the block.
        joined = Memory(self.dtype)
        first, size = self.find(block, prefix, lows, highs, joined)
        sides = self.find(block, prefix, np.stack([lows, cuts], axis=1).ravel(), np.stack([cuts, highs], axis=1).ravel())
        same = size == sides[1].reshape(-1, 2).sum(axis=1)
        whole, both = np.flatnonzero(same), np.repeat(same, 2)
        differ = joined.ids_at(first[whole], size[whole]) != self.pieces.ids_at(sides[0][both], sides[1][both])
        same[np.repeat(whole, size[whole])[differ]] = False
        return same

    def cut_chunks(self, block: Block, bits: int = CHUNK_BITS) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the chunks of a block; together they cover every text, and their ids are its ids."""
        return self.join_chunks(block, self.hasher.prefix(block.data), *cut_places(block, bits))

    def join_chunks(self, block: Block, prefix: np.ndarray, cuts: np.ndarray, sure: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chunks between those ``cuts`` that leave the ids as they are.

        Each join is encoded again with its surroundings, up to the nearest places where words surely
        part. If that gives other ids than its two sides, both chunks become one.
        """
        filled = block.ends > block.starts
        begins, stops = block.starts[filled], block.ends[filled]
        cuts = cuts[~np.isin(cuts, begins)]
        edges = np.union1d(sure, np.concatenate([begins, stops]))
        lows, highs = edges[np.searchsorted(edges, cuts) - 1], edges[np.searchsorted(edges, cuts, "right")]
        # Of several cuts between the same two places, which none of them is, only the first is tried.
        single = np.isin(cuts, edges) | np.append(True, lows[1:] != lows[:-1])[: len(cuts)]
        cuts, lows, highs = cuts[single], lows[single], highs[single]
        starts = np.union1d(begins, cuts[self.exact_joins(block, prefix, cuts, lows, highs)])
        return starts, np.minimum(np.append(starts[1:], len(block.data)), block.ends[block.owners(starts)])

    def encode_block(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, one after another, and where the ids of each end."""
        return self.encode_spans(block, *block.spans(SPACED_WORDS)) if self.ended else self.encode_chunks(block)

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id of a byte-level vocabulary stands for."""
        back = {letter: b for b, letter in enumerate(byte_letters())}
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        return [bytes(map(back.__getitem__, t)) for t in tokens]


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Sends a tokenizer file (a few MB at most) to the workers."""
    return spark.sparkContext.broadcast({"json": Path(path).read_text(encoding="utf-8")})


def encoder_of(shared: Broadcast) -> Encoder:
    """The worker's own encoder; it lives in the shared value, and so from task to task."""
    state = shared.value
    if "encoder" not in state:
        state["encoder"] = Encoder(state["json"])
    return state["encoder"]
