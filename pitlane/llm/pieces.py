"""Byte-pair encoding and decoding with a SentencePiece vocabulary, in vectorised merge rounds.

A text becomes words: a run of spaces with the characters up to the next space. No piece of
such a vocabulary has a space after another character, so no merge crosses words. The words
that a batch has not met before lie end to end in one flat array of symbols. Each round finds
every word's best-ranked pair, merges its occurrences from the left at once, and takes words
without a pair out, until none is left. The merges are those of the library, whose queue
takes the best score first and the leftmost pair among equals.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.texts import read, slices
from pitlane.runtime import ship_library

SPACE = "▁"
NO_PAIR = np.iinfo(np.int64).max
CACHED_WORDS = 500_000
SLOTS = 1 << 20

codecs.register_error("piece_bytes", lambda e: ("�", e.start + 1))


class PieceVocabulary:
    """The pieces of a BPE model with byte fallback, as lookup arrays."""

    def __init__(self, model: bytes):
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = lib.get_piece_size()
        names = lib.id_to_piece(list(range(n)))
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) for i in range(n)]
        if lib.normalize("a  ①") != f"{SPACE}a{SPACE}{SPACE}①":
            raise ValueError("only models with the identity normaliser and a leading space are supported")
        self.byte_ids = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.surface = [b"" if lib.is_control(i) else " ⁇ ".encode() if lib.is_unknown(i)
                        else bytes([int(p[3:5], 16)]) if lib.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(names)]
        symbols = {p: i for i, p in enumerate(names) if not special[i]}
        self.pieces = n
        for c in sorted({c for p in symbols for c in p} - set(symbols)):
            symbols[c] = len(symbols) + n
        self.letters = {i: c for c, i in symbols.items() if i >= n}
        self.symbol_of = -1 - np.arange(0x110000)
        for c in (c for c in symbols if len(c) == 1):
            self.symbol_of[ord(c)] = symbols[c]
        self.stride = max(symbols.values()) + 2
        scores = np.array([lib.get_score(i) for i in range(n)])
        rank = np.unique(-scores, return_inverse=True)[1]
        keys, merged = [], []
        for p, i in symbols.items():
            for cut in range(1, len(p)):
                left, right = symbols.get(p[:cut]), symbols.get(p[cut:])
                if left is not None and right is not None:
                    keys.append(left * self.stride + right)
                    merged.append(i)
        self._index(np.array(keys, np.int64), np.array(merged, np.int64), rank)
        inner = any(SPACE in p.lstrip(SPACE) for p in symbols)
        # among spaces alone the leftmost pair grows to the longest piece before the next pair starts
        longest = max(len(p) for p in symbols if not p.strip(SPACE)) if SPACE in symbols else 1
        spaces = f"{SPACE}{{{longest}}}(?={SPACE}{{{longest + 1}}})|"
        self.words = re.compile("(?s).+" if inner else f"{spaces}{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._forget()

    def _forget(self) -> None:
        """Start anew the words met so far: each word's number, and its ids in one flat array."""
        self.met: dict[str, int] = {}
        self.start, self.size, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

    def _index(self, keys: np.ndarray, merged: np.ndarray, rank: np.ndarray) -> None:
        """Put each pair into the first free slot at or after its hash, and note how far any had to go."""
        self.keys, self.merged, self.ranks = np.full(SLOTS, -2), np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
        self.steps, left, home = 0, np.arange(len(keys)), self._slot(keys)
        while len(left):
            slot, first = np.unique((home[left] + self.steps) % SLOTS, return_index=True)
            free = self.keys[slot] == -2
            slot, own = slot[free], left[first[free]]
            self.keys[slot], self.merged[slot], self.ranks[slot] = keys[own], merged[own], rank[merged[own]]
            left = np.setdiff1d(left, own)
            self.steps += 1

    @staticmethod
    def _slot(key: np.ndarray) -> np.ndarray:
        return (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of symbol pairs; a negative symbol has no pair."""
        key = np.where((left < 0) | (right < 0), -1, left * self.stride + right)
        at = self._slot(key)
        for _ in range(self.steps - 1):
            other = np.flatnonzero((self.keys[at] != key) & (self.keys[at] != -2))
            if not len(other):
                break
            at[other] = (at[other] + 1) % SLOTS
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR), self.merged[at]

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the words, end to end, and how many each word has."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        symbol = self.symbol_of[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        word = np.repeat(np.arange(len(words)), size)
        after = self._next(word, symbol)
        rank, merged = self._pairs(symbol, after)
        done: list[tuple[np.ndarray, np.ndarray]] = [(word[:0], symbol[:0])]
        while len(word):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            length = np.diff(np.r_[first, len(word)])
            best = np.repeat(np.minimum.reduceat(rank, first), length)
            over = best == NO_PAIR
            done.append((word[over], symbol[over]))
            hit = (rank == best) & ~over
            # of overlapping pairs in a row, every second one merges
            index = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], index, 0))
            hit &= (index - run) % 2 == 0
            at = np.flatnonzero(hit)
            stay, new = ~over, np.zeros(len(word), bool)
            if len(at):
                at = at[self._undisturbed(at, hit, symbol, after, rank, merged, word, first, length)]
                symbol[at] = merged[at]
                stay[at + 1] = False
                new[at] = new[np.maximum(at - 1, 0)] = True
            symbol, word, rank, merged, new = (x[stay] for x in (symbol, word, rank, merged, new))
            after = self._next(word, symbol)
            rank[new], merged[new] = self._pairs(symbol[new], after[new])
        return self._ids(np.concatenate([w for w, _ in done]), np.concatenate([s for _, s in done]), len(words))

    @staticmethod
    def _next(word: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Each symbol's right neighbour in its word, or -1."""
        return np.r_[np.where(word[1:] == word[:-1], symbol[1:], -1), np.full(min(len(word), 1), -1)]

    def _undisturbed(self, at, hit, symbol, after, rank, merged, word, first, length) -> np.ndarray:
        """Which merges come before any that makes a pair of equal or better rank in its word.

        The merge that makes such a pair still happens; the word's later ones wait for the next round.
        """
        inside = at - np.repeat(first, length)[at]
        before = np.where(inside > 0, symbol[at - 1], -1)
        before = np.where((inside > 1) & hit[at - 2], merged[at - 2], before)
        new = np.minimum(self._pairs(before, merged[at])[0], self._pairs(merged[at], after[at + 1])[0])
        disturbs = new <= rank[at]
        seen = np.cumsum(disturbs) - disturbs
        own = word[at]
        start = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        return seen == np.repeat(seen[start], np.diff(np.r_[start, len(own)]))

    def _ids(self, word: np.ndarray, symbol: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols as ids by word, with bytes in place of characters that are no piece."""
        order = np.argsort(word, kind="stable")
        word, symbol = word[order], symbol[order]
        letter = (symbol < 0) | (symbol >= self.pieces)
        size = np.ones(len(symbol), np.int64)
        codes = [self.byte_ids[list((chr(-1 - s) if s < 0 else self.letters[s]).encode())]
                 for s in symbol[letter].tolist()]
        size[letter] = [len(c) for c in codes]
        ids = np.repeat(symbol, size)
        if codes:
            ids[np.repeat(letter, size)] = np.concatenate(codes)
        return ids.astype(np.int32), np.bincount(word, weights=size, minlength=words).astype(np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.met) > CACHED_WORDS:
            self._forget()
        new = list({w for words in split for w in words} - self.met.keys())
        if new:
            ids, size = self._merge(new)
            self.met.update(zip(new, range(len(self.met), len(self.met) + len(new)), strict=True))
            self.start = np.r_[self.start, len(self.ids) + np.cumsum(size) - size]
            self.size, self.ids = np.r_[self.size, size], np.r_[self.ids, ids]
        return [self._gather(np.fromiter(map(self.met.__getitem__, words), np.int64, len(words))) for words in split]

    def _gather(self, words: np.ndarray) -> np.ndarray:
        """The ids of words by their numbers, end to end."""
        size = self.size[words]
        ends = np.cumsum(size)
        return self.ids[np.repeat(self.start[words] - ends + size, size) + np.arange(size.sum())]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; a byte that is part of no character becomes U+FFFD."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "piece_bytes")
        return text.removeprefix(" ")


def load_model(spark: SparkSession, path: str) -> bytes:
    """A model file from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def with_pieces(docs: DataFrame, model: bytes, text: str = "text", into: str = "pieces") -> DataFrame:
    """Add ``into``: the ids of each whole text, and the text that they decode to.

    A null text counts as empty; an empty text has no ids and decodes to an empty text. A
    column of the same name is replaced. Rows stay where they are: nothing is shuffled, and
    the model (half a megabyte) travels with the function.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = PieceVocabulary(shared.value)
        for batch in batches:
            for part in slices(batch):
                ids = vocabulary.encode(part.tolist())
                yield pd.DataFrame({"ids": ids, "decoded": list(map(vocabulary.decode, ids))})

    return docs.withColumn(into, encode(F.col(text)))


def ids_digest(ids: Column) -> Column:
    """SHA-256 of decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)


def encoded_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Per document: number of piece ids, digest of the ids, and digest of the text decoded from them."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return (with_pieces(docs, load_model(spark, model or default_model()))
            .select("doc_id", F.size("pieces.ids").cast("long").alias("n_tokens"),
                    ids_digest(F.col("pieces.ids")).alias("ids_sha256"),
                    F.sha2(F.col("pieces.decoded"), 256).alias("decoded_sha256")))


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.abspath(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
