"""Which tokens of two vocabularies cover the same bytes of a text.

Each token is a row over the bytes it covers, in compressed sparse rows. Row products of one
vocabulary's matrix with the other's transpose link tokens that overlap; products of the groups'
matrix with both link tokens that share a group, which is the shortest run of bytes that begins
and ends with a token of either vocabulary. A group is given by its two lists of tokens, never by
all their pairs, whose number would grow with the square of a long run of one letter.

A text falls into stretches at places where tokens of both vocabularies end whatever surrounds
them, so each stretch is encoded and aligned once and then looked up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm import pieces, token_counts
from pitlane.llm.byte_pieces import ByteVocabulary
from pitlane.llm.texts import Lists, read, slices
from pitlane.runtime import materialize, ship_library

STRETCH = re.compile(r"(?s) [^ ]++(?<=[\w!-~])(?= [^ ])|.*?[\w!-~](?= +[^ ])|.+")
CACHED_STRETCHES = 500_000
BROADCAST_PAIRS = 2_000_000  # at some 24 bytes each

ALIGNMENT = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
NONE = (0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int32))


class Rows(NamedTuple):
    """A sparse matrix of counts: row ``i`` holds ``column`` and ``value`` from ``start[i]`` to ``start[i + 1]``."""

    start: np.ndarray
    column: np.ndarray
    value: np.ndarray
    width: int


def spans(ends: np.ndarray) -> Rows:
    """Consecutive runs of bytes, given by their ends, as rows over the bytes."""
    total = int(ends[-1]) if len(ends) else 0
    return Rows(np.r_[0, ends], np.arange(total), np.ones(total, np.int64), total)


def transposed_spans(ends: np.ndarray) -> Rows:
    """The same runs as columns: each byte's row holds the run that covers it."""
    total = int(ends[-1]) if len(ends) else 0
    return Rows(np.arange(total + 1), np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends])), np.ones(total, np.int64), len(ends))


def product(a: Rows, b: Rows) -> Rows:
    """``a @ b``, row by row: each entry of a row of ``a`` adds its multiple of a row of ``b``."""
    size = np.diff(b.start)[a.column]
    before = np.cumsum(size) - size
    entry = np.repeat(b.start[a.column] - before, size) + np.arange(size.sum())
    rows = len(a.start) - 1
    key = np.repeat(np.repeat(np.arange(rows), np.diff(a.start)), size) * max(b.width, 1) + b.column[entry]
    value = np.repeat(a.value, size) * b.value[entry]
    order = np.argsort(key, kind="stable")
    key, value = key[order], value[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
    row, column = np.divmod(key[first], max(b.width, 1))
    return Rows(np.r_[0, np.cumsum(np.bincount(row, minlength=rows))], column,
                np.add.reduceat(value, first) if len(first) else value, b.width)


def byte_signs() -> dict[str, int]:
    """The byte behind each sign of a byte-level vocabulary: printable ones stand for themselves, others count from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


class Aligner:
    """Alignments of texts between a byte-level vocabulary (A) and a SentencePiece one (B)."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        self.a, self.b = ByteVocabulary(byte_model, plain=True), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        signs = byte_signs()
        self.spelled_a = {i: bytes(map(signs.__getitem__, name)) for name, i in self.a.library.get_vocab(with_added_tokens=False).items()}
        names = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        if self.b.normalize("a  ①") != "▁a▁▁①" or any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("only models with a leading space, without a normaliser and without spaces inside pieces are supported")
        self.spelled_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                          for i, name in enumerate(names)]
        self.length_a, self.length_b = self.a.length, np.array(list(map(len, self.spelled_b)))
        self.names = list(map(str, range(max(len(self.length_a), len(names)))))
        self.signed = [name + sign for sign in ",|;" for name in self.names]
        self._forget()

    def _forget(self) -> None:
        """Start anew the stretches met so far: each one's number, its sizes, groups and linked pairs."""
        self.met: dict[str, int] = {}
        self.sizes, self.pairs, self.groups = Lists(), Lists(), []

    def _meet(self, new: list[str]) -> None:
        """Align stretches that begin with a space and have not been met before."""
        ids_a, size_a = self.a.encode_stretches(new)
        b = self.b.encode([s[1:] for s in new], num_threads=1)
        ids_b, size_b = np.fromiter(chain.from_iterable(b), np.int64), np.fromiter(map(len, b), np.int64, len(b))
        spell_a, spell_b = self.spelled_a.__getitem__, self.spelled_b.__getitem__
        if not b"".join(map(spell_a, ids_a.tolist())) == b"".join(map(spell_b, ids_b.tolist())) == "".join(new).encode():
            # leave out those that either vocabulary spells otherwise
            a, b = np.split(ids_a, np.cumsum(size_a)[:-1]), np.split(ids_b, np.cumsum(size_b)[:-1])
            same = np.array([b"".join(map(spell_a, i.tolist())) == b"".join(map(spell_b, j.tolist())) == s.encode()
                             for i, j, s in zip(a, b, new, strict=True)])
            ids_a, ids_b = ids_a[np.repeat(same, size_a)], ids_b[np.repeat(same, size_b)]
            size_a, size_b = size_a * same, size_b * same
        ends_a, ends_b = np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b])
        links = product(spans(ends_a), transposed_spans(ends_b))
        groups = spans(np.intersect1d(ends_a, ends_b, assume_unique=True))
        in_a, in_b = (product(groups, transposed_spans(ends)) for ends in (ends_a, ends_b))
        # tokens, groups and links that end with each stretch
        last_a, last_b = np.cumsum(size_a), np.cumsum(size_b)
        last = np.stack([last_a, last_b, np.searchsorted(in_a.start, last_a), links.start[last_a]], 1)
        size = np.diff(last, axis=0, prepend=0)
        self.sizes.add(size.ravel(), np.full(len(new), 4))
        self.pairs.add(np.repeat(ids_a, np.diff(links.start)) << 32 | ids_b[links.column], size[:, 3])
        self.groups += self._written(ids_a, ids_b, in_a.start, in_b.start, last_a + last_b)
        self.met.update(zip(new, range(len(self.met), len(self.met) + len(new)), strict=True))

    def _written(self, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, last: np.ndarray) -> list[str]:
        """The groups of each stretch as text: each group's tokens of A, then its tokens of B."""
        group_a, group_b = (np.repeat(np.arange(len(start) - 1), np.diff(start)) for start in (in_a, in_b))
        sign = np.empty(len(a) + len(b), np.int64)
        comma, bar, semicolon = 0, len(self.names), 2 * len(self.names)
        sign[np.arange(len(a)) + in_b[group_a]] = a + np.where(np.arange(1, len(a) + 1) == in_a[group_a + 1], bar, comma)
        sign[np.arange(len(b)) + in_a[group_b + 1]] = b + np.where(np.arange(1, len(b) + 1) == in_b[group_b + 1], semicolon, comma)
        words, last = list(map(self.signed.__getitem__, sign.tolist())), last.tolist()
        return ["".join(words[i:j]) for i, j in zip([0, *last], last, strict=False)]

    def align(self, texts: list[str]) -> list[tuple]:
        """A row of :data:`ALIGNMENT` for each text."""
        split = [STRETCH.findall(f" {t}") if t else [] for t in texts]
        if len(self.met) > CACHED_STRETCHES:
            self._forget()
        new = list({s for stretches in split for s in stretches if s not in self.met})
        if new:
            self._meet(new)
        return [self._joined(list(map(self.met.__getitem__, stretches))) for stretches in split]

    def _joined(self, stretches: list[int]) -> tuple:
        """The alignment of stretches that follow each other; none if any can't be aligned."""
        own = np.array(stretches, np.int64)
        sizes = self.sizes.joined(own).reshape(-1, 4)
        if not len(own) or not sizes[:, 0].all():
            return NONE
        linked, times = np.unique(self.pairs.joined(own), return_counts=True)
        return *sizes.sum(0).tolist(), "".join(map(self.groups.__getitem__, stretches))[:-1], linked, times.astype(np.int32)


def with_alignment(docs: DataFrame, byte_model: bytes, piece_model: bytes, text: str = "text", into: str = "alignment") -> DataFrame:
    """Add ``into``: how the tokens of two vocabularies cover each whole text with a space before it.

    It has the number of tokens of both, of groups and of links (a token of each that overlap);
    ``groups``, such as ``12,7|3;9|4,5``, the ids of each group; and ``pairs``, the linked ids
    (the first in the upper 32 bits) with how many ``times`` each pair is linked. A null or empty
    text, and one that a vocabulary can't spell byte for byte, has zeros, no groups and no pairs.
    A column of the same name is replaced, and nothing is shuffled.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((byte_model, piece_model))
    names = [part.split()[0] for part in ALIGNMENT.split(", ")]

    @F.pandas_udf(ALIGNMENT)
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            for part in slices(batch):
                yield pd.DataFrame(aligner.align(part.tolist()), columns=names)

    return docs.withColumn(into, align(F.col(text)))


def pair_counts(links: DataFrame) -> DataFrame:
    """Per ``pair``: its ``count`` over all rows, and whether no other pair of its second id has more.

    At most one row for each first id shares a second id, so a window never holds more rows than a vocabulary.
    """
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(second)))


def with_link_counts(rows: DataFrame, key: str) -> DataFrame:
    """Add ``n_best``, links whose pair is the commonest of its second id, and ``count_sum``, the links' counts together.

    ``rows`` is a stored table with ``pairs`` and ``times``, and ``key`` tells its rows apart.
    Counts are sent to all executors if they are few, and are joined by a shuffle otherwise.
    """
    links = rows.select(key, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(key, "link.pairs", "link.times")
    links = links.withColumnRenamed("pairs", "pair")
    counts = materialize(pair_counts(links), "pair-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = links.join(counts, "pair").groupBy(key).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return rows.join(sums, key, "left").fillna(0, ["n_best", "count_sum"])


def aligned_documents(spark: SparkSession, root: str, byte_model: str | None = None, piece_model: str | None = None) -> DataFrame:
    """Per document: tokens, groups and links between two vocabularies, and how common its links are in all documents."""
    models = [pieces.load_model(spark, path) for path in (byte_model or token_counts.default_model(), piece_model or pieces.default_model())]
    rows = with_alignment(read(spark, root, "documents").select("doc_id", "text"), *models)
    digest = F.when(F.col("alignment.groups") == "", "").otherwise(F.sha2("alignment.groups", 256))
    rows = materialize(rows.select("doc_id", F.monotonically_increasing_id().alias("row"), "alignment.*", digest.alias("groups_sha256"))
                       .drop("groups"), "alignments")
    return with_link_counts(rows, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
