"""Token counts of whole texts, with memory bounded by a window however long a text is.

A long text is encoded in windows that overlap. Where a stretch of text begins (see
:mod:`pitlane.llm.byte_pieces`) in both of two windows, both go on alike from there, so their
counts are spliced at that place. If an overlap holds no such place, it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.byte_pieces import ByteVocabulary
from pitlane.llm.pieces import load_model
from pitlane.llm.texts import read, slices
from pitlane.runtime import ship_library

WINDOW = 1 << 15
OVERLAP = 1 << 8


def _window(vocabulary: ByteVocabulary, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches of a part of ``text`` begin, and the tokens of each."""
    parts = vocabulary.stretch.findall(text, start, end)
    length = np.fromiter(map(len, parts), np.int64, len(parts))
    own = vocabulary.numbers([parts])[0]
    return start + np.cumsum(length) - length, vocabulary.ids.size[own]


def spliced_count(vocabulary: ByteVocabulary, text: str, window: int = WINDOW, overlap: int = OVERLAP) -> int:
    """Tokens of a text of any length, counted window by window.

    A stretch that begins inside a window, and not at the end of what is known, begins there in
    the whole text too. An overlap without a shared beginning doubles on both sides; at the
    latest it reaches back to the last splice, which is one. So a text without any safe place
    costs about three times its own encoding.
    """
    counted, since, end = 0, 0, min(window, len(text))
    at, size = _window(vocabulary, text, 0, end)
    while end < len(text):
        width, shared = overlap, np.empty(0, np.int64)
        while not len(shared):
            start, stop = max(since, end - width), min(len(text), end + max(window, width))
            next_at, next_size = _window(vocabulary, text, start, stop)
            shared = np.intersect1d(at[at >= since], next_at, assume_unique=True)
            width *= 2
        splice = shared[-1]
        counted += int(size[(at >= since) & (at < splice)].sum())
        since, end, at, size = splice, stop, next_at, next_size
    return counted + int(size[at >= since].sum())


def count_tokens(vocabulary: ByteVocabulary, texts: list[str], window: int = WINDOW, overlap: int = OVERLAP) -> list[int]:
    """Tokens of each text; texts within one window are encoded together."""
    short = [t if len(t) <= window else "" for t in texts]
    counts = [int(vocabulary.ids.size[own].sum()) for own in vocabulary.numbers([vocabulary.stretch.findall(t) for t in short])]
    return [spliced_count(vocabulary, t, window, overlap) if len(t) > window else n for t, n in zip(texts, counts, strict=True)]


def with_token_count(docs: DataFrame, model: bytes, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add ``into``: the number of tokens of each whole text, none for a null or empty text.

    ``model`` is the content of a ``tokenizers`` file. Special tokens are not added; their
    strings inside a text count as the library takes them. A column of the same name is
    replaced. Rows stay where they are, and nothing is shuffled.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = ByteVocabulary(shared.value)
        for batch in batches:
            counts = [n for part in slices(batch) for n in count_tokens(vocabulary, part.tolist())]
            yield pd.Series(counts, dtype="int64")

    return docs.withColumn(into, count(F.col(text)))


def default_model() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.abspath(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def counted_documents(spark: SparkSession, root: str, model: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    counted = with_token_count(docs, load_model(spark, model or default_model()))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
