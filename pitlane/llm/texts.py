"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

BATCH_CHARS = 1_000_000


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the folder ``root``."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def slices(texts: pd.Series, limit: int = BATCH_CHARS) -> Iterator[pd.Series]:
    """Consecutive pieces of ``texts`` (nulls as empty texts) of about ``limit`` characters.

    Flat arrays over one piece stay small however long the texts of a batch are; a text
    longer than the limit stands alone and whole.
    """
    texts = texts.fillna("")
    sizes = texts.str.len().to_numpy(dtype=np.int64)
    piece = (np.cumsum(sizes) - sizes) // limit
    for _, part in texts.groupby(piece, sort=True):
        yield part


class Lists:
    """Many short lists of numbers, end to end in flat arrays that double when they are full."""

    def __init__(self, dtype: type = np.int64):
        self.count = self.held = 0
        self.start, self.size, self.values = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype)

    def add(self, values: np.ndarray, size: np.ndarray) -> None:
        """Add lists of the given sizes, whose values follow each other."""
        self.start = _filled(self.start, self.count, self.held + np.cumsum(size) - size)
        self.size = _filled(self.size, self.count, size)
        self.values = _filled(self.values, self.held, values)
        self.count, self.held = self.count + len(size), self.held + len(values)

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        """The values of the lists with these numbers, one list after the other."""
        size = self.size[numbers]
        ends = np.cumsum(size)
        return self.values[np.repeat(self.start[numbers] - ends + size, size) + np.arange(size.sum())]


def _filled(store: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    if used + len(more) > len(store):
        store = np.r_[store[:used], np.empty(used + len(more), store.dtype)]
    store[used:used + len(more)] = more
    return store
