"""Document fingerprints from terms of middling frequency (I-Match), over many random lexicons.

Terms that few or that most documents have say little about likeness, so the lexicon keeps a
band of document frequency. Each fingerprint has a part for each of many random subsets of
the lexicon, from one in 16 of its terms to one in 256, so that long and short documents both have
parts with one to three terms. A part hashes the set of a document's terms in its subset: two documents
with equal sets agree in it, and the share of agreeing parts tells how alike they are.

A set's hash is the exclusive-or of its distinct terms' hashes, which does not depend on their
order: it names a set as the hash of the sorted terms would, and tasks can add it up row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 63  # subsets share one long
SCALES = 5


def terms(text: Column) -> Column:
    """Distinct lower-case runs of letters and digits."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))


def lexicon(docs: DataFrame, text: str = "text", least: float = 0.002, most: float = 0.1) -> DataFrame:
    """Terms that more than ``least`` and at most ``most`` of the documents have, with their hash and subsets.

    All documents count. There are at most (distinct terms of an average document) / ``least`` such
    terms, however many documents there are, so the table can be sent to every executor.
    """
    n = docs.count()
    kept = (docs.select(F.explode(terms(F.col(text))).alias("term")).where("term != ''").groupBy("term").count()
            .where((F.col("count") > least * n) & (F.col("count") <= most * n)))
    subsets = F.lit(0).cast("long")
    for part in range(PARTS):
        chosen = F.pmod(F.xxhash64("term", F.lit(part)), F.lit(16 << part % SCALES)) == 0
        subsets = subsets.bitwiseOR(F.when(chosen, F.lit(1 << part)).otherwise(F.lit(0)).cast("long"))
    return kept.select("term", F.xxhash64("term").alias("code"), subsets.alias("subsets"))


def fingerprints(docs: DataFrame, words: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``parts``, an array of ints, of each text; null where a text has no term of a subset.

    A text without a term of any subset (null and empty texts too) gets the hash of the whole text in
    all parts, so that only equal ones agree. ``keys`` must name a row; rows with equal keys and texts
    become one.
    """
    whole = F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("whole")
    rows = docs.select(*keys, whole, F.explode_outer(terms(F.col(text))).alias("term"))
    found = rows.join(F.broadcast(words), "term", "left")  # bounded, see lexicon()
    part = [F.bit_xor(F.when(F.col("subsets").bitwiseAND(F.lit(1 << i)) != 0, F.col("code"))).alias(f"part{i}")
            for i in range(PARTS)]
    sums = found.groupBy(*keys, "whole").agg(F.bit_or("subsets").alias("met"), *part)
    code = [F.shiftright(F.when(F.coalesce("met", F.lit(0)) == 0, F.col("whole")).otherwise(F.col(f"part{i}")), 32).cast("int")
            for i in range(PARTS)]
    return sums.select(*keys, F.array(*code).alias("parts"))


def as_text(parts: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits a part, dashes for an empty one."""
    return F.array_join(F.transform(parts, lambda p: F.coalesce(
        F.lower(F.lpad(F.hex(p.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), F.lit("--------"))), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of agreeing parts among those that either fingerprint fills; 1 if both are empty."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    filled = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.filter(pairs, lambda p: p["a"] == p["b"])) / filled)
