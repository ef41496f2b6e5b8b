"""Language identification as a mixture: how much of a text each language explains.

Every letter gives one n-gram, with its neighbours in the word. A language's model is the
smoothed log share of each hashed n-gram in its texts; a word's likelihood is the product
over its n-grams. Expectation-maximisation then estimates each text's language proportions
from its words, and a penalised likelihood picks the set of languages that the text needs.

Shares only compare the learnt languages with each other. Whether a text is in any of them shows in
how common its n-grams are there, compared with those of the texts that the language was learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.texts import BATCH_CHARS, read, slices
from pitlane.runtime import ship_library

GRAM_BITS = 15
UNKNOWN = "und"
#: A text is foreign if it is nearer to random n-grams than to learnt texts; chance moves short texts further.
FOREIGN, CHANCE = 0.5, 0.5


class LanguageModel(NamedTuple):
    """``log_share[gram, language]``; its size is bound by the n-gram table and the number of languages.

    ``usual[language]`` is the mean log share of the n-grams in a language's texts, and ``random[language]``
    that of n-grams drawn at random.
    """

    languages: list[str]
    log_share: np.ndarray
    usual: np.ndarray
    random: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per letter of the texts: its text, its word and its hashed n-gram; words count through all texts."""
    lower = [t.lower() for t in texts]
    code = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(lower)), [len(t) for t in lower])
    letter = _letters()[code]
    joined = letter[1:] & letter[:-1] & (text[1:] == text[:-1])
    code = code.astype(np.uint64)
    before = np.where(np.r_[False, joined], np.r_[np.uint64(0), code[:-1]], np.uint64(0))[letter]
    after = np.where(np.r_[joined, False], np.r_[code[1:], np.uint64(0)], np.uint64(0))[letter]
    word = np.cumsum(~np.r_[False, joined][letter]) - 1
    mixed = ((before << np.uint64(42)) ^ (code[letter] << np.uint64(21)) ^ after) * np.uint64(0x9E3779B97F4A7C15)
    return text[letter], word, (mixed >> np.uint64(64 - GRAM_BITS)).astype(np.int64)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the n-grams of all texts with a language; null texts and languages are left out.

    Each task adds up its own texts, so a shuffle and the driver get one row per language and
    n-gram at most, whatever the number of texts.
    """
    ship_library(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch["text"]):
                names, which = np.unique(batch["lang"].loc[part.index].to_numpy(dtype=str), return_inverse=True)
                at, _, gram = grams(part.tolist())
                table = np.bincount(which[at] << GRAM_BITS | gram, minlength=len(names) << GRAM_BITS)
                for name, counts in zip(names.tolist(), table.reshape(len(names), -1), strict=True):
                    totals[name] = totals.get(name, 0) + counts
        for name, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": name, "gram": seen, "n": counts[seen]})

    rows = (docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
            .mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .toPandas())
    names = sorted(rows["lang"].unique())
    counts = np.full((1 << GRAM_BITS, len(names)), 0.05)
    counts[rows["gram"], np.searchsorted(names, rows["lang"])] += rows["n"]
    share = counts / counts.sum(0)
    logs = np.log(share)
    return LanguageModel(names, logs.astype(np.float32), (share * logs).sum(0), logs.mean(0))


def proportions(words: np.ndarray, start: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Expectation-maximisation: language shares per text from its words' likelihoods; texts begin at ``start``."""
    size = np.diff(np.r_[start, len(words)])
    share = np.full((len(start), words.shape[1]), 1 / max(words.shape[1], 1), np.float32)
    for _ in range(rounds):
        blame = words * np.repeat(share, size, axis=0)
        blame /= blame.sum(1, keepdims=True) + np.float32(1e-30)
        share = np.add.reduceat(blame, start) / size[:, None]
    return share


def language_sets(words: np.ndarray, start: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Languages by falling share, and how many of them each text needs.

    One more language must raise the log-likelihood by half the log of the number of words,
    for its share, and as much again for its choice.
    """
    size = np.diff(np.r_[start, len(words)])
    order = np.argsort(-share, axis=1, kind="stable")
    ranked = np.take_along_axis(share, order, 1)
    explained = np.cumsum(np.take_along_axis(words, np.repeat(order, size, axis=0), 1)
                          * np.repeat(ranked, size, axis=0), axis=1)
    fit = np.add.reduceat(np.log(explained + np.float32(1e-30)), start) - size[:, None] * np.log(np.cumsum(ranked, 1))
    return order, np.argmax(fit - np.arange(share.shape[1]) * np.log(size + 1)[:, None], axis=1) + 1


def familiar(logs: np.ndarray, letters: np.ndarray, start: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Whether each text is in learnt languages, by its words' log-likelihoods; texts begin at ``start``.

    Each word counts by its letters and under its best language, from 0 for usual n-grams to 1 for random
    ones and no further, so a text with some foreign words stays familiar.
    """
    best = logs.argmax(1)
    found = np.take_along_axis(logs, best[:, None], 1)[:, 0] / letters
    off = np.minimum((model.usual[best] - found) / (model.usual - model.random)[best], 1)
    size = np.add.reduceat(letters, start)
    return np.add.reduceat(off * letters, start) / size <= FOREIGN + CHANCE / np.sqrt(size)


def _predict(texts: list[str], model: LanguageModel) -> pd.DataFrame:
    out = pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "languages": [[] for _ in texts], "familiar": False})
    at, word, gram = grams(texts)
    if not len(at) or not model.languages:
        return out
    begin = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    logs = np.add.reduceat(model.log_share[gram], begin)
    words = np.exp(logs - logs.max(1, keepdims=True))
    start = np.flatnonzero(np.r_[True, at[begin][1:] != at[begin][:-1]])
    share = proportions(words, start)
    order, needed = language_sets(words, start, share)
    kept = np.arange(share.shape[1]) < needed[:, None]
    ranked = np.take_along_axis(share, order, 1) * kept
    names = np.array(model.languages, dtype=object)
    found = at[begin][start]
    out.loc[found, "lang"] = names[order[:, 0]]
    out.loc[found, "familiar"] = familiar(logs, np.diff(np.r_[begin, len(gram)]), start, model)
    out.loc[found, "score"] = np.minimum(ranked[:, 0] / ranked.sum(1), 1).astype(float)
    for k, row, n in zip(found.tolist(), order, needed, strict=True):
        out.at[k, "languages"] = names[row[:n]].tolist()
    return out


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add ``into``: the main language of each whole text, its share of the text, and all languages it needs.

    ``familiar`` is false if most of the text is in none of the learnt languages; the others then name
    the nearest ones. A null text, one without a letter, or a model without languages gives ``und``,
    share 0, no languages and false. Of equal shares the alphabetically first language wins. Rows stay where they
    are; a column of the same name is replaced.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    limit = BATCH_CHARS * 4 // (4 + len(model.languages))

    @F.pandas_udf("lang string, score double, languages array<string>, familiar boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch, limit):
                yield _predict(part.tolist(), shared.value)

    return docs.withColumn(into, predict(F.col(text)))


def held_out(key: str = "doc_id") -> Column:
    """The quarter of documents that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from the labelled documents outside the held-out quarter."""
    docs = read(spark, root, "documents")
    model = learn_languages(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.languages").alias("languages"))
