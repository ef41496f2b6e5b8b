"""Turn raw documents into a deduplicated, mixed and tokenized training set, stage by stage.

Each stage reads what its predecessor stored, so a lost executor or a restart costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm import languages, mixing, pieces, simhash, site_quality
from pitlane.llm.texts import read
from pitlane.runtime import materialize, parallelism


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents without letters, in none of the labelled languages, or where none makes up half of the text."""
    found = languages.with_language(docs, languages.learn_languages(docs), into="_language")
    return found.where("_language.familiar AND _language.score >= 0.5").drop("_language")


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are likelier to be of low quality or toxic than not."""
    site = F.col("source"), F.col("lang")
    model = site_quality.fit_quality(docs, site_quality.fit_labels(read(spark, root, "labels")), *site)
    return site_quality.with_quality(docs, model, *site, into="_quality").where("_quality.keep").drop("_quality")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    first = simhash.near_duplicates(docs, shingle=4, distance=4).where("doc_id = component_id").select("doc_id")
    return docs.join(materialize(first, "first-copies"), "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw sources at their weights; a document that is taken twice is there twice."""
    shards = parallelism(spark)
    return mixing.mixed(docs, mixing.document_plan(docs, shards)[1], shards=shards)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of each text, beside the text that they decode to."""
    encoded = pieces.with_pieces(docs, pieces.load_model(spark, pieces.default_model()))
    return encoded.select("doc_id", "source", "lang", F.col("pieces.ids").alias("ids"), F.col("pieces.decoded").alias("text"))


STAGES = [("language", keep_known_languages), ("quality", keep_good_quality), ("near copies", keep_one_of_near_copies),
          ("mix", mix_sources), ("tokens", tokenize)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``root``."""
    docs = read(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root), "pipeline")
    return docs
