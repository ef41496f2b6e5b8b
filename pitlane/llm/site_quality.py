"""Quality scores that weigh a document's own text with the record of its host and section.

Labels name one or more tests that a document fit for training passes, such as good writing
and no abuse. A logistic model for each test judges the text, and their product is its
probability of being fit. The labelled documents of its host and path then shift it, as far as
their number allows: hosts shrink toward the rate of all documents, paths toward their host,
each with a strength that the data give (empirical Bayes, method of moments). A site with few
labels changes little; one without labels changes nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import mul
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.texts import read
from pitlane.runtime import materialize

LABELLED_AT_MOST = 50_000
TELLING_WORDS = 1_500
WORDS = r"split(lower(text), '[^\\p{L}]+')"
#: words and how they begin, as rare words often share a stem
WITH_STEMS = "concat({0}, transform({0}, w -> left(w, 4)), transform({0}, w -> left(w, 6)))"


class QualityModel(NamedTuple):
    """The text model with the names of its tests, the posterior rate of each site, and that of all labelled documents."""

    text_model: PipelineModel | None
    tests: list[str]
    sites: DataFrame
    rate: float


def _telling_words(rows: DataFrame, tests: list[str]) -> list[str]:
    """For each test, the words and stems whose documents differ most from the others in how many pass, by z-score."""
    n, *rates = rows.agg(F.count("*"), *[F.avg(test) for test in tests]).first()
    words = rows.select(*tests, F.array_distinct(F.expr(WORDS)).alias("words"))
    words = words.select(*tests, F.explode(F.array_distinct(F.expr(WITH_STEMS.format("words")))).alias("word"))
    weight = F.sqrt(F.count("*") * n / (n - F.count("*") + 1))
    scores = materialize(words.groupBy("word").agg(*[(F.abs(F.avg(test) - rate) * weight).alias(test)
                                                     for test, rate in zip(tests, rates)]), "telling-words")
    return sorted({w for test in tests
                   for w, in scores.orderBy(F.desc(test), "word").limit(TELLING_WORDS).select("word").collect()})


def _fit_text_model(rows: DataFrame, tests: list[str]) -> PipelineModel:
    """Learn each test from the telling words and stems in a text and its shares of capitals, unusual signs and repeated words.

    Where few documents fail (or pass) a test, each of them counts more: by the root of how much rarer they are.
    """
    signs = r"[\\p{L}\\p{N}\\s.,]"
    shares = SQLTransformer(statement=f"""
        SELECT *, 4D * length(regexp_replace(text, '[^\\\\p{{Lu}}]', '')) / greatest(length(text), 1) AS capitals,
               10D * length(regexp_replace(text, '{signs}', '')) / greatest(length(text), 1) AS signs,
               4D - 4D * size(words) / n_words AS repeats, {WITH_STEMS.format("words")} AS stems
        FROM (SELECT * EXCEPT (all_words), size(all_words) AS n_words, array_distinct(all_words) AS words
              FROM (SELECT *, {WORDS} AS all_words FROM __THIS__))""")
    rates = rows.agg(*[F.avg(test) for test in tests]).first()
    for test, rate in zip(tests, rates):
        rarer = F.when(F.col(test) == 1, 1 - rate).otherwise(rate)
        rows = rows.withColumn(f"weight_{test}", F.sqrt(F.greatest(rarer, F.lit(1e-6))))
    features = PipelineModel([
        shares,
        CountVectorizerModel.from_vocabulary(_telling_words(rows, tests), inputCol="stems", outputCol="telling", binary=True),
        VectorAssembler(inputCols=["telling", "capitals", "signs", "repeats"], outputCol="features")])
    weights = [f"weight_{test}" for test in tests]
    rows = materialize(features.transform(rows).select("features", *tests, *weights), "labelled-features")
    return PipelineModel([features, *[
        LogisticRegression(featuresCol="features", labelCol=test, weightCol=weight, regParam=1e-4, standardization=False,
                           maxIter=60, probabilityCol=f"passes_{test}", rawPredictionCol=f"raw_{test}",
                           predictionCol=f"likelier_{test}").fit(rows) for test, weight in zip(tests, weights)]])


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _strength(groups: DataFrame, parent: Column) -> float:
    """Prior size, in documents, of groups with ``good`` of ``labelled``: large when their rates differ by chance alone."""
    spread = F.col("labelled") * F.pow(F.col("good") / F.col("labelled") - parent, 2) / (parent * (1 - parent))
    k, n, squares, s = groups.where("labelled > 0").agg(
        F.count("*"), F.sum("labelled"), F.sum(F.pow("labelled", F.lit(2))), F.sum(spread)).first()
    if k < 2 or n - squares / n <= k - 1:
        return 1e4
    within_site = (s - (k - 1)) / (n - squares / n - (k - 1))
    return 1 / min(max(within_site, 1e-4), 0.99) - 1


def fit_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column,
                labelled_at_most: int = LABELLED_AT_MOST) -> QualityModel:
    """Learn from ``labels``: a ``doc_id`` and one column for each test, 1 if passed, else 0; rows with a null are left out.

    The text model sees at most about ``labelled_at_most`` labelled documents, picked by a hash
    of their id; the site records count all of them. Without documents of both kinds nothing
    can be learnt: every text and site then gets 0.5, and every document is kept.
    """
    tests = [c for c in labels.columns if c != "doc_id"]
    labels = labels.dropna().groupBy("doc_id").agg(*[F.max(test).cast("double").alias(test) for test in tests])
    fit = labels.select("doc_id", F.least(*tests, F.lit(1.0)).alias("good"))
    sites = docs.select("doc_id", host.alias("host"), path.alias("path")).join(fit, "doc_id", "left")
    paths = materialize(sites.groupBy("host", "path").agg(F.count("good").alias("labelled"),
                                                          F.coalesce(F.sum("good"), F.lit(0.0)).alias("good")), "sites")
    n, good = paths.agg(F.sum("labelled"), F.sum("good")).first()
    if not n or good in (0, n):
        return QualityModel(None, tests, paths.select("host", "path", F.lit(0.5).alias("site_rate")), 0.5)
    rate = good / n
    hosts = paths.groupBy("host").agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    prior = _strength(hosts, F.lit(rate))
    hosts = hosts.select(F.col("host").alias("site"),
                         ((F.col("good") + prior * rate) / (F.col("labelled") + prior)).alias("host_rate"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("site"))).drop("site")
    prior = _strength(paths, F.col("host_rate"))
    posterior = (F.col("good") + prior * F.col("host_rate")) / (F.col("labelled") + prior)
    known = materialize(paths.select("host", "path", posterior.alias("site_rate")), "site-rates")
    # bounded by labelled_at_most rows of a few numbers
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, labelled_at_most / n)))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
    rows = materialize(rows.select("text", *tests), "labelled-texts")
    return QualityModel(_fit_text_model(rows, tests), tests, known, rate)


def with_quality(docs: DataFrame, model: QualityModel, host: Column, path: Column, into: str = "quality") -> DataFrame:
    """Add ``into``: text, site and joint probability that a document is fit, and ``keep`` when it is likelier than not.

    Null and empty texts are judged as texts without words. A site that the model has not met
    counts as average. A column of the same name is replaced; rows and other columns stay.
    """
    whole = docs.drop(into).select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"),
                                   host.alias("of_host"), path.alias("of_path"))
    if model.text_model is None:
        scored = whole.withColumn("odds", F.lit(0.0))
    else:
        passes = reduce(mul, [vector_to_array(f"passes_{test}")[1] for test in model.tests])
        likely = F.least(F.greatest(passes, F.lit(1e-12)), F.lit(1 - 1e-12))
        scored = model.text_model.transform(whole).withColumn("odds", _logit(likely))
    near = F.col("of_host").eqNullSafe(F.col("host")) & F.col("of_path").eqNullSafe(F.col("path"))
    site = F.coalesce("site_rate", F.lit(model.rate))
    joint = 1 / (1 + F.exp(-(F.col("odds") + _logit(site) - _logit(F.lit(model.rate)))))
    return (scored.select("row", "of_host", "of_path", "odds").join(model.sites, near, "left")
            .select("row.*", F.struct((1 / (1 + F.exp(-F.col("odds")))).alias("text_score"), site.alias("site_score"),
                                      joint.alias("score"), (joint >= 0.5).alias("keep")).alias(into)))


def fit_labels(labels: DataFrame) -> DataFrame:
    """Two tests: good quality, and no toxic content (a null counts as none)."""
    return labels.select("doc_id", (F.col("quality") == 1).cast("int").alias("good"),
                         (F.coalesce("toxic", F.lit(0)) == 0).cast("int").alias("civil"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; its source is its host, the language section of the source its path."""
    docs, site = read(spark, root, "documents"), (F.col("source"), F.col("lang"))
    model = fit_quality(docs, fit_labels(read(spark, root, "labels")), *site)
    return with_quality(docs.select("doc_id", "text", "source", "lang"), model, *site).select(
        "doc_id", "source", "lang", "quality.*")
