"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently. The document's origin then sets the prior: the fraction
of good documents under its path, shrunk towards the host rate, which is in turn shrunk towards the
corpus rate. The shrinkage strength at each level is estimated from the variance between its sites.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from wirewatch.llm.arrays import EncodedWords, byte_counts
from wirewatch.llm.frames import Columns, map_slices, settle, select_texts
from wirewatch.llm.salting import join_salted
from wirewatch.operators.frames import broadcast_if_small

# Byte classes whose relative frequencies in a text are used as classifier features.
_BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*@^~",
    b"|<>{}[]\\",
    b"\n",
    bytes(range(128, 256)),
)
_NEWTON_STEPS = 50
_MIN_RATE = 1e-6


class Classifier(NamedTuple):
    """A logistic model whose ``bias`` excludes the prior, so it yields a log-likelihood ratio."""

    weights: list[float]
    bias: float
    prior: float

    def evidence(self, features: Column) -> Column:
        """Return the log-likelihood ratio of the features for good versus bad text."""
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, lit(self.bias))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    host: Column,
    path: Column,
    max_examples: int = 200_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each row of ``docs``, training on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Returns ``doc_id``, ``text_score`` (classifier only), ``host_prior``, ``path_prior``, ``score``
    (classifier and prior combined) and ``kept``. The classifier is fitted on at most
    ``max_examples`` labelled rows, sampled by hash; site statistics use all rows. Each row
    contributes its label, or its ``text_score`` if unlabelled, but is excluded from its own prior.

    A null or blank text scores 0 and does not affect site statistics. Null hosts are treated as one
    site, as are a host's null paths. Labels other than 0 and 1 are ignored, and labels are averaged
    per id. Without labels all texts score 0.5, and a score equal to the threshold is kept. Rows
    with null or duplicate ids are scored like any other. Other columns are ignored.
    """
    doc_labels = labels.where(col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(avg("quality").alias("label"))
    featurized = settle(
        _extract_features(docs, host, path).join(doc_labels, "doc_id", "left")
    )
    classifier = _fit(featurized.where("has_words AND label IS NOT NULL"), max_examples)

    evidence = classifier.evidence(col("features"))
    text_score = _posterior(lit(classifier.prior))
    scored = (
        featurized.withColumn("evidence", evidence)
        .withColumn("weight", col("has_words").cast("int"))
        .withColumn("goodness", coalesce("label", text_score) * col("weight"))
    )
    score = _posterior(col("path_prior"))
    return with_site_priors(scored).select(
        "doc_id",
        text_score.alias("text_score"),
        "host_prior",
        "path_prior",
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )


def with_site_priors(df: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` to a DataFrame with ``weight`` and ``goodness``.

    Priors are leave-one-out to avoid double counting: the host prior uses the host's other paths,
    and the path prior uses the path's other rows. ``host`` and ``path`` must be non-null,
    fixed-width keys.
    """
    totals = (F.sum("n").alias("n"), F.sum("good").alias("good"))
    counts = df.selectExpr("host", "path", "weight AS n", "goodness AS good")
    path_stats = settle(counts.groupBy("host", "path").agg(*totals))
    host_stats = path_stats.groupBy("host").agg(*totals)
    n, n_good = path_stats.agg(*totals).first()
    corpus_rate = ((n_good or 0) + 1) / ((n or 0) + 2)
    host_strength = _estimate_prior_strength(host_stats, [], corpus_rate)
    path_strength = _estimate_prior_strength(path_stats, ["host"], corpus_rate)

    host_prior = _beta_posterior_mean(
        col("host_good") - col("good"),
        col("host_n") - col("n"),
        corpus_rate,
        host_strength,
    )
    site_stats = join_salted(
        path_stats, host_stats.toDF("host", "host_n", "host_good"), "host"
    )
    site_stats = site_stats.select(*path_stats.columns, host_prior.alias("host_prior"))
    path_prior = _beta_posterior_mean(
        col("good") - col("goodness"),
        col("n") - col("weight"),
        col("host_prior"),
        path_strength,
    )
    joined = df.join(broadcast_if_small(site_stats), ["host", "path"])
    return joined.select(*df.columns, "host_prior", path_prior.alias("path_prior"))


def _beta_posterior_mean(
    n_good: Column, n: Column, prior_mean: Column | float, strength: float
) -> Column:
    """Return the beta posterior mean for a prior with a pseudo-count of ``strength`` documents."""
    return (n_good + prior_mean * strength) / (n + strength)


def _estimate_prior_strength(
    site_stats: DataFrame, parent_cols: list[str], rate: float
) -> float:
    """Estimate the pseudo-count of a parent's rate for its sites, by the method of moments.

    The less the site rates vary beyond sampling noise, the stronger the prior.
    """
    n = col("n").cast("double")
    n_good = col("good")
    parent_stats = site_stats.where(n > 0).groupBy(*parent_cols)
    parent_stats = parent_stats.agg(
        (F.sum(n_good * n_good / n) - F.sum(n_good) ** 2 / F.sum(n)).alias("scatter"),
        (count("*") - 1).alias("freedom"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("mass"),
    )
    sum_squares, dof, adjusted_n = parent_stats.agg(
        *map(F.sum, ("scatter", "freedom", "mass"))
    ).first()
    correlation = 0.0
    if adjusted_n and adjusted_n > dof:
        correlation = (sum_squares / (rate * (1 - rate)) - dof) / (adjusted_n - dof)
    return 1 / min(max(correlation, _MIN_RATE), 0.5) - 1


def _posterior(prior: Column) -> Column:
    prior = least(greatest(prior, lit(_MIN_RATE)), lit(1 - _MIN_RATE))
    odds_against = exp(-col("evidence")) * (1 - prior) / prior
    return when(col("has_words"), F.round(1 / (1 + odds_against), 9)).otherwise(0.0)


def _extract_features(docs: DataFrame, host: Column, path: Column) -> DataFrame:
    """Replace each text with a vector of language-independent features."""

    def compute_features(batch: pa.RecordBatch) -> Columns:
        words = EncodedWords.split(batch["text"])
        lines = EncodedWords.lines(batch["text"])
        codes, lengths = words.codes, words.lengths()
        bigrams, five_grams = (words.hashes().shingles(width) for width in (2, 5))
        byte_histogram = byte_counts(batch["text"])
        n_words = np.maximum(codes.sizes, 1)
        n_bytes = np.maximum(byte_histogram.sum(axis=1), 1)
        features = [
            np.log(n_words),
            n_words**-0.5,
            np.log1p(codes.sums(lengths) / n_words),
            codes.sums(lengths <= 3) / n_words,
            words.distinct_counts() / n_words,
            bigrams.sums(bigrams.repeats()) / n_words,
            five_grams.sums(five_grams.repeats()) / n_words,
            lines.distinct_counts() / np.maximum(lines.codes.sizes, 1),
            *(
                byte_histogram[:, list(byte_class)].sum(axis=1) / n_bytes
                for byte_class in _BYTE_CLASSES
            ),
        ]
        return {
            "has_words": codes.sizes > 0,
            "features": list(np.column_stack(features)),
        }

    texts = select_texts(
        docs, xxhash64(host).alias("host"), xxhash64(path).alias("path")
    )
    schema = (
        "doc_id long, host long, path long, has_words boolean, features array<double>"
    )
    return map_slices(texts, compute_features, schema)


def _fit(examples: DataFrame, max_examples: int) -> Classifier:
    """Fit a ridge logistic regression to a bounded sample using Newton's method."""
    fraction = max_examples / max(examples.count(), 1)
    sample_key = shiftrightunsigned(xxhash64("doc_id", "features"), 11) / 2.0**53
    sample = (
        examples.where(sample_key < fraction).orderBy(sample_key).limit(max_examples)
    )
    sample = sample.select("features", "label").toArrow()
    if not sample.num_rows:
        return Classifier([], 0.0, 0.5)

    labels = sample["label"].to_numpy()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), -1)
    )
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
    prior = (labels.sum() + 1) / (len(labels) + 2)
    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh((design @ coefs + np.log(prior / (1 - prior))) / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + np.eye(len(coefs))
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - coefs)
        coefs += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    weights = coefs[1:] / scale
    return Classifier(weights.tolist(), float(coefs[0] - mean @ weights), float(prior))
