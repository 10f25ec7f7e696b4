"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from wirewatch.llm.arrays import RaggedArray, unique_counts
from wirewatch.llm.frames import iter_slices, use_small_batches, sanitize_text

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# ASCII digits and punctuation carry little language signal, so map them to spaces.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


class LanguageModel(NamedTuple):
    """Naive Bayes model with a log prior and a row of n-gram log probabilities per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Classify texts by multiplying their sparse n-gram count matrix by the model weights.

        Returns each text's most likely language, its posterior, and the text's *familiarity*: the
        fraction of its n-grams that are more probable in that language than under a uniform
        distribution over the hashed features.
        """
        ngrams = _hash_char_ngrams(texts)
        keys, counts = unique_counts(
            ngrams.owners.astype(np.uint32) << _FEATURE_BITS | ngrams.values
        )
        features = (keys & (_NUM_FEATURES - 1)).astype(np.intp)
        starts = np.searchsorted(
            keys >> _FEATURE_BITS, np.arange(len(texts), dtype=np.uint32)
        )
        terms = (row[features] * counts for row in self.log_probabilities)
        log_likelihoods = [np.add.reduceat(lang_terms, starts) for lang_terms in terms]
        # Rescale because every character is counted once per n-gram length.
        scores = (
            np.array(log_likelihoods) / _MAX_NGRAM_LENGTH + self.log_priors[:, None]
        )
        labels = scores.argmax(axis=0)
        posteriors = 1 / np.exp(scores - scores.max(axis=0)).sum(0)

        # N-grams never seen in training are stored in the model as 0.
        log_probs = self.log_probabilities[labels[keys >> _FEATURE_BITS], features]
        familiar_counts = counts * (
            (-np.log(_NUM_FEATURES) < log_probs) & (log_probs < 0)
        )
        return (
            labels,
            posteriors,
            np.add.reduceat(familiar_counts, starts) / np.add.reduceat(counts, starts),
        )


def train_language_model(
    docs: DataFrame, *, smoothing: float = 0.1, max_languages: int = 500
) -> LanguageModel:
    """Train on the full ``text`` of every row that has a ``lang`` and at least one letter.

    Counts are pre-aggregated per task before the shuffle, so a dominant language causes no skew.
    The model takes half a megabyte per language and is broadcast, so more than ``max_languages``
    labels raises ``ValueError``. Rows are not deduplicated. No examples yields an empty model.
    """
    examples = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    if examples.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"there are over {max_languages} languages; raise max_languages"
        )
    use_small_batches(docs.sparkSession)
    totals = (
        examples.mapInArrow(_count_ngrams, "lang string, feature long, count long")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), _NUM_FEATURES + 1))
    rows = pc.index_in(totals["lang"], languages).to_numpy()
    counts[rows, totals["feature"].to_numpy()] = totals["count"].to_numpy()

    ngram_counts = counts[:, :-1]
    doc_counts = counts[:, -1]
    seen = ngram_counts.any(axis=0)
    smoothed_totals = ngram_counts.sum(axis=1, keepdims=True) + smoothing * seen.sum()
    # Zero out unseen n-grams so they do not favour the language with the fewest examples.
    log_probabilities = np.log((ngram_counts + smoothing) / smoothed_totals) * seen
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(
        languages.to_pylist(), log_priors, log_probabilities.astype(np.float32)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row's text and return ``doc_id``, ``lang_pred`` and the posterior ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Ties go to the language that sorts first. Rows with null or duplicate ids are classified
    normally, and other columns are ignored.
    """
    prediction = _prediction(docs.sparkSession, model).alias("prediction")
    return (
        docs.select("doc_id", prediction)
        .select("doc_id", "prediction.*")
        .drop("familiarity")
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    min_familiarity: float = 0.25,
) -> DataFrame:
    """Return the rows that meet the language score and familiarity thresholds, unchanged.

    The score only compares the trained languages, so a text in an unseen script can still score
    high. The familiarity threshold drops it, as too few of its n-grams are common in the predicted
    language. With an empty model, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(sanitize_text().rlike(r"\p{L}"))
    prediction = _prediction(docs.sparkSession, model)
    score = prediction["score"]
    familiarity = prediction["familiarity"]
    return docs.where(
        (score > 0) & (score >= min_score) & (familiarity >= min_familiarity)
    )


def _prediction(spark: SparkSession, model: LanguageModel) -> Column:
    use_small_batches(spark)
    model_bc = spark.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double, familiarity double")
    def predict(texts: pa.Array) -> pa.Array:
        languages = pa.array([*model_bc.value.languages, UNDETERMINED])
        labels = np.full(len(texts), len(languages) - 1)
        metrics = np.zeros((2, len(texts)))
        for row_slice in iter_slices(texts) if model_bc.value.languages else ():
            valid_rows = np.flatnonzero(
                _has_letter(texts[row_slice]).to_numpy(zero_copy_only=False)
            )
            for column, values in zip(
                [labels, *metrics], model_bc.value.classify(texts[row_slice])
            ):
                column[row_slice][valid_rows] = values[valid_rows]
        fields = ["lang_pred", "score", "familiarity"]
        return pa.StructArray.from_arrays([languages.take(labels), *metrics], fields)

    return predict(sanitize_text())


def _has_letter(texts: pa.Array) -> pa.BooleanArray:
    return pc.match_substring_regex(texts, r"\pL")


def _hash_char_ngrams(texts: pa.Array) -> RaggedArray:
    """Hash the n-grams that start at each character; ``values`` has one row per n-gram length.

    Texts are padded, so an n-gram that crosses into the next text contains only spaces.
    """
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    normalized = (
        b" ".join(text.translate(_LETTERS_ONLY).split()).decode() for text in lowercased
    )
    padded = [f"{padding}{text}{padding}" for text in normalized]
    code_points = np.frombuffer("".join([*padded, padding]).encode("utf-32-le"), "<u4")

    num_positions = len(code_points) - len(padding)
    hashes = np.ones(num_positions, np.uint32)
    features = np.empty((_MAX_NGRAM_LENGTH, num_positions), np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes += code_points[offset : offset + num_positions]
        hashes *= _HASH_MULTIPLIER
        np.right_shift(hashes, 32 - _FEATURE_BITS, out=features[offset])
    return RaggedArray.of_sizes(features, [len(text) for text in padded])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language; an extra final feature holds the document count."""
    totals: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_NUM_FEATURES + 1, np.int64)
    )
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            examples = batch[row_slice].filter(_has_letter(batch["text"][row_slice]))
            for language in examples["lang"].unique().to_pylist():
                texts = examples["text"].filter(pc.equal(examples["lang"], language))
                features = _hash_char_ngrams(texts).values.ravel()
                totals[language][:-1] += np.bincount(features, minlength=_NUM_FEATURES)
                totals[language][-1] += len(texts)
    for language, counts in totals.items():
        seen = np.flatnonzero(counts)
        columns = [pa.repeat(language, len(seen)), seen, counts[seen]]
        yield pa.record_batch(columns, names=["lang", "feature", "count"])
