"""Language identification using a linear softmax classifier over averaged embeddings of hashed character n-grams.

The model follows Joulin et al. (2016). Its size is fixed by its settings, so it can be shipped to every executor.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapcast.llm.frames import with_passthrough_columns, restore_passthrough_columns
from lapcast.operators.skew import prepare_join_side
from lapcast.runtime import create_summary_table

UNDETERMINED = "und"

_LONGEST_NGRAM = 4
# Number of characters hashed per chunk.
_CHUNK = 2**18
# Word counts of the snippets sampled from each document, so that training and calibration also cover short texts.
_SNIPPET_WORDS = (1, 2, 5, 16)
# One in every N documents is held out of training for calibration.
_CALIBRATION_FOLDS = 5

_MODEL_SCHEMA = """languages array<string>, dimensions int, embeddings array<float>, weights array<float>,
    sharpness double, doubt double, min_score double"""


@dataclass(frozen=True)
class TrainingSettings:
    # Maximum size of the labelled sample, split equally across languages. Each document is read in full and reaches
    # the trainer as at most 2 ** bucket_bits counts.
    max_documents: int = 3000
    bucket_bits: int = 17
    dimensions: int = 16
    epochs: int = 4
    learning_rate: float = 1.0
    # Target precision. The acceptance threshold is the lowest score that still achieves it on the calibration set.
    precision: float = 0.99
    seed: int = 0


class _NgramBag(NamedTuple):
    """Sparse n-gram counts of a text, by hash bucket."""

    buckets: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    # Calibration: logits are scaled by sharpness * n / (n + doubt) for a text of n n-grams.
    sharpness: float = 1.0
    doubt: float = 0.0
    min_score: float = 0.5

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new Parquet ``folder`` so that later jobs can use it without labelled data."""
        parameters = len(self.weights), self.embeddings.ravel(), self.weights.ravel()
        row = (
            list(self.languages),
            *parameters,
            self.sharpness,
            self.doubt,
            self.min_score,
        )
        create_summary_table(
            spark, [row], StructType.fromDDL(_MODEL_SCHEMA)
        ).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        languages, dimensions, embeddings, weights, *calibration = spark.read.parquet(
            folder
        ).first()
        embeddings = np.array(embeddings, np.float32).reshape(-1, dimensions)
        weights = np.array(weights, np.float32).reshape(dimensions, len(languages))
        return cls(tuple(languages), embeddings, weights, *calibration)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language and its calibrated probability."""
        bag = _bag_of_ngrams(text or "", len(self.embeddings).bit_length() - 1)
        if not (self.languages and len(bag.buckets)):
            return UNDETERMINED, 0.0
        probabilities = self._probabilities(self._logits(bag), bag.counts.sum())
        return self.languages[probabilities.argmax()], float(probabilities.max())

    def _logits(self, bag: _NgramBag) -> np.ndarray:
        return (
            bag.counts
            @ self.embeddings.take(bag.buckets, axis=0)
            / bag.counts.sum()
            @ self.weights
        )

    def _probabilities(
        self, logits: np.ndarray, ngram_counts: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            logits.astype(np.float64)
            * (self.sharpness * ngram_counts / (ngram_counts + self.doubt))
        )


def train_language_model(
    labelled_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a model with stochastic gradient descent on a bounded sample of ``text`` and ``lang``, then calibrate it.

    Rows with a null language or no letters are skipped, and texts are deduplicated. Sampling depends only on the
    texts, not on ids or partitioning. If there are no usable rows, the model has no languages.
    """
    schema = "draw long, part int, lang string, buckets array<int>, counts array<float>"
    features_df = _sample_training_data(labelled_df, settings).mapInArrow(
        lambda batches: _examples(batches, settings.bucket_bits), schema
    )
    examples = features_df.toArrow().sort_by(
        [(name, "ascending") for name in ("draw", "lang", "part")]
    )
    languages, labels = np.unique(
        np.array(examples["lang"].to_pylist(), object), return_inverse=True
    )
    bags = [
        _NgramBag(buckets.values.to_numpy(), counts.values.to_numpy())
        for buckets, counts in zip(examples["buckets"], examples["counts"], strict=True)
    ]

    # Stratify the holdout split by language so that even the rarest language appears in the training set.
    is_holdout = np.zeros(len(bags), bool)
    is_full_doc = examples["part"].to_numpy() == 0
    for label in range(len(languages)):
        is_holdout[labels == label] = (
            np.cumsum(is_full_doc[labels == label]) % _CALIBRATION_FOLDS == 0
        )

    model = _fit_sgd(
        [bags[i] for i in np.flatnonzero(~is_holdout)],
        labels[~is_holdout],
        tuple(languages),
        settings,
    )
    return _calibrate(
        model,
        [bags[i] for i in np.flatnonzero(is_holdout)],
        labels[is_holdout],
        settings.precision,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``accepted``, which is false below the model's threshold.

    Predictions use the full text and nothing else, so duplicate rows and nulls in other columns have no effect. Null
    texts and texts without letters get ``und`` with score 0, as does every text if the model has no languages. Ties
    go to the language that sorts first. Existing columns with the output names are overwritten, and empty input
    produces empty output.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [model.predict(text.as_py()) for text in texts]
        return pa.array(
            predictions,
            pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]),
        )

    predictions_df = with_passthrough_columns(
        docs, predict("text").alias("guess")
    ).select("*", "guess.*")
    return restore_passthrough_columns(
        predictions_df.withColumn("accepted", F.col("score") >= model.min_score),
        "lang_pred",
        "score",
        "accepted",
    )


def _sample_training_data(
    labelled_df: DataFrame, settings: TrainingSettings
) -> DataFrame:
    text_hash = F.shiftrightunsigned(F.xxhash64(F.lit(settings.seed), "text"), 1).alias(
        "draw"
    )
    valid_df = labelled_df.select("lang", "text", text_hash).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts_df = prepare_join_side(
        valid_df.groupBy("lang").agg(F.count_distinct("draw").alias("texts"))
    )
    # Hashes are uniformly distributed, so this estimates each text's rank within its language without a sort.
    ranked_df = valid_df.join(lang_counts_df, "lang").withColumn(
        "rank", F.col("draw") / 2.0**63 * F.col("texts")
    )
    sampled_df = ranked_df.filter(
        F.col("rank") * lang_counts_df.count() <= settings.max_documents
    ).dropDuplicates(["lang", "draw"])
    limited_df = sampled_df.orderBy("rank", "lang").limit(settings.max_documents)
    return limited_df.repartition(
        labelled_df.sparkSession.sparkContext.defaultParallelism, "draw"
    )


def _examples(
    batches: Iterator[pa.RecordBatch], bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield the training examples for each document: the full text as part 0, followed by its snippets."""
    for batch in batches:
        for document in batch.to_pylist():
            words, rng = document["text"].split(), np.random.default_rng(
                document["draw"]
            )
            starts = rng.integers(
                np.maximum(len(words) - np.array(_SNIPPET_WORDS), 0) + 1
            )
            snippets = (
                " ".join(words[i : i + size])
                for i, size in zip(starts, _SNIPPET_WORDS, strict=True)
            )
            bags = [
                _bag_of_ngrams(text, bucket_bits)
                for text in (document["text"], *snippets)
            ]
            bags = [bag for bag in bags if len(bag.buckets)]
            columns = {
                "draw": pa.array([document["draw"]] * len(bags), pa.int64()),
                "part": pa.array(range(len(bags)), pa.int32()),
                "lang": pa.array([document["lang"]] * len(bags), pa.string()),
                "buckets": pa.array(
                    [bag.buckets for bag in bags], pa.list_(pa.int32())
                ),
                "counts": pa.array(
                    [bag.counts for bag in bags], pa.list_(pa.float32())
                ),
            }
            yield pa.record_batch(columns)


def _bag_of_ngrams(text: str, bucket_bits: int) -> _NgramBag:
    """Count the n-grams in lowercased runs of letters, including word boundaries. Empty if there are no letters."""
    padded = f" {text.lower()}" + " " * _LONGEST_NGRAM
    if len(padded) <= _CHUNK:
        buckets, counts = np.unique(
            _hash_ngrams(padded, bucket_bits), return_counts=True
        )
    else:
        starts = range(0, len(padded) - _LONGEST_NGRAM, _CHUNK)
        chunks = (
            padded[start : start + _CHUNK + _LONGEST_NGRAM - 1] for start in starts
        )
        totals = sum(
            np.bincount(_hash_ngrams(chunk, bucket_bits), minlength=2**bucket_bits)
            for chunk in chunks
        )
        buckets = np.flatnonzero(totals)
        counts = totals[totals > 0]
    return _NgramBag(buckets.astype(np.int32), counts.astype(np.float32))


def _hash_ngrams(chunk: str, bucket_bits: int) -> np.ndarray:
    """Return the hash bucket of each n-gram starting in ``chunk``. The last few characters are only lookahead."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    symbols = code_points * is_letter + np.uint32(1)
    num_starts = len(chunk) - _LONGEST_NGRAM + 1
    hashes = np.zeros(num_starts, np.uint32)
    is_valid = is_letter[:num_starts]
    ngram_hashes = []
    for offset in range(_LONGEST_NGRAM):
        hashes = (
            hashes ^ (hashes >> np.uint32(15)) ^ symbols[offset : offset + num_starts]
        ) * np.uint32(0x9E3779B1)
        ngram_hashes.append(hashes[is_valid])
        # A bigram needs at least one letter. In longer n-grams, only the first and last characters may be boundaries.
        is_valid = (
            is_valid & is_letter[offset : offset + num_starts]
            if offset
            else is_valid | is_letter[1 : num_starts + 1]
        )
    return np.concatenate(ngram_hashes) >> np.uint32(32 - bucket_bits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_sgd(
    bags: Sequence[_NgramBag],
    labels: np.ndarray,
    languages: tuple[str, ...],
    settings: TrainingSettings,
) -> LanguageModel:
    """Minimise cross-entropy one example at a time, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    dimensions = settings.dimensions
    # Initialise embeddings to zero so that n-grams unseen in training don't favour any language.
    embeddings = np.zeros((2**settings.bucket_bits, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
        np.float32
    )
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(settings.epochs)])
    for index, learning_rate in zip(
        order,
        np.linspace(settings.learning_rate, 0, len(order), dtype=np.float32),
        strict=True,
    ):
        buckets, counts = bags[index]
        frequencies = counts / counts.sum()
        ngram_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ ngram_embeddings
        error = _softmax(mean_embedding @ weights)
        error[labels[index]] -= 1
        embeddings[buckets] = ngram_embeddings - np.outer(
            frequencies, learning_rate * (weights @ error)
        )
        weights -= np.outer(mean_embedding, learning_rate / dimensions * error)
    return LanguageModel(languages, embeddings, weights)


def _calibrate(
    model: LanguageModel,
    bags: Sequence[_NgramBag],
    labels: np.ndarray,
    precision: float,
) -> LanguageModel:
    """Grid-search the logit scaling that minimises holdout log loss, then choose the acceptance threshold."""
    if not bags:
        return model
    logits = np.array([model._logits(bag) for bag in bags])
    ngram_counts = np.array([[bag.counts.sum()] for bag in bags])

    def log_loss(candidate: LanguageModel) -> float:
        # The epsilon caps the loss per example, so a few mislabelled texts can't flatten every score.
        return -np.log(
            candidate._probabilities(logits, ngram_counts)[np.arange(len(bags)), labels]
            + 1e-3
        ).mean()

    param_grid = [
        (2 ** (step / 2), smoothing)
        for step in range(-4, 9)
        for smoothing in (0.0, 4.0, 16.0, 64.0, 256.0)
    ]
    model = min(
        (
            replace(model, sharpness=scale, doubt=smoothing)
            for scale, smoothing in param_grid
        ),
        key=log_loss,
    )

    probabilities = model._probabilities(logits, ngram_counts)
    descending_order = np.argsort(-probabilities.max(axis=1), kind="stable")
    scores = probabilities.max(axis=1)[descending_order]
    is_correct = (probabilities.argmax(axis=1) == labels)[descending_order]
    meets_precision = np.cumsum(is_correct) >= precision * np.arange(1, len(bags) + 1)
    return replace(
        model,
        min_score=max(float(scores[meets_precision].min(initial=1.0)), model.min_score),
    )
