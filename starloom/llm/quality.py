"""Score document quality with a two-layer network over pooled word vectors.

Some labelled rows are held out from training to calibrate the scores by temperature scaling (Guo et
al., 2017), so that about 90% of the documents scoring 0.9 are high quality.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.adam import minimize
from starloom.llm.arrays import make_text_udf, unpack_column
from starloom.llm.corpus import bounded_sample, document_id, text_of
from starloom.llm.word_vectors import NUM_FEATURES, WordVectors, learn_word_vectors
from starloom.scratch import Scratch

_HIDDEN_UNITS = 32
_TRAIN_STEPS = 1500
_TRAIN_BATCH_SIZE = 128
_WEIGHT_DECAY = 1e-3
_CALIBRATION_FRACTION = 0.15
# With fewer held-out rows than this, the fitted temperature would be mostly noise.
_MIN_CALIBRATION_ROWS = 20
_TEMPERATURES = np.geomspace(0.5, 8, 161)


class Network(NamedTuple):
    """A binary classifier with one ReLU hidden layer and a single output logit."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int) -> Self:
        """Train by minimising cross-entropy. With no training data, every logit is 0."""
        rng = np.random.default_rng(seed)
        hidden = rng.normal(0, 0.2, (features.shape[1], _HIDDEN_UNITS))
        network = cls(
            hidden, np.zeros(_HIDDEN_UNITS), np.zeros(_HIDDEN_UNITS), np.zeros(1)
        )

        def compute_batch_gradients() -> list[np.ndarray]:
            batch_idx = rng.integers(len(labels), size=_TRAIN_BATCH_SIZE)
            return network.gradients(features[batch_idx], labels[batch_idx])

        if len(labels):
            minimize(network, compute_batch_gradients, _TRAIN_STEPS, rate=0.02)
        return network

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (
            np.einsum("ij,j->i", self._units(features), self.output) + self.output_bias
        )

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        activations = self._units(features)
        logit_grads = (
            _logistic(activations @ self.output + self.output_bias) - labels
        ) / len(labels)
        hidden_grads = np.outer(logit_grads, self.output) * (activations > 0)
        return [
            features.T @ hidden_grads + _WEIGHT_DECAY * self.hidden,
            hidden_grads.sum(0),
            logit_grads @ activations + _WEIGHT_DECAY * self.output,
            logit_grads.sum(keepdims=True),
        ]

    def _units(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum rounds a row the same way regardless of its position in the batch.
        return np.maximum(
            np.einsum("ij,jk->ik", features, self.hidden) + self.hidden_bias, 0
        )


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, a classifier over the pooled vectors, and its calibration temperature."""

    vectors: WordVectors
    network: Network
    temperature: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        logits = self.network.logits(self.vectors.pooled(texts).astype(np.float64))
        return pa.array(_logistic(logits / self.temperature))


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000, seed: int = 0
) -> QualityModel:
    """Train word vectors on all ``documents`` and the network on up to ``max_labelled`` examples.

    ``labels`` has ``doc_id`` and ``quality`` columns. Labels other than 0 and 1 are ignored, as are
    labels for unknown documents. Examples are deduplicated, and a document with both labels counts
    towards both classes. With no labels, every score is 0.5.
    """
    vectors = learn_word_vectors(documents)

    def encode_features(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in vectors.pooled(texts)])

    texts = documents.select(document_id(), text_of().alias("text"))
    valid_labels = labels.select(document_id(), F.col("quality").cast("int")).filter(
        "quality in (0, 1)"
    )
    valid_labels = valid_labels.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    with Scratch(documents.sparkSession) as scratch:
        sampled_labels = scratch.keep(bounded_sample(valid_labels, max_labelled))
        examples = texts.join(F.broadcast(sampled_labels), "doc_id").select(
            make_text_udf(encode_features, "binary")("text").alias("features"),
            "quality",
        )
        sample = bounded_sample(scratch.keep(examples), max_labelled).toArrow()
    features = (
        unpack_column(sample["features"], np.float32)
        .reshape(-1, NUM_FEATURES)
        .astype(np.float64)
    )
    targets = sample["quality"].to_numpy()

    holdout_size = int(len(targets) * _CALIBRATION_FRACTION)
    if holdout_size < _MIN_CALIBRATION_ROWS:
        return QualityModel(
            vectors, Network.fit(features, targets, seed), temperature=1.0
        )
    network = Network.fit(features[holdout_size:], targets[holdout_size:], seed)
    temperature = fit_temperature(
        network.logits(features[:holdout_size]), targets[:holdout_size]
    )
    return QualityModel(vectors, network, temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises the cross-entropy of the scaled logits.

    Label smoothing prevents overconfidence on a small sample with no misclassified rows.
    """
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled = logits / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled) - targets * scaled).sum(1)
    return float(_TEMPERATURES[losses.argmin()])


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    Both depend only on the document's full text. All texts without words, including nulls, get the
    same score.
    """
    score = make_text_udf(model.scores, "double")(text_of())
    return documents.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, without adding columns."""
    return documents.filter(
        make_text_udf(model.scores, "double")(text_of()) >= min_score
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
