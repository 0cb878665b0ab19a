"""Document quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. The model encodes every passage, weights the
passages with a gated attention layer, and scores their weighted mean. A few informative passages can therefore
determine the score of a long document, and the attention weights identify them.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from duecast.llm import arrays
from duecast.llm.text import Texts, apply_text_udf
from duecast.llm.training import (
    SampleLimits,
    Weights,
    minimize_with_adam,
    sample_labelled_documents,
    sigmoid,
)
from duecast.sources.storage import scratch_folder

PASSAGE_WORDS = 48
QUALITY_THRESHOLD = 0.3
TRAINING_SAMPLE = SampleLimits(max_documents=5_000, max_bytes=2**24)

# Each byte maps to one of these character classes, or to one of two fallback classes: other ASCII and non-ASCII.
_CHARACTER_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\n\r",
    ".,;:",
    "!?",
)
_N_CLASSES = len(_CHARACTER_CLASSES) + 2
_N_WORD_BINS = 32
_N_FEATURES = _N_CLASSES**2 + _N_WORD_BINS + 4
_N_HIDDEN, _N_ATTENTION = 24, 12
_N_STEPS = 600
_BAGS_PER_STEP = 64
_RATE = 0.01
_DECAY = 1e-4
_MIN_FEATURE_SCALE = 0.1


class PassageBags(NamedTuple):
    """A feature matrix with one row per passage, and the offsets that delimit each document's passages."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, doc_indices: np.ndarray) -> PassageBags:
        sizes = np.diff(self.bounds)[doc_indices]
        return PassageBags(
            self.features[arrays.concat_ranges(self.bounds[doc_indices], sizes)],
            arrays.lengths_to_offsets(sizes),
        )


class Activations(NamedTuple):
    """Layer outputs from one forward pass."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Fitted network weights, with the mean (``centre``) and scale (``spread``) used to standardize the features."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability of label 1. A text that is null or has no words is scored as one zero-word passage."""
        return apply_text_udf(
            lambda texts: pa.array(self._run(texts)[0].scores.round(9)),
            "double",
            text.cast("binary"),
        )

    def attention(self, text: Column) -> Column:
        """Return the attention weight of each passage in the text, in order. The weights sum to 1."""

        def compute_attention(texts: Texts) -> pa.Array:
            activations, offsets = self._run(texts)
            return arrays.to_list_array(activations.attention, offsets)

        return apply_text_udf(compute_attention, "array<double>", text.cast("binary"))

    def _run(self, texts: Texts) -> tuple[Activations, np.ndarray]:
        features, offsets = extract_passage_features(texts)
        return (
            forward(
                self.weights,
                PassageBags((features - self.centre) / self.spread, offsets),
            ),
            offsets,
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits = TRAINING_SAMPLE
) -> QualityModel:
    """Fit the model on a sample from ``sample_labelled_documents``.

    Features are extracted on the executors. If there are no labels, the model scores every document 0.5.
    """

    def extract_flat_features(texts: Texts) -> pa.Array:
        features, offsets = extract_passage_features(texts)
        return arrays.to_list_array(features.ravel(), offsets * _N_FEATURES)

    with scratch_folder(docs.sparkSession, "quality") as scratch_dir:
        features_col = apply_text_udf(
            extract_flat_features, "array<float>", col("text")
        ).alias("features")
        sample = (
            sample_labelled_documents(docs, labels, bound, scratch_dir)
            .select("doc_id", "label", features_col)
            .toArrow()
        )
    rng = np.random.default_rng(bound.seed)
    if not len(sample):
        return QualityModel(
            init_weights(rng), np.zeros(_N_FEATURES), np.ones(_N_FEATURES)
        )

    sample = sample.sort_by("doc_id")
    values, offsets = arrays.from_list_array(sample["features"])
    bags = PassageBags(values.reshape(-1, _N_FEATURES), offsets // _N_FEATURES)
    targets = sample["label"].to_numpy()
    mean = bags.features.mean(axis=0, dtype=float)
    scale = np.maximum(bags.features.std(axis=0), _MIN_FEATURE_SCALE)

    def compute_minibatch_gradients(weights: Weights) -> Weights:
        batch_indices = rng.integers(len(targets), size=_BAGS_PER_STEP)
        features, offsets = bags.take(batch_indices)
        grads = compute_gradients(
            weights,
            PassageBags((features - mean) / scale, offsets),
            targets[batch_indices],
        )
        return {name: grad + _DECAY * weights[name] for name, grad in grads.items()}

    return QualityModel(
        minimize_with_adam(
            init_weights(rng), compute_minibatch_gradients, _N_STEPS, _RATE
        ),
        mean,
        scale,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` columns, where ``predicted`` is 1 if the score is at least ``threshold``.

    The score depends only on the row's text, so duplicate rows get the same result. A null or empty text is treated
    as one zero-word passage. Texts are never truncated, empty input produces empty output, and other columns are
    preserved unless an output column has the same name.
    """
    scored_df = docs.withColumn("score", model.score(col("text")))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return docs.where(model.score(col("text")) >= threshold)


def extract_passage_features(texts: Texts) -> PassageBags:
    """Split each text into evenly sized passages of at most ``PASSAGE_WORDS`` words and compute their features.

    The features are the relative frequencies of character-class bigrams and of hashed words, the fractions of
    consecutively repeated words and of distinct words, the word count, and the mean bytes per word.
    """
    words = texts.words()
    word_offsets = words.bounds
    n_passages = np.maximum(-(-np.diff(word_offsets) // PASSAGE_WORDS), 1)
    offsets = arrays.lengths_to_offsets(n_passages)
    text_idx = arrays.offsets_to_segment_ids(offsets)
    position = arrays.concat_ranges(np.zeros_like(n_passages), n_passages)
    first_words = (
        word_offsets[text_idx]
        + np.diff(word_offsets)[text_idx] * position // n_passages[text_idx]
    )
    first_bytes = np.where(
        position > 0, np.append(words.starts, 0)[first_words], texts.bounds[text_idx]
    )
    n_words = np.diff(first_words, append=len(words))
    n_bytes = np.diff(first_bytes, append=len(texts.data))

    def sqrt_frequencies(
        categories: np.ndarray, n_categories: int, sizes: np.ndarray
    ) -> np.ndarray:
        flat_indices = (
            np.repeat(np.arange(len(sizes)) * n_categories, sizes) + categories
        )
        counts = np.bincount(flat_indices, minlength=len(sizes) * n_categories).reshape(
            -1, n_categories
        )
        return np.sqrt(counts / np.maximum(sizes, 1)[:, None], dtype=np.float32)

    classes = np.frombuffer(
        texts.data.tobytes().translate(_build_byte_class_table()), np.uint8
    )
    prev_classes = np.roll(classes, 1)
    prev_classes[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = (
        _build_byte_class_table()[ord("\n")]
    )
    hashes = words.hashes() >> np.uint64(32)
    passage_idx = np.repeat(np.arange(len(text_idx), dtype=np.uint64), n_words)
    passage_word_keys = passage_idx << np.uint64(32) | hashes
    columns = (
        sqrt_frequencies(
            prev_classes * np.uint8(_N_CLASSES) + classes, _N_CLASSES**2, n_bytes
        ),
        sqrt_frequencies(hashes.view(np.int64) % _N_WORD_BINS, _N_WORD_BINS, n_words),
        sqrt_frequencies(arrays.changes(passage_word_keys), 2, n_words)[:, 0],
        sqrt_frequencies(arrays.changes(np.sort(passage_word_keys)), 2, n_words)[:, 1],
        np.log1p(n_words) / np.log1p(PASSAGE_WORDS),
        np.log1p(n_bytes / np.maximum(n_words, 1)),
    )
    return PassageBags(
        np.column_stack([column.astype(np.float32, copy=False) for column in columns]),
        offsets,
    )


def _build_byte_class_table() -> bytes:
    table = np.where(np.arange(256) < 0x80, _N_CLASSES - 2, _N_CLASSES - 1).astype(
        np.uint8
    )
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        table[list(characters.encode())] = class_id
    return table.tobytes()


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize the hidden layers with small random weights, and the biases and output layer with zeros."""
    shapes = {"encoder": (_N_FEATURES, _N_HIDDEN), "content": (_N_HIDDEN, _N_ATTENTION)}
    shapes |= {"gate": (_N_HIDDEN, _N_ATTENTION), "attention": (_N_ATTENTION,)}
    layers = {
        name: rng.normal(0, 0.5 * shape[0] ** -0.5, shape)
        for name, shape in shapes.items()
    }
    return layers | {
        "encoder_bias": np.zeros(_N_HIDDEN),
        "output": np.zeros(_N_HIDDEN),
        "output_bias": np.zeros(1),
    }


def forward(weights: Weights, bags: PassageBags) -> Activations:
    """Encode the passages, apply a per-bag softmax to the gated attention logits, and score the weighted mean."""
    bag_starts = bags.bounds[:-1]
    bag_idx = arrays.offsets_to_segment_ids(bags.bounds)
    encoded = np.tanh(bags.features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    attention = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_idx])
    attention /= np.add.reduceat(attention, bag_starts)[bag_idx]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(encoded, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights, bags: PassageBags, targets: np.ndarray
) -> Weights:
    """Compute the gradient of the mean log loss with respect to the weights."""
    encoded, content, gate, attention, pooled, scores = forward(weights, bags)
    bag_idx = arrays.offsets_to_segment_ids(bags.bounds)
    errors = (scores - targets) / len(targets)
    grad_logits = (
        errors[bag_idx] * attention * ((encoded - pooled[bag_idx]) @ weights["output"])
    )
    grad_gated = np.outer(grad_logits, weights["attention"])
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encoded = np.outer(errors[bag_idx] * attention, weights["output"])
    grad_encoded += grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
    grad_preactivation = grad_encoded * (1 - encoded**2)
    return {
        "encoder": bags.features.T @ grad_preactivation,
        "encoder_bias": grad_preactivation.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": (content * gate).T @ grad_logits,
        "output": pooled.T @ errors,
        "output_bias": errors.sum(keepdims=True),
    }
