"""A bag-of-subwords toxicity classifier, based on Joulin et al., "Bag of Tricks" (2017).

A text is represented by the mean embedding of its words and their character n-grams, which a linear
softmax layer maps to two class probabilities. The embeddings and the softmax are trained jointly. An
unseen misspelling still shares most n-grams, and therefore most embeddings, with the intended word.

Training uses a bounded sample. Scoring ships the fixed-size model to the executors and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    hash_spans,
    run_start_mask,
    span_indexes,
    find_true_runs,
)
from starmart.llm.corpus import (
    MEGABYTE,
    Columns,
    sample_labelled_documents,
    restore_columns,
    stash_columns,
    valid_utf8_text,
    with_computed_columns,
)
from starmart.llm.words import between, lower_case
from starmart.sources import scratch

_NGRAM_SIZES = range(3, 7)
_BUCKET_BITS = 20
_DIMENSIONS = 4

# Adam learning rates (embeddings, softmax weights, biases) and decay rates (first and second moments).
_VECTOR_RATE = 16.0
_WEIGHT_RATE = 0.2
_BIAS_RATE = 0.1
_MOMENTUM, _SPREAD_MEMORY = 0.8, 0.95

# The G statistic at which a subword's association with toxicity gets full confidence.
_SATURATION_THRESHOLD = 25.0

# Embeddings with a lower learning rate scale would stay near zero, so they are left at zero.
_MIN_LEARNING_RATE_SCALE = 1e-3

_CHUNK_BYTES = 2 * MEGABYTE
_WORD_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class ToxicityModel:
    """Embedding ``vectors`` for the trained hash ``buckets``, plus softmax parameters. Other buckets embed to zero."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 3000,
    bytes_per_class: int = 10 * MEGABYTE,
    steps: int = 60,
) -> ToxicityModel:
    """Train on full texts to predict ``labels.toxic``, capped at ``rows_per_class`` and ``bytes_per_class``.

    See `sample_labelled_documents`. Texts are deduplicated, and both classes are weighted equally. If
    either class has no examples, or no subword is associated with toxicity, every text gets the same
    score: the smoothed fraction of toxic examples, or one third for an empty sample.
    """
    sample = _select_training_texts(
        sample_labelled_documents(docs, labels, "toxic", rows_per_class),
        bytes_per_class,
    )
    targets = sample["label"].to_numpy()
    class_sizes = np.bincount(targets, minlength=2)
    weights = np.random.default_rng(0).normal(size=(_DIMENSIONS, 2))
    prior_model = ToxicityModel(
        np.zeros(0, np.int64),
        np.zeros((0, _DIMENSIONS)),
        weights,
        np.log(class_sizes + [2, 1]),
    )
    if not class_sizes.all():
        return prior_model

    chunks = [
        (texts, targets[rows])
        for rows, texts in RaggedArray.from_arrow(sample["text"]).chunks(_CHUNK_BYTES)
    ]
    lr_scales = _compute_learning_rate_scales(
        sum(_BagOfWordsBatch.of(texts).holders(classes) for texts, classes in chunks),
        class_sizes,
    )
    buckets = np.flatnonzero(lr_scales >= _MIN_LEARNING_RATE_SCALE)
    if not len(buckets):
        return prior_model

    batches = [
        (_BagOfWordsBatch.of(texts).within(buckets), classes)
        for texts, classes in chunks
    ]
    model = ToxicityModel(
        buckets, np.zeros((len(buckets), _DIMENSIONS), np.float32), weights, np.zeros(2)
    )
    optimizers = (
        _Adam(model.vectors, _VECTOR_RATE * lr_scales[buckets, None]),
        _Adam(model.weights, _WEIGHT_RATE),
        _Adam(model.biases, _BIAS_RATE),
    )
    for _ in range(steps):
        for optimizer, gradient in zip(
            optimizers, _compute_gradients(model, batches, class_sizes), strict=True
        ):
            optimizer.step(gradient)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability from 0 to 1 that the full text is toxic.

    Words are lowercased runs of letters and digits. Text that is null or has no words is scored using
    only the biases. The text is the only input, and an existing ``toxicity`` column is replaced.
    """
    # With two classes, only the difference between the logits matters, and it is linear in the embeddings.
    buckets = model.buckets
    trained_margins = model.vectors @ np.diff(model.weights).ravel()
    bias = np.diff(model.biases)

    def score_batch(texts: RaggedArray) -> Columns:
        margins = np.bincount(buckets, trained_margins, 1 << _BUCKET_BITS)
        return {"toxicity": _sigmoid(_BagOfWordsBatch.of(texts).means(margins) + bias)}

    return with_computed_columns(
        docs, valid_utf8_text(), score_batch, "toxicity double", _CHUNK_BYTES
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored = score_toxicity(stash_columns(docs, text=F.col("text")), model)
    return restore_columns(docs, scored.where(F.col("toxicity") < threshold))


def _select_training_texts(sample: DataFrame, bytes_per_class: int) -> pa.Table:
    """Deduplicate the texts and select, in hash order, those that fit each class's byte budget."""
    deduplicated = sample.groupBy(valid_utf8_text().alias("text")).agg(
        F.max("label").alias("label")
    )
    saved = scratch.save(
        deduplicated.withColumns(
            {"key": F.sha2("text", 256), "size": F.octet_length("text")}
        )
    ).rows
    remaining_bytes = [bytes_per_class] * 2
    selected_keys = []
    for key, label, size in sorted(saved.select("key", "label", "size").collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_keys.append(key)
    keys_df = sample.sparkSession.createDataFrame(
        pa.table({"key": pa.array(selected_keys, pa.string())})
    )
    return saved.join(F.broadcast(keys_df), "key").toArrow().sort_by("key")


def _compute_learning_rate_scales(
    doc_freqs: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Return a 0 to 1 learning rate scale per bucket, from the strength and significance of its link to toxicity.

    Abusive words are rare relative to ordinary ones, so with a uniform learning rate the model would overfit on
    ordinary words first. Buckets associated with non-toxic text get 0, so benign words cannot offset toxic ones.
    """
    class_priors = (class_sizes / class_sizes.sum())[:, None]
    is_candidate = doc_freqs[1] * class_sizes[0] > doc_freqs[0] * class_sizes[1]
    observed = doc_freqs[:, is_candidate]
    log_ratio = np.diff(np.log(observed / class_priors + 2), axis=0).ravel()
    g_statistic = 2 * (
        observed
        * np.log(np.maximum(observed, 1) / (class_priors * observed.sum(axis=0)))
    ).sum(axis=0)
    lr_scales = np.zeros(len(is_candidate), np.float32)
    lr_scales[is_candidate] = (
        log_ratio * np.minimum(g_statistic / _SATURATION_THRESHOLD, 1)
    ) ** 2
    return lr_scales / lr_scales.max(initial=1e-12)


def _compute_gradients(
    model: ToxicityModel,
    batches: list[tuple[_BagOfWordsBatch, np.ndarray]],
    class_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cross-entropy gradients for the embeddings, weights and biases over the full sample."""
    weight_diff = np.diff(model.weights).ravel()
    signs = np.array([-1, 1])
    margins = model.vectors @ weight_diff
    margin_grads = np.zeros(len(margins))
    bias_grad = 0.0
    for batch, targets in batches:
        errors = (
            _sigmoid(batch.means(margins) + np.diff(model.biases)) - targets
        ) / class_sizes[targets]
        margin_grads += batch.spread(errors, len(margins))
        bias_grad += errors.sum()
    embedding_grads = np.outer(
        margin_grads.astype(np.float32), weight_diff.astype(np.float32)
    )
    return (
        embedding_grads,
        np.outer(margin_grads @ model.vectors, signs),
        bias_grad * signs,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


class _Adam:
    """Adam optimizer that updates ``parameters`` in place."""

    def __init__(
        self, parameters: np.ndarray, learning_rate: float | np.ndarray
    ) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._square += (1 - _SPREAD_MEMORY) * (gradient**2 - self._square)
        rms = np.sqrt(self._square / (1 - _SPREAD_MEMORY**self._steps)) + 1e-12
        self._parameters -= self._rate * self._mean / (1 - _MOMENTUM**self._steps) / rms


@dataclass(frozen=True)
class _BagOfWordsBatch:
    """A batch of texts encoded as word ids, with the subword hash buckets of each distinct word."""

    texts: RaggedArray
    subwords: RaggedArray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> _BagOfWordsBatch:
        data = lower_case(texts).values
        word_mask = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
        starts, lengths = find_true_runs(texts.holding(word_mask))
        words, word_ids = RaggedArray.of(data[word_mask], lengths).distinct()
        subwords = _hash_subwords(words)
        return cls(
            starts.holding(word_ids),
            subwords,
            np.maximum(starts.sums(subwords.lengths[word_ids]), 1),
        )

    def within(self, buckets: np.ndarray) -> _BagOfWordsBatch:
        """Keep only the subwords in ``buckets``, reindexed by position in that array. ``sizes`` is unchanged."""
        bucket_indexes = np.full(1 << _BUCKET_BITS, -1, np.int32)
        bucket_indexes[buckets] = np.arange(len(buckets))
        reindexed = self.subwords.holding(bucket_indexes[self.subwords.values])
        subwords = reindexed.where(reindexed.values >= 0)
        return _BagOfWordsBatch(
            self.texts.where(subwords.lengths[self.texts.values] > 0),
            subwords,
            self.sizes,
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average ``bucket_values`` over each text's subwords."""
        word_sums = self.subwords.sums(bucket_values[self.subwords.values])
        return self.texts.sums(word_sums[self.texts.values]) / self.sizes

    def spread(self, text_values: np.ndarray, num_buckets: int) -> np.ndarray:
        """Distribute each text's value across its subword buckets. This is the transpose of `means`."""
        weights = np.repeat(text_values / self.sizes, self.texts.lengths)
        word_sums = np.bincount(self.texts.values, weights, len(self.subwords))
        return np.bincount(
            self.subwords.values,
            np.repeat(word_sums, self.subwords.lengths),
            num_buckets,
        )

    def holders(self, classes: np.ndarray) -> np.ndarray:
        """Return each bucket's document frequency per class."""
        doc_freqs = np.zeros(2 << _BUCKET_BITS, np.int32)
        for rows, texts in self.texts.chunks(_WORD_BATCH_SIZE):
            subwords = self.subwords.take(texts.values)
            pair_keys = np.sort(
                np.repeat(texts.rows << _BUCKET_BITS, subwords.lengths)
                + subwords.values
            )
            text_indexes, buckets = np.divmod(
                pair_keys[run_start_mask(pair_keys)], 1 << _BUCKET_BITS
            )
            np.add.at(
                doc_freqs,
                (classes[rows][text_indexes] << _BUCKET_BITS) + buckets,
                np.int32(1),
            )
        return doc_freqs.reshape(2, -1)


def _hash_subwords(words: RaggedArray) -> RaggedArray:
    """Hash each word and its character n-grams into buckets, after adding word boundary markers."""
    marked_words = pc.binary_join_element_wise(
        "<", pc.utf8_lower(words.to_binary().cast(pa.string())), ">", ""
    )
    word_bytes = RaggedArray.from_arrow(marked_words)
    lengths = pc.utf8_length(marked_words).to_numpy().astype(np.int64)
    chars = RaggedArray.of(
        np.frombuffer(
            word_bytes.values.tobytes().decode().encode("utf-32-le"), np.uint32
        ),
        lengths,
    )
    ngram_counts = [np.maximum(lengths - size + 1, 0) for size in _NGRAM_SIZES]
    subwords = RaggedArray.of(
        np.empty((1 + sum(ngram_counts)).sum(), np.int32), 1 + sum(ngram_counts)
    )
    shift = np.uint64(64 - _BUCKET_BITS)
    subwords.values[subwords.starts] = (
        hash_spans(word_bytes.values, word_bytes.starts, word_bytes.lengths) >> shift
    )
    cursors = subwords.starts + 1
    hashes = chars.values * HASH_MULTIPLIER
    for size in range(2, _NGRAM_SIZES.stop):
        hashes = (
            (hashes ^ hashes >> np.uint64(29))[:-1] + chars.values[size - 1 :]
        ) * HASH_MULTIPLIER
        if size in _NGRAM_SIZES:
            count = ngram_counts[size - _NGRAM_SIZES.start]
            subwords.values[span_indexes(cursors, count)] = (
                hashes[span_indexes(chars.starts, count)] >> shift
            )
            cursors = cursors + count
    return subwords
