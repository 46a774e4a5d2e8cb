"""Logistic regression trained with FTRL-Proximal (McMahan et al., 2013) on hashed word n-grams and skip-grams.

Each text is split into overlapping fixed-size word windows, and its margin is the maximum over those windows. This
keeps uninformative words from accumulating in a long text or diluting a single toxic passage. Training follows the
gradient of that maximum.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waxtally.llm.batches import (
    Ragged,
    unique_per_row,
    encode_words,
    hash_words,
    splitmix64,
    drop_empty_strings,
    slice_by_bytes,
    split_words,
)

# Word offsets for pair features: bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)
# Number of words between window starts. Each window is two strides long.
STRIDE = 128
# Additive smoothing: pseudo-count of examples per feature, split between the classes according to the class prior.
SMOOTHING = 10
# A feature with at least this fraction of an example's maximum feature value is enough to explain the label.
INFORMATIVE_THRESHOLD = 0.8


class FtrlConfig(NamedTuple):
    """FTRL hyperparameters. The per-feature learning rate is alpha / (beta + sqrt(sum of squared gradients)).

    Each step masks a `dropout` fraction of the features, so that words that always co-occur still count individually.
    Small datasets are trained for more than `epochs` passes, to reach about `least_steps` steps.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    dropout: float = 0.2
    epochs: int = 5
    least_steps: int = 20_000
    min_positives: int = 2


class FtrlModel(NamedTuple):
    """A sparse model: the hashes of features with non-zero weight in ascending order, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def extract_features(texts: pa.Array) -> Ragged:
    """Return each text's 64-bit feature hashes, a fixed number per word. Words are lowercased alphanumeric runs."""

    def tokenize_and_hash(chunks: pa.Array) -> pa.ListArray:
        return hash_words(
            drop_empty_strings(
                pc.split_pattern_regex(pc.utf8_lower(chunks), r"[^\pL\pM\pN]+")
            )
        ).lists()

    words = encode_words(split_words(texts), tokenize_and_hash)
    remaining = np.repeat(words.offsets()[1:], words.sizes) - np.arange(
        len(words.values)
    )
    # Pairs that would run past the end of the text fall back to the unigram, which leaves the feature set unchanged.
    unigrams = words.values
    pairs = (
        np.where(
            remaining > d,
            splitmix64(unigrams + np.uint64(d)) ^ np.roll(unigrams, -d),
            unigrams,
        )
        for d in PAIR_DISTANCES
    )
    feature_matrix = np.column_stack([unigrams, *pairs])
    return Ragged(feature_matrix.reshape(-1), words.sizes * feature_matrix.shape[1])


def extract_window_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return each window's distinct features as indices into `vocabulary`, and each text's first window index."""
    features = extract_features(texts)
    stride = STRIDE * (1 + len(PAIR_DISTANCES))
    window_counts = np.maximum(-(-features.sizes // stride) - 1, 1)
    window_offsets = np.cumsum(window_counts) - window_counts
    vocab_indices = (
        pc.index_in(features.values, pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    matched_positions = np.flatnonzero(vocab_indices >= 0)
    text_ids = features.rows()[matched_positions]
    stride_indices = (matched_positions - features.offsets()[text_ids]) // stride
    covering_windows = window_offsets[text_ids] + np.clip(
        [stride_indices - 1, stride_indices], 0, window_counts[text_ids] - 1
    )
    packed_pairs = np.sort(
        (covering_windows << 32) + vocab_indices[matched_positions], axis=None
    )
    window_ids, feature_ids = np.divmod(
        packed_pairs[np.diff(packed_pairs, prepend=-1) > 0], 1 << 32
    )
    return (
        Ragged(
            feature_ids.astype(np.int32),
            np.bincount(window_ids, minlength=window_counts.sum()),
        ),
        window_offsets,
    )


def predict_proba(texts: pa.Array, model: FtrlModel) -> np.ndarray:
    windows, window_offsets = extract_window_features(texts, model.features)
    return _sigmoid(
        model.bias
        + np.maximum.reduceat(
            windows.sums(model.weights[windows.values]), window_offsets
        )
    )


def fit(texts: pa.Array, labels: np.ndarray, config: FtrlConfig) -> FtrlModel:
    """Train a model, visiting examples in a deterministic order so that results are reproducible."""
    vocabulary = _select_frequent_features(texts.filter(labels), config.min_positives)
    examples: list[Ragged] = []
    for batch_slice in slice_by_bytes(texts):
        windows, window_offsets = extract_window_features(
            texts[batch_slice], vocabulary
        )
        with_bias = Ragged(
            np.insert(windows.values, windows.offsets()[1:], len(vocabulary)),
            windows.sizes + 1,
        )
        split_points = window_offsets[1:]
        examples += map(
            Ragged,
            np.split(with_bias.values, with_bias.offsets()[split_points]),
            np.split(with_bias.sizes, split_points),
        )
    feature_values = np.append(
        _log_count_ratios(examples, labels, len(vocabulary)), 1.0
    )
    weights = feature_values * fit_ftrl(examples, feature_values, labels, config)
    is_nonzero = weights[:-1] != 0
    return FtrlModel(
        vocabulary[is_nonzero], weights[:-1][is_nonzero], float(weights[-1])
    )


def fit_ftrl(
    examples: list[Ragged],
    feature_values: np.ndarray,
    labels: np.ndarray,
    config: FtrlConfig,
) -> np.ndarray:
    """Run the online FTRL updates and return the learned weights.

    Each example lists the feature indices of its windows, and each feature has a fixed value. The last feature, both
    overall and in every window, is the bias, which is exempt from L1 regularisation.
    """
    alpha, beta = config.alpha, config.beta
    z_acc = np.zeros(len(feature_values))
    n_acc = np.zeros(len(feature_values))
    l1 = np.append(np.full(len(feature_values) - 1, config.l1), 0.0)

    def compute_weights(
        z: np.ndarray, sqrt_n: np.ndarray, l1_penalty: np.ndarray
    ) -> np.ndarray:
        return (np.clip(z, -l1_penalty, l1_penalty) - z) / (
            (beta + sqrt_n) / alpha + config.l2
        )

    def select_top_window(example: Ragged) -> np.ndarray:
        feature_ids = example.values.astype(np.intp)
        if len(example.sizes) == 1:
            return feature_ids
        x = feature_values[feature_ids]
        ends = example.sizes.cumsum()
        # Break ties by feature value, so the window with the most evidence is selected while weights are still zero.
        weights = (
            compute_weights(
                z_acc[feature_ids], np.sqrt(n_acc[feature_ids]), l1[feature_ids]
            )
            + 1e-9 * x
        )
        top_index = np.add.reduceat(weights * x, ends - example.sizes).argmax()
        return feature_ids[ends[top_index] - example.sizes[top_index] : ends[top_index]]

    shuffle_rng = np.random.default_rng(0)
    dropout_rng = np.random.default_rng(1)
    for _ in range(max(config.epochs, config.least_steps // max(len(examples), 100))):
        for i in shuffle_rng.permutation(len(examples)):
            feature_ids = select_top_window(examples[i])
            if config.dropout:
                feature_ids = _apply_dropout(
                    feature_ids,
                    examples[i] if labels[i] else None,
                    feature_values,
                    config.dropout,
                    dropout_rng,
                )
            z, n, x = (
                z_acc[feature_ids],
                n_acc[feature_ids],
                feature_values[feature_ids],
            )
            weights = compute_weights(z, sqrt_n := np.sqrt(n), l1[feature_ids])
            gradient = (_sigmoid(weights @ x) - labels[i]) * x
            n_acc[feature_ids] = n = n + gradient**2
            z_acc[feature_ids] = z + gradient - (np.sqrt(n) - sqrt_n) / alpha * weights
    return compute_weights(z_acc, np.sqrt(n_acc), l1)


def _apply_dropout(
    window: np.ndarray,
    positive_example: Ragged | None,
    feature_values: np.ndarray,
    rate: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Randomly drop a fraction of a window's features. For a positive example, first switch to a random window.

    Either step is reverted if it removes all informative features, since the model would then fit the label to noise.
    """

    def keep_if_informative(candidate: np.ndarray, fallback: np.ndarray) -> np.ndarray:
        candidate_max, fallback_max = (
            feature_values[feature_ids[:-1]].max(initial=0)
            for feature_ids in (candidate, fallback)
        )
        return (
            candidate
            if candidate_max >= INFORMATIVE_THRESHOLD * fallback_max
            else fallback
        )

    if positive_example and len(positive_example.sizes) > 1:
        start, end = positive_example.offsets()[
            rng.integers(len(positive_example.sizes)) :
        ][:2]
        window = keep_if_informative(
            positive_example.values[start:end].astype(np.intp), window
        )
    keep_mask = rng.random(len(window)) >= rate
    keep_mask[-1] = True
    return keep_if_informative(window[keep_mask], window)


def _select_frequent_features(positives: pa.Array, min_positives: int) -> np.ndarray:
    """Return features found in at least `min_positives` positive examples. Most occur once and only waste memory."""
    batch_features = (
        unique_per_row(extract_features(positives[batch_slice])).values
        for batch_slice in slice_by_bytes(positives)
    )
    features = np.concatenate([np.zeros(0, np.uint64), *batch_features])
    features.sort()
    shifted = features[min_positives - 1 :]
    return np.unique(shifted[shifted == features[: len(shifted)]])


def _log_count_ratios(
    examples: list[Ragged], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Compute feature values as the log ratio of their frequencies in the two classes (Wang and Manning, 2012).

    This lets a few informative words outweigh a window's other features, even with little training data. Negative
    ratios are clipped to zero so that benign words around a toxic passage cannot offset it.
    """
    counts = np.zeros((2, num_features + 1))
    for example, label in zip(examples, labels, strict=True):
        counts[int(label), example.values] += 1
    prior = (counts[:, -1:] + 1) / (len(examples) + 2)
    negative, positive = np.log(counts[:, :-1] / prior + SMOOTHING)
    return np.maximum(positive - negative, 0)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
