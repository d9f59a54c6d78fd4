"""Text quality classifier using an SVM with naive Bayes features (Wang and Manning's NBSVM).

Each text is represented as a set of hashed n-grams: token unigrams, token bigrams and token shape n-grams. Shape
features let the model detect all-caps text, lists and repeated tokens even for unseen words. Each binary feature
is scaled by the n-gram's log-count ratio between the classes. A linear SVM is trained on these features with dual
coordinate descent, and Platt scaling converts its margin to a probability.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, octet_length

from farelake.llm.texts import annotate_documents, text_or_empty
from farelake.operators.lookups import Lookup
from farelake.operators.ordering import uniform_hash

NUM_FEATURES = 2**20
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_BYTES = 2**26

SparseVector = tuple[np.ndarray, np.ndarray]

_SPACE, _LETTER, _DIGIT, _LINE_END, _MARK = range(5)
_TOKEN_RUNS, _SHAPE_RUNS = (1, 2), (2, 3, 4)
_FOLDS, _SMOOTHING, _BIAS_FEATURE = 3, 5.0, 0.3


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.isalpha():
        return _LETTER
    if character.isspace():
        return _LINE_END if character == "\n" else _SPACE
    return _DIGIT if character.isdigit() else _MARK


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _hash_ngrams(codes: np.ndarray, ngram_sizes: Sequence[int]) -> list[np.ndarray]:
    """Hash all n-grams of ``codes``, returning one array per n-gram size."""
    hashes = np.zeros(len(codes) + 1, np.uint64)
    ngram_hashes = []
    for n in range(1, max(ngram_sizes) + 1):
        hashes = _mix_hash(hashes[:-1] + codes[n - 1 :])
        if n in ngram_sizes:
            ngram_hashes.append(hashes)
    return ngram_hashes


def ngram_features(data: bytes) -> np.ndarray:
    """Return a text's distinct n-gram feature indices. Tokens are runs of letters, digits, newlines or symbols."""
    # Append a newline so that even an empty text has a feature.
    text = np.frombuffer(data + b"\n", np.uint8)
    byte_classes = _BYTE_CLASSES[text]
    starts = np.append(0, np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1)
    lengths = np.append(starts[1:], len(text)) - starts
    positional_codes = (np.arange(len(text)) - starts.repeat(lengths)) * 256 + text
    byte_classes = byte_classes[starts]
    is_token = byte_classes != _SPACE
    tokens = np.add.reduceat(_mix_hash(positional_codes.view(np.uint64)), starts)
    uppercase_counts = np.add.reduceat((text >= ord("A")) & (text <= ord("Z")), starts)
    word_shapes = (
        byte_classes + 8 * np.minimum(uppercase_counts, 2) + 32 * (lengths > 4)
    )
    shapes = np.where(byte_classes == _MARK, tokens, word_shapes.astype(np.uint64))[
        is_token
    ]
    tokens = tokens[is_token]
    shapes[1:] += (tokens[1:] == tokens[:-1]) * np.uint64(64)
    hashes = np.concatenate(
        [*_hash_ngrams(tokens, _TOKEN_RUNS), *_hash_ngrams(shapes, _SHAPE_RUNS)]
    )
    indices = np.sort((hashes // np.uint64(2**64 // NUM_FEATURES)).astype(np.int32))
    return indices[np.append(True, indices[1:] != indices[:-1])]


def log_count_ratios(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute each n-gram's log frequency ratio of class 1 to class 0 from per-class counts and totals.

    Smoothing is proportional to the class totals, so an unseen n-gram has a log ratio of 0.
    """
    frequencies = counts / (totals + 1) + _SMOOTHING / (totals.min() + 1)
    return np.log(frequencies[:, 1] / frequencies[:, 0]).astype(np.float32)


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / max(float(np.sqrt(values @ values)), 1e-6)


def fit_svm(
    vectors: Sequence[SparseVector],
    labels: Sequence[int],
    cost: float = 1.0,
    tolerance: float = 0.05,
    max_epochs: int = 200,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM to -1/+1 labels and return its weights and bias.

    Minimises half the squared norm plus ``cost`` times the total hinge loss using dual coordinate descent
    (Hsieh et al.), where each step solves exactly for one example's Lagrange multiplier. Warns if the projected
    gradient still exceeds ``tolerance`` after ``max_epochs``.
    """
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    alphas = [0.0] * len(vectors)
    squared_norms = [float(values @ values) + _BIAS_FEATURE**2 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            features, values = vectors[i]
            gradient = labels[i] * (float(weights.take(features) @ values) + bias) - 1
            new_alpha = min(max(alphas[i] - gradient / squared_norms[i], 0.0), cost)
            if step := (new_alpha - alphas[i]) * labels[i]:
                max_gradient, alphas[i] = max(max_gradient, abs(gradient)), new_alpha
                weights[features] += step * values
                bias += step * _BIAS_FEATURE**2
        if max_gradient <= tolerance:
            return weights, bias
    warnings.warn(
        f"Dual coordinate descent did not converge in {max_epochs} passes",
        RuntimeWarning,
        stacklevel=2,
    )
    return weights, bias


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept using Newton's method.

    Backtracking line search halves each step until the loss decreases, which guarantees termination.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(coef: np.ndarray) -> float:
        return float(
            np.sum(np.logaddexp(0, design @ coef) - targets * (design @ coef))
            + 0.005 * coef @ coef
        )

    coef = np.zeros(2)
    while True:
        probabilities = _sigmoid(design @ coef)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - targets) + 0.01 * coef
        )
        new_coef = next(
            (
                coef - step / 2**k
                for k in range(20)
                if loss(coef - step / 2**k) < loss(coef) - 1e-9
            ),
            None,
        )
        if new_coef is None:
            return coef
        coef = new_coef


@dataclass(frozen=True)
class QualityModel:
    """Trained NBSVM model: a log-count ratio and calibrated weight per feature, plus a bias.

    Both arrays have ``NUM_FEATURES`` entries, so the model takes 8 MB regardless of corpus size.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, data: bytes) -> float:
        """Return the probability that a UTF-8 text has label 1."""
        features = ngram_features(data)
        return float(
            _sigmoid(
                float(self.weights[features] @ _l2_normalize(self.ratios[features]))
                + self.bias
            )
        )


def _with_features(labelled_df: DataFrame) -> DataFrame:
    return annotate_documents(
        labelled_df,
        "text",
        "features array<int>",
        lambda: lambda data: (ngram_features(data),),
    )


def _count_ngrams_by_class(labelled_df: DataFrame) -> np.ndarray:
    """Return the document frequency of each n-gram per class."""
    ngrams_df = _with_features(labelled_df).select(
        explode("features").alias("feature"), "label"
    )
    cell_counts = (
        ngrams_df.groupBy((2 * col("feature") + col("label")).alias("cell"))
        .count()
        .toArrow()
    )
    counts = np.zeros(2 * NUM_FEATURES)
    counts[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return counts.reshape(NUM_FEATURES, 2)


def _sample_training_data(
    labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the features and labels of a deduplicated, hash-based sample of the texts."""
    row_count, total_bytes = labelled_df.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    fraction = min(max_rows / max(row_count, 1), max_bytes / (total_bytes or 1))
    sampled_df = labelled_df.withColumn("draw", uniform_hash("text", seed=0)).filter(
        col("draw") <= fraction
    )
    deduplicated_df = (
        _with_features(sampled_df)
        .select("draw", "label", "features")
        .dropDuplicates(["draw", "label"])
    )
    sample = deduplicated_df.orderBy("draw", "label").limit(max_rows).toArrow()
    return [features.values.to_numpy() for features in sample["features"]], sample[
        "label"
    ].to_numpy()


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    cost: float = 1.0,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a classifier that predicts 0/1 labels from the text alone.

    N-gram counts are aggregated in Spark over all labelled documents. The SVM is then trained with three-fold
    cross-validation on a sample of at most ``max_training_rows`` texts and roughly ``max_training_bytes``. The three
    models are averaged, and their out-of-fold margins are used to calibrate the probability.

    Labels other than 0 and 1 and rows with a null id are ignored. Multiple labels for an id are resolved by majority
    vote, and ties are dropped. Duplicate texts all count towards the log-count ratios but are sampled only once.
    With no labels every score is 0.5; with a single class all scores are biased towards that class.
    """
    labels_df = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    votes_df = (
        labels_df.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("mean"))
    )
    label_lookup = Lookup.of(
        votes_df.filter("mean != 0.5").select(
            "id", F.round("mean").cast("int").alias("label")
        ),
        ["id"],
    )
    texts_df = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    labelled_df = label_lookup.attach(texts_df, "text").filter("label IS NOT NULL")

    counts = _count_ngrams_by_class(labelled_df)
    totals = counts.sum(axis=0)
    sample_features, sample_labels = _sample_training_data(
        labelled_df, max_training_rows, max_training_bytes
    )
    # Exclude each example's own counts from its ratios (leave-one-out); otherwise rare n-grams would leak its label.
    vectors = [
        (
            features,
            _l2_normalize(
                log_count_ratios(counts[features] - [1 - label, label], totals)
            ),
        )
        for features, label in zip(sample_features, sample_labels)
    ]
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    margins = np.zeros(len(vectors))
    for fold in range(_FOLDS):
        train_idx = [i for i in range(len(vectors)) if i % _FOLDS != fold]
        fold_weights, intercept = fit_svm(
            [vectors[i] for i in train_idx],
            (2 * sample_labels[train_idx] - 1).tolist(),
            cost,
        )
        margins[fold::_FOLDS] = [
            fold_weights[features] @ values + intercept
            for features, values in vectors[fold::_FOLDS]
        ]
        weights = weights + fold_weights / _FOLDS
        bias = bias + intercept / _FOLDS
    slope, intercept = _fit_sigmoid(margins, sample_labels).tolist()
    return QualityModel(
        log_count_ratios(counts, totals), weights * slope, bias * slope + intercept
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column between 0 and 1. Null text is treated as empty, and identical texts get the same score."""
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights, model.bias)
    )

    def make_annotator():
        predict_proba = QualityModel(*broadcast_params.value).probability
        return lambda data: (predict_proba(data),)

    return annotate_documents(docs, text_column, "score double", make_annotator)
