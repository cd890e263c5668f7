"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's label depends on its own surface features and on the features and labels of the adjacent lines. The
document score is the expected fraction of word bytes that belong to good lines.

Only document-level labels are available, so lines inherit the label of their document. Each training chain
concatenates line chunks from two documents so that the CRF sees label transitions within a sequence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvet.llm.labels import sample_texts
from skyvet.llm.linear import minimize, sigmoid
from skyvet.llm.text import (
    Texts,
    list_array,
    map_text,
    offsets,
    struct_array,
    with_struct_fields,
)

THRESHOLD = 0.3
MAX_DOCUMENTS = 10_000
RUN_LINES = 24

# Character classes for line features: uppercase, digits, punctuation, ! and ?, pipes and slashes, other symbols.
_CHAR_CLASSES = [
    bytes(range(65, 91)),
    b"0123456789",
    b".,;:'\"",
    b"!?",
    b"|/\\",
    b"#$%&()*+-<=>@[]^_`{}~",
]
_BYTE_TO_CHAR_CLASS = bytes(
    next((n for n, chars in enumerate(_CHAR_CLASSES, 1) if byte in chars), 0)
    for byte in range(256)
)
_NUM_FEATURES = len(_CHAR_CLASSES) + 8


def _extract_line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and word byte count of each non-blank line, and the number of such lines per text."""
    lines = np.flatnonzero(texts.line_words)
    word_counts, (starts, stops) = texts.line_words[lines], texts.word_spans
    bounds = offsets(word_counts)
    word_to_line = np.repeat(np.arange(len(lines)), word_counts)
    word_bytes = np.bincount(word_to_line, stops - starts, len(lines))

    char_class = np.frombuffer(
        texts.data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    char_idx = np.flatnonzero(char_class)
    char_to_line = np.searchsorted(texts.line_bounds[lines], char_idx, "right") - 1
    class_counts = np.bincount(
        char_to_line * len(_CHAR_CLASSES) + char_class[char_idx] - 1,
        minlength=len(lines) * len(_CHAR_CLASSES),
    )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_line[mask], minlength=len(lines)) / word_counts

    line_word_keys = word_to_line << 32 | (texts.word_hashes >> np.uint64(32)).view(
        np.int64
    )
    features = [
        *np.sqrt(class_counts.reshape(-1, len(_CHAR_CLASSES)).T / word_bytes),
        np.minimum(np.log(word_counts) / 5, 1),
        np.minimum(np.log(word_bytes / word_counts) / 3, 1),
        # A single byte is weak evidence, so scale these two flags down to regularize them more than the fractions.
        0.25 * np.isin(texts.data[stops[bounds[1:] - 1] - 1], list(b".!?")),
        0.25 * (char_class[starts[bounds[:-1]]] == 1),
        texts.is_repeated_line()[lines],
        word_fraction(np.diff(line_word_keys, prepend=-1) == 0),
        word_fraction(np.diff(np.sort(line_word_keys), prepend=-1) == 0),
        word_fraction(texts.in_repeated_window(3)),
    ]
    return (
        np.stack(features, axis=1),
        word_bytes,
        np.bincount(texts.line_text[lines], minlength=len(texts)),
    )


class LineChains:
    """A batch of line sequences stored contiguously. Each inference step is vectorized across all chains."""

    def __init__(self, lengths: np.ndarray):
        self.place = np.arange(lengths.sum()) - np.repeat(
            offsets(lengths)[:-1], lengths
        )
        self.follower = np.flatnonzero(self.place)
        self.steps = np.split(
            np.argsort(self.place, kind="stable"), np.cumsum(np.bincount(self.place))
        )[1:]

    def with_neighbours(self, features: np.ndarray) -> np.ndarray:
        """Extend each line's features with the deltas to the previous and next lines, and a bias term."""
        prev_delta = np.zeros_like(features)
        next_delta = np.zeros_like(features)
        prev_delta[self.follower] = (
            features[self.follower - 1] - features[self.follower]
        )
        next_delta[self.follower - 1] = -prev_delta[self.follower]
        return np.hstack(
            [
                features,
                prev_delta,
                next_delta,
                np.ones((len(features), 1), features.dtype),
            ]
        )

    def forward_backward(
        self, emissions: np.ndarray, transition: float
    ) -> tuple[np.ndarray, float, float]:
        """Return each line's marginal P(good), the expected number of label changes, and the log partition function.

        A label sequence scores ``emissions`` for each good line and ``transition`` for each label change.
        """
        # With binary labels, both passes only need to track the log odds of good versus bad.
        forward = emissions.copy()
        backward = emissions.copy()

        def message(log_odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(log_odds, transition) - np.logaddexp(
                log_odds + transition, 0
            )

        for lines in self.steps:
            forward[lines] += message(forward[lines - 1])
        for lines in reversed(self.steps):
            backward[lines - 1] += message(backward[lines])
        left = forward[self.follower - 1]
        right = backward[self.follower]
        switches = sigmoid(
            transition + np.logaddexp(left, right) - np.logaddexp(left + right, 0)
        ).sum()
        has_next = np.roll(self.place > 0, -1)
        return (
            sigmoid(forward + backward - emissions),
            switches,
            np.logaddexp(forward + transition * has_next, 0).sum(),
        )


@dataclass(frozen=True)
class LineField:
    """A line-level CRF with emission ``weights`` for the good label and a ``switch`` score for label changes."""

    weights: np.ndarray
    switch: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        penalty: float = 1.0,
    ) -> "LineField":
        """Maximize the conditional likelihood of the line labels, with an L2 ``penalty``."""
        chains = LineChains(lengths)
        inputs = chains.with_neighbours(features.astype(float))
        observed = np.append(
            labels @ inputs,
            np.sum(labels[chains.follower] != labels[chains.follower - 1]),
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            marginals, switches, log_partition = chains.forward_backward(
                inputs @ params[:-1], params[-1]
            )
            expected = np.append(marginals @ inputs, switches)
            return (
                log_partition - observed @ params + penalty * params @ params / 2,
                expected - observed + penalty * params,
            )

        params = minimize(objective, len(observed))
        return cls(params[:-1], params[-1])

    def judge(self, text: Column) -> Column:
        """Return a struct with the document ``score`` and the ``line_scores`` of its non-blank lines."""

        def score_batch(texts: Texts) -> pa.Array:
            features, word_bytes, lengths = _extract_line_features(texts)
            chains = LineChains(lengths)
            text_idx = np.repeat(np.arange(len(texts)), lengths)
            marginals = chains.forward_backward(
                chains.with_neighbours(features) @ self.weights, self.switch
            )[0]
            good_bytes, total_bytes = (
                np.bincount(text_idx, values, len(texts))
                for values in (marginals * word_bytes, word_bytes)
            )
            return struct_array(
                score=good_bytes / np.maximum(total_bytes, 1),
                line_scores=list_array(marginals, lengths),
            )

        return map_text(score_batch, "score double, line_scores array<double>", text)


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> LineField:
    """Fit the CRF to ``labels`` (``doc_id``, ``label``), where 1 marks a good document.

    Up to ``max_documents`` distinct labelled texts are split into 24-line chunks, and up to ``max_documents`` chunks
    are collected to the driver. Both samples are hash-based and independent of partitioning. With no labels, every
    line scores 0.5.
    """

    def extract_chunks(texts: Texts) -> pa.Array:
        features, _, lengths = _extract_line_features(texts)
        chunk_lengths = np.diff(
            np.flatnonzero(LineChains(lengths).place % RUN_LINES == 0),
            append=len(features),
        )
        return list_array(
            list_array(features.astype("f4").ravel(), chunk_lengths * _NUM_FEATURES),
            -(-lengths // RUN_LINES),
        )

    sample = (
        sample_texts(docs, labels, max_documents)
        .withColumn(
            "runs", map_text(extract_chunks, "array<array<float>>", F.col("text"))
        )
        .select("key", "label", F.posexplode_outer("runs").alias("number", "features"))
        .filter("features is not null and label is not null")
        .orderBy(F.xxhash64("key", "number"))
        .limit(max_documents)
        .toArrow()
    )
    lengths = pc.list_value_length(sample["features"]).to_numpy() // _NUM_FEATURES
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
    chain_lengths = np.bincount(np.arange(len(lengths)) // 2, lengths).astype(int)
    return LineField.fit(
        features, np.repeat(sample["label"].to_numpy() >= 0.5, lengths), chain_lengths
    )


def classify_quality(
    docs: DataFrame, model: LineField, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``score``, ``line_scores`` and ``predicted`` (1 when ``score >= threshold``).

    Scores every line of every row without a shuffle. Duplicate texts get identical scores, and null or blank texts
    score 0. Empty input returns no rows.
    """
    scored = with_struct_fields(docs, model.judge(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
