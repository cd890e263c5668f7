"""Detect licence notices with a paragraph classifier and confirm them by template matching.

A logistic regression on word unigrams and bigrams assigns each paragraph a licence family or the class "unknown". It
is trained on augmented templates and paragraphs sampled from the corpus, and calibrated on held-out examples.
A prediction is confirmed if the paragraph also contains most of one of that family's templates.

A paragraph ends at a blank line or at a line that ends a sentence, so a hard-wrapped notice is not split.
"""

import random
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvet.llm.licence_templates import GRANTS, MENTIONS, NAMES, build_templates
from skyvet.llm.linear import LogisticModel, SparseRows, log_softmax
from skyvet.llm.text import (
    Texts,
    list_array,
    map_text,
    offsets,
    struct_array,
    window_hashes,
    with_struct_fields,
)

UNKNOWN = "unknown"
MAX_PARAGRAPHS = 2_000
MIN_SIMILARITY = 0.7

_EXAMPLES_PER_FAMILY = 160
_REG_PARAM = 0.1
_NOTICE_SCHEMA = (
    "line int, family string, probability double, similarity double, confirmed boolean"
)


def _hash_ngrams(
    normalized: Texts, word_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every unigram and bigram. Bigrams do not cross row boundaries."""
    starts_bigram = np.diff(word_rows, append=-1) == 0
    bigram_hashes = window_hashes(normalized.word_hashes, 2)[starts_bigram]
    return np.append(normalized.word_hashes, bigram_hashes), np.append(
        word_rows, word_rows[starts_bigram]
    )


def _vectorize_ngrams(
    normalized: Texts, word_rows: np.ndarray, n_rows: int, vocabulary: pa.Array
) -> SparseRows:
    hashes, rows = _hash_ngrams(normalized, word_rows)
    columns = pc.index_in(hashes, vocabulary).fill_null(-1).to_numpy()
    in_vocabulary = np.flatnonzero(columns >= 0)
    return SparseRows.of_pairs(rows[in_vocabulary], columns[in_vocabulary], n_rows)


def _extract_features(paragraphs: Sequence[str], vocabulary: pa.Array) -> SparseRows:
    normalized = Texts(pa.array(paragraphs, pa.string())).folded()
    return _vectorize_ngrams(
        normalized, normalized.word_text, len(normalized), vocabulary
    )


def _template_similarities(
    features: SparseRows, row: int, weights: np.ndarray
) -> np.ndarray:
    """Return the fraction of each template that a row contains, given the per-template n-gram ``weights``."""
    start, stop = np.searchsorted(features.rows, [row, row + 1])
    return np.minimum(weights[features.columns[start:stop]].sum(axis=0), 1)


def _paragraph_start_mask(texts: Texts) -> np.ndarray:
    """Return a boolean mask of the lines that start a paragraph."""
    has_words = texts.line_words > 0
    last_bytes = texts.data[
        texts.word_spans[1][offsets(texts.line_words)[1:][has_words] - 1] - 1
    ]
    ends_paragraph = ~has_words | (np.diff(texts.line_text, append=-1) != 0)
    ends_paragraph[has_words] |= np.isin(last_bytes, list(b".!?"))
    return np.roll(ends_paragraph, 1)


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated classifier over ``classes`` ("unknown" first) and the templates used to confirm its predictions."""

    classes: Sequence[str]
    vocabulary: pa.Array
    classifier: LogisticModel
    template_classes: np.ndarray
    template_shares: np.ndarray

    def scan(self, text: Column, min_similarity: float = MIN_SIMILARITY) -> Column:
        """Return a struct column of ``notices`` and ``unknown_probability``. See ``scan_licences`` for details."""

        def scan_batch(texts: Texts) -> pa.Array:
            normalized = texts.folded()
            starts_paragraph = _paragraph_start_mask(texts)
            start_lines = np.flatnonzero(starts_paragraph)
            word_paragraph = np.repeat(
                np.cumsum(starts_paragraph) - 1, normalized.line_words
            )
            features = _vectorize_ngrams(
                normalized, word_paragraph, len(start_lines), self.vocabulary
            )
            probabilities = self.classifier.probabilities(features)
            text_idx = texts.line_text[start_lines]
            unknown_probability = np.ones(len(texts))
            np.minimum.at(unknown_probability, text_idx, probabilities[0])

            predicted = probabilities.argmax(axis=0)
            notice_idx = np.flatnonzero(predicted)
            scores = (
                _template_similarities(features, row, self.template_shares)
                for row in notice_idx
            )
            similarity = np.array(
                [
                    row[self.template_classes == label].max()
                    for row, label in zip(scores, predicted[notice_idx])
                ]
            )
            notices = struct_array(
                line=(start_lines - np.searchsorted(texts.line_text, text_idx) + 1)[
                    notice_idx
                ].astype(np.int32),
                family=np.array(self.classes)[predicted[notice_idx]],
                probability=probabilities[predicted[notice_idx], notice_idx],
                similarity=similarity,
                confirmed=similarity >= min_similarity,
            )
            notices_per_text = list_array(
                notices, np.bincount(text_idx[notice_idx], minlength=len(texts))
            )
            return struct_array(
                notices=notices_per_text, unknown_probability=unknown_probability
            )

        return_type = (
            f"notices array<struct<{_NOTICE_SCHEMA}>>, unknown_probability double"
        )
        return map_text(scan_batch, return_type, F.make_valid_utf8(text))


def _sample_paragraphs(
    docs: DataFrame, vocabulary: pa.Array, limit: int
) -> list[list[int]]:
    """Sample up to ``limit`` lines by hash, one per distinct text, and return their in-vocabulary n-grams."""
    keyed_df = docs.filter("text is not null").selectExpr(
        "make_valid_utf8(text) AS text", "xxhash64(text) AS key"
    )
    lines = F.split("text", "\n")
    line = F.get(lines, F.pmod("key", F.size(lines)).cast("int"))

    def encode_ngrams(texts: Texts) -> pa.Array:
        normalized = texts.folded()
        return _vectorize_ngrams(
            normalized, normalized.word_text, len(normalized), vocabulary
        ).to_lists()

    sampled_keys_df = keyed_df.select("key").distinct().orderBy("key").limit(limit)
    sample_df = keyed_df.join(F.broadcast(sampled_keys_df), "key").select(
        "key", map_text(encode_ngrams, "array<long>", line).alias("ngrams")
    )
    return [row.ngrams for row in sorted(sample_df.distinct().collect())]


def _generate_training_examples(
    vocabulary: pa.Array, background: list[list[int]]
) -> list[tuple[str, list[int]]]:
    """Return shuffled (class, n-grams) examples: templates with added noise and context, and "unknown" negatives."""
    rng = random.Random(0)
    templates = build_templates()
    family_counts = Counter(family for family, _ in templates)
    labelled_texts = [
        (family, text)
        for family, text in templates
        for _ in range(_EXAMPLES_PER_FAMILY // family_counts[family] + 1)
    ]
    labelled_texts += [
        (UNKNOWN, mention.format(name))
        for names in NAMES.values()
        for name in names
        for mention in MENTIONS
    ] * 2
    fake_names = (
        "the Zzz License",
        "the Zzz Public License, Version 2.0",
        "Zzz 4.0",
        "a Zzz",
        "the Zzz",
    )
    labelled_texts += [
        (UNKNOWN, grant.format(name)) for grant in GRANTS for name in fake_names
    ] * 5
    labelled_texts += [
        (UNKNOWN, word)
        for word in sorted(
            {word for _, text in templates for word in text.lower().split()}
        )
    ]

    def add_noise(words: list[str]) -> str:
        return " ".join(
            "zzz" if len(words) > 12 and rng.random() < 0.05 else word for word in words
        )

    ngrams = (
        _extract_features(
            [add_noise(text.split()) for _, text in labelled_texts], vocabulary
        )
        .to_lists()
        .to_pylist()
    )
    contexts = [*background, *[[]] * (len(background) + 1)]
    examples = [
        (family, ngram_ids + rng.choice(contexts))
        for (family, _), ngram_ids in zip(labelled_texts, ngrams)
    ]
    examples += [(UNKNOWN, ngram_ids) for ngram_ids in background]
    rng.shuffle(examples)
    return examples


def _calibrate_model(
    model: LogisticModel, features: SparseRows, targets: np.ndarray
) -> LogisticModel:
    """Calibrate the model by grid-searching a temperature and an unknown-class bias on held-out examples.

    As in Platt scaling, the targets are smoothed so that an error-free held-out set does not cause overconfidence.
    """
    logits = model.logits(features)
    unknown_one_hot = np.eye(len(targets))[0]
    smoothed_targets = 0.995 * targets + 0.005 / len(targets)

    def loss(params: tuple[float, float]) -> float:
        return -(
            smoothed_targets
            * log_softmax(params[0] * logits + params[1] * unknown_one_hot[:, None])
        ).sum()

    scale, shift = min(
        ((a, b) for a in np.geomspace(0.4, 2.5, 15) for b in np.linspace(-2, 2, 17)),
        key=loss,
    )
    return LogisticModel(
        scale * model.weights, scale * model.bias + shift * unknown_one_hot
    )


def fit_licence_model(
    docs: DataFrame, max_paragraphs: int = MAX_PARAGRAPHS
) -> LicenceModel:
    """Train the classifier, using up to ``max_paragraphs`` lines of ``docs`` as negative examples.

    Sampled lines that resemble a template are excluded because their true label is not known. ``docs`` may be empty.
    """
    families, templates = zip(*build_templates())
    classes = [UNKNOWN, *sorted(set(families))]
    normalized = Texts(pa.array([*templates, *MENTIONS])).folded()
    vocabulary = pa.array(np.unique(_hash_ngrams(normalized, normalized.word_text)[0]))

    # IDF-style weighting: n-grams used by fewer families get a higher weight within a template.
    template_features = _extract_features(templates, vocabulary)
    template_classes = np.array([classes.index(name) for name in families])
    family_features = SparseRows.of_pairs(
        template_classes[template_features.rows],
        template_features.columns,
        len(classes),
    )
    weights = np.zeros((len(vocabulary), len(templates)))
    weights[template_features.columns, template_features.rows] = (
        np.bincount(family_features.columns)[template_features.columns] ** -0.5
    )
    weights /= weights.sum(axis=0)

    sampled = _sample_paragraphs(docs, vocabulary, max_paragraphs)
    examples = _generate_training_examples(
        vocabulary,
        [ngrams for ngrams in sampled if weights[ngrams].sum(axis=0).max() < 0.5],
    )

    def to_matrices(
        subset: list[tuple[str, list[int]]],
    ) -> tuple[SparseRows, np.ndarray]:
        rows = SparseRows.of_lists(
            pa.array([ngrams for _, ngrams in subset], pa.list_(pa.int64()))
        )
        return (
            rows,
            np.eye(len(classes))[:, [classes.index(family) for family, _ in subset]],
        )

    features, targets = to_matrices(examples[len(examples) // 5 :])
    classifier = LogisticModel.fit(features, len(vocabulary), targets, _REG_PARAM)
    classifier = _calibrate_model(
        classifier, *to_matrices(examples[: len(examples) // 5])
    )
    return LicenceModel(classes, vocabulary, classifier, template_classes, weights)


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Classify every paragraph of every row without a shuffle, adding or overwriting these columns:

    - ``notices``: each paragraph not classified as unknown, with its first ``line`` (1-based), ``family``,
      ``probability``, ``similarity`` to the family's closest template, and ``confirmed`` (meets ``min_similarity``);
    - ``licences``: the confirmed families, sorted;
    - ``licence``: the family of the most probable confirmed notice (the earliest on a tie), or "unknown" if none;
    - ``unknown_probability``: the minimum probability of the unknown class across paragraphs.

    A null or empty text has no notices. Duplicate texts get identical results, and empty input returns no rows.
    """
    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    sort_keys = F.transform(
        confirmed,
        lambda notice: F.struct(-notice.probability, notice.line, notice.family),
    )
    return with_struct_fields(
        docs, model.scan(F.col("text"), min_similarity)
    ).withColumns(
        {
            "licences": F.sort_array(F.array_distinct(confirmed.family)),
            "licence": F.coalesce(F.array_min(sort_keys).family, F.lit(UNKNOWN)),
        }
    )
