"""Multi-label toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a logistic regression over a text's words, word stems and punctuation, plus the predicted
probabilities of the preceding categories. Text features are binary and their weights are non-negative, so
padding abusive text with clean text cannot lower its score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.corpus import texts, sample_training_documents, sanitize_utf8
from shelfrank.llm.linear import fit_logistic, sigmoid
from shelfrank.llm.words import (
    PUNCTUATION,
    count_per_text,
    split_lowercase_words,
    to_list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    lookup_indices,
    split_batches,
    split_words,
    word_hashes,
)
from shelfrank.sources.workspace import materialize, scratch_scope, short_lived_shuffles

MAX_TRAINING_ROWS = 12_000
STEM_BYTES = (4, 6, 8)
# Assumes a false negative (keeping toxic text) costs twice as much as a false positive (dropping clean text).
THRESHOLD = 1 / 3

# Minimum G statistic for a feature to be selected, corresponding to a p-value of about 0.001.
_MIN_G_STATISTIC = 10.8
_L1, _L2 = 0.3, 0.01


class SparseBinaryMatrix(NamedTuple):
    """A binary text-by-feature matrix in coordinate (COO) format, with entries in row-major order."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def nonzero(self) -> tuple[np.ndarray, np.ndarray]:
        return self.rows, self.columns


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain with one bias and one row of weights per category.

    Each row holds the weights for the categories, followed by the weights for the hashes in ``features``.
    """

    categories: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(
        self, feature_matrix: SparseBinaryMatrix | np.ndarray
    ) -> np.ndarray:
        """Return a text-by-category probability matrix for a text-by-feature matrix."""
        num_labels = len(self.categories)
        rows, columns = feature_matrix.nonzero()
        probs = np.zeros((feature_matrix.shape[0], num_labels))
        for stage in range(num_labels):
            margins = (
                np.bincount(rows, self.weights[stage, num_labels + columns], len(probs))
                + self.biases[stage]
            )
            probs[:, stage] = sigmoid(
                margins + probs @ self.weights[stage, :num_labels]
            )
        return probs


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
    num_folds: int = 4,
) -> ToxicityChain:
    """Fit a chain over the 0/1 columns ``categories`` of ``labels``, in that order, on at most ``max_rows`` texts.

    Each stage trains on out-of-fold probabilities from earlier stages, so its weights reflect how well those
    stages generalize. Spark counts all features in the sample and selects every one that passes the G-test,
    separately for each held-out fold. Only the indices of each text's selected features are collected.

    Identical texts are deduplicated. A null label excludes the text from that category, and a category with no
    positive examples gets a probability near 0.
    """
    flags = [
        (F.col(name).cast("double") > 0).cast("int").alias(f"label_{i}")
        for i, name in enumerate(categories)
    ]
    label_cols = [f"label_{i}" for i in range(len(categories))]
    labelled = labels.select("doc_id", *flags).dropna("all", subset=label_cols)
    deduplicated = (
        sample_training_documents(documents, labelled, max_rows)
        .groupBy("text")
        .agg(*(F.max(c).alias(c) for c in label_cols))
    )
    with scratch_scope(), short_lived_shuffles(documents.sparkSession):
        sample = materialize(
            deduplicated.withColumns(
                {"key": F.xxhash64("text"), "fold": F.pmod(F.hash("text"), num_folds)}
            )
        )
        selected_features = _select_features(sample, label_cols, num_folds)
        features = np.unique(
            np.concatenate([np.empty(0, np.int64), *selected_features.values()])
        )

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                matrix = _build_feature_matrix(batch["text"], features)
                offsets = np.searchsorted(matrix.rows, np.arange(len(batch) + 1))
                yield batch.drop_columns("text").append_column(
                    "present", to_list_array(offsets, matrix.columns.astype(np.int32))
                )

        schema = (
            sample.drop("text")
            .withColumn("present", F.lit(None).cast("array<int>"))
            .schema
        )
        examples = sample.mapInArrow(featurize, schema).toArrow().sort_by("key")

    feature_lists = examples["present"].combine_chunks()
    row_indices = offsets_to_parent_indices(
        counts_to_offsets(feature_lists.value_lengths().to_numpy())
    )
    feature_matrix = SparseBinaryMatrix(
        row_indices, feature_lists.flatten().to_numpy(), (len(examples), len(features))
    )
    targets = np.array([examples[name].fill_null(-1).to_numpy() for name in label_cols])
    selected_indices = {
        key: np.searchsorted(features, hashes)
        for key, hashes in selected_features.items()
    }
    weights, biases = _fit_chain_classifiers(
        feature_matrix,
        targets,
        examples["fold"].to_numpy(),
        num_folds,
        selected_indices,
    )
    is_used = weights[:, len(label_cols) :].any(axis=0)
    return ToxicityChain(
        tuple(categories),
        features[is_used],
        weights[:, np.append([True] * len(label_cols), is_used)],
        biases,
    )


def score_toxicity(
    documents: DataFrame, chain: ToxicityChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return doc_id, ``is_toxic`` and a ``<category>_probability`` column for every category in the chain.

    A text is toxic if the last category's probability is strictly above ``threshold``. Texts are not truncated,
    and null or blank texts have probability 0. Every input row is scored, including rows with a null or duplicate
    id. Other input columns are ignored.
    """
    scored = texts(documents).select(
        "doc_id", _predict_probabilities(chain, F.col("text")).alias("all")
    )
    prob_cols = [
        F.col("all")[i].alias(f"{name}_probability")
        for i, name in enumerate(chain.categories)
    ]
    return scored.select(
        "doc_id",
        (F.element_at("all", -1) > threshold).alias("is_toxic"),
        *reversed(prob_cols),
    )


def drop_toxic(
    documents: DataFrame, chain: ToxicityChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic. Keeps all columns and does not shuffle."""
    return documents.where(
        F.element_at(_predict_probabilities(chain, sanitize_utf8()), -1) <= threshold
    )


def _predict_probabilities(chain: ToxicityChain, text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def predict(text_array: pa.Array) -> pa.Array:
        probs = []
        for batch in split_batches([pa.record_batch({"text": text_array})]):
            probs.extend(
                chain.probabilities(
                    _build_feature_matrix(batch["text"], chain.features)
                )
            )
        return pa.array(probs, pa.list_(pa.float64()))

    return F.when(text.rlike(r"\S"), predict(text)).otherwise(
        F.array_repeat(F.lit(0.0), len(chain.categories))
    )


def _iter_feature_hashes(
    text_array: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the flattened hashes of all texts and the per-text offsets into them."""
    words = split_lowercase_words(text_array)
    punctuation = split_words(text_array, PUNCTUATION)
    yield word_hashes(words).view(np.int64), words.firsts
    for length in STEM_BYTES:
        long_word_indices = np.flatnonzero(words.lengths > length)
        stems = words._replace(
            starts=words.starts[long_word_indices],
            lengths=words.lengths[long_word_indices],
        )
        yield ~word_hashes(stems, length).view(np.int64), np.searchsorted(
            long_word_indices, words.firsts
        )
    yield word_hashes(punctuation, 3).view(np.int64), punctuation.firsts


def _build_feature_matrix(
    text_array: pa.Array, features: np.ndarray
) -> SparseBinaryMatrix:
    flat_indices = []
    for hashes, offsets in _iter_feature_hashes(text_array):
        feature_indices = lookup_indices(hashes, features)
        matches = np.flatnonzero(feature_indices >= 0)
        flat_indices.append(
            (np.searchsorted(offsets, matches, "right") - 1) * len(features)
            + feature_indices[matches]
        )
    return SparseBinaryMatrix(
        *np.divmod(np.unique(np.concatenate(flat_indices)), len(features)),
        (len(text_array), len(features)),
    )


def _select_features(
    sample: DataFrame, label_cols: Sequence[str], num_folds: int
) -> dict[tuple, np.ndarray]:
    """Return all features significantly associated with each stage's positive class, by descending G statistic.

    The result is keyed by (stage, held-out fold), where a fold of ``num_folds`` means that none is held out.
    """

    def explode_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for hashes, offsets in _iter_feature_hashes(batch["text"]):
                row_indices, features, _ = count_per_text(hashes, offsets)
                yield batch.drop_columns("text").take(row_indices).append_column(
                    "feature", pa.array(features)
                )

    def count_col_name(stage: int, label: int, fold: int) -> str:
        return f"texts_{stage}_{label}_{fold}"

    count_exprs = [
        F.count_if((F.col(name) == label) & (F.col("fold") == fold)).alias(
            count_col_name(stage, label, fold)
        )
        for stage, name in enumerate(label_cols)
        for label in (0, 1)
        for fold in range(num_folds)
    ]
    totals = sample.agg(*count_exprs).first()

    def build_g_test(stage: int, held_out: int) -> Column:
        cols_by_class = [
            [
                count_col_name(stage, label, fold)
                for fold in range(num_folds)
                if fold != held_out
            ]
            for label in (1, 0)
        ]
        score = _g_statistic(
            *(sum(map(F.col, cols)) for cols in cols_by_class),
            *(sum(totals[c] for c in cols) for cols in cols_by_class),
        )
        return F.struct(
            F.lit(stage).alias("link"),
            F.lit(held_out).alias("left_out"),
            score.alias("evidence"),
        )

    examples = sample.drop("key")
    schema = (
        examples.drop("text").withColumn("feature", F.lit(None).cast("long")).schema
    )
    counts = (
        examples.mapInArrow(explode_features, schema)
        .groupBy("feature")
        .agg(*count_exprs, F.count("*").alias("texts"))
    )
    g_tests = F.array(
        *(
            build_g_test(stage, held_out)
            for stage in range(len(label_cols))
            for held_out in range(num_folds + 1)
        )
    )
    significant = (
        counts.where("texts > 1")
        .select("feature", F.inline(g_tests))
        .where(F.col("evidence") >= _MIN_G_STATISTIC)
    )
    ranked = (
        significant.toArrow()
        .sort_by([("evidence", "descending"), ("feature", "ascending")])
        .to_pandas()
    )
    return {
        key: group.to_numpy()
        for key, group in ranked.groupby(["link", "left_out"])["feature"]
    }


def _g_statistic(
    pos_count: Column, neg_count: Column, pos_total: int, neg_total: int
) -> Column:
    """Return a feature's likelihood-ratio (G) statistic, or null unless its rate is higher among positives."""

    def log_likelihood(pos: Column, neg: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (pos + neg))).otherwise(0.0)
            for count in (pos, neg)
        )

    split_log_likelihood = log_likelihood(pos_count, neg_count) + log_likelihood(
        pos_total - pos_count, neg_total - neg_count
    )
    gain = split_log_likelihood - log_likelihood(F.lit(pos_total), F.lit(neg_total))
    return F.when(pos_count * neg_total > neg_count * pos_total, 2 * gain)


def _fit_chain_classifiers(
    feature_matrix: SparseBinaryMatrix | np.ndarray,
    targets: np.ndarray,
    fold_ids: np.ndarray,
    num_folds: int,
    selected_indices: dict[tuple, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    num_labels = len(targets)
    weights = np.zeros((num_labels, num_labels + feature_matrix.shape[1]))
    biases = np.zeros(num_labels)
    out_of_fold = np.zeros((len(fold_ids), num_labels), np.float32)
    ones = np.ones(len(fold_ids), np.float32)
    row_indices, feature_indices = feature_matrix.nonzero()
    end_offsets = np.cumsum(
        np.bincount(feature_indices, minlength=feature_matrix.shape[1])
    )
    rows_by_feature = np.split(
        row_indices[np.argsort(feature_indices, kind="stable")], end_offsets[:-1]
    )
    for stage, labels in enumerate(targets):
        for held_out in range(num_folds + 1) if stage < num_labels - 1 else [num_folds]:
            stage_features = selected_indices.get((stage, held_out), np.empty(0, int))
            train_mask = (labels >= 0) & (fold_ids != held_out)
            train_positions = np.cumsum(train_mask) - 1
            columns = [
                (rows := np.flatnonzero(column), column[rows])
                for column in out_of_fold[train_mask, :stage].T
            ]
            for feature in stage_features:
                rows = train_positions[
                    rows_by_feature[feature][train_mask[rows_by_feature[feature]]]
                ]
                columns.append((rows, ones[: len(rows)]))
            if labels[train_mask].any():
                coefficients, bias = fit_logistic(
                    columns, labels[train_mask], stage, _L1, _L2
                )
            else:
                coefficients, bias = np.zeros(len(columns)), -20.0
            margins = out_of_fold[:, :stage] @ coefficients[:stage] + bias
            for feature, weight in zip(
                stage_features, coefficients[stage:], strict=True
            ):
                margins[rows_by_feature[feature]] += weight
            out_of_fold[fold_ids == held_out, stage] = sigmoid(
                margins[fold_ids == held_out]
            )
        (
            weights[stage, np.append(np.arange(stage), num_labels + stage_features)],
            biases[stage],
        ) = (coefficients, bias)
    return weights, biases
