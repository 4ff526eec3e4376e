"""Hierarchical language identification: one-vs-rest for the family, then one-vs-one among its languages.

Related languages share most of their n-grams. Unlike a flat model over all languages, a classifier trained on
just two of them can concentrate its weights on the few n-grams that distinguish them.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.corpus import texts, sample_training_documents
from shelfrank.llm.linear import fit_svm, sigmoid
from shelfrank.llm.words import (
    replace_unicode_symbols,
    count_per_text,
    to_list_array,
    split_batches,
    concat_text_bytes,
)

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 4000
MAX_CLASSIFIERS = 1000

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "romance": "ca es fr gl it la oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk ky tk tr tt uz".split(),
    "indo-aryan": "bn gu hi mr ne pa ur".split(),
    "iranian": "fa ku ps tg".split(),
    "semitic": "am ar he mt".split(),
    "austronesian": "id jv ms su tl".split(),
}

_NGRAM_LENGTHS = (1, 2, 3, 4)
_HASH_BITS = 14
_NUM_FEATURES = len(_NGRAM_LENGTHS) << _HASH_BITS
_LETTER_BYTE_MAP = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)
# Maps an SVM margin of 1 to a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0


class LanguageModel(NamedTuple):
    """Per-family languages, one-vs-rest SVM weights, and one-vs-one SVM weights for each pair of its languages."""

    families: list[str]
    languages: list[list[str]]
    family_machines: list[np.ndarray]
    duel_machines: list[list[np.ndarray]]


def fit_language_model(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_rows: int = MAX_TRAINING_ROWS,
    cost: float = 1.0,
) -> LanguageModel:
    """Train on the text and lang of at most ``max_rows`` documents, balanced by language as far as the data allows.

    Each sampled text is augmented with a short excerpt so that the classifiers can handle texts of a few words.
    Rows with a null doc_id or lang, or with no letters, are excluded from training.
    """
    labels = documents.select("doc_id", F.col("lang").cast("string")).dropna()
    sample = sample_training_documents(documents, labels, max_rows, balance="lang")
    excerpt = F.substring(
        "text",
        (F.length("text") / 2).cast("int"),
        8 + F.pmod(F.hash("text"), F.lit(72)),
    )
    examples = sample.select(
        "lang", F.explode(F.array("text", excerpt)).alias("text")
    ).filter(r"text RLIKE '\\pL'")

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_indices, features, values = _extract_ngram_features(batch["text"])
            order = np.argsort(row_indices, kind="stable")
            offsets = np.searchsorted(row_indices[order], np.arange(len(batch) + 1))
            columns = [
                batch["key"],
                batch["lang"],
                to_list_array(offsets, features[order]),
                to_list_array(offsets, values[order]),
            ]
            yield pa.record_batch(columns, ["key", "lang", "features", "values"])

    schema = "key long, lang string, features array<int>, values array<float>"
    table = (
        examples.withColumn("key", F.xxhash64("text", "lang"))
        .mapInArrow(featurize, schema)
        .toArrow()
    )
    order = pc.sort_indices(table["key"]).to_pylist()
    vectors = [
        (table["features"][i].values.to_numpy(), table["values"][i].values.to_numpy())
        for i in order
    ]
    targets = np.array(table["lang"].to_pylist(), object)[order]

    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family = defaultdict(list)
    for language in sorted(set(targets)):
        languages_by_family[family_by_language.get(language, language)].append(language)
    if (
        sum(
            1 + len(members) * (len(members) - 1) // 2
            for members in languages_by_family.values()
        )
        > MAX_CLASSIFIERS
    ):
        raise ValueError(
            f"These languages need more than {MAX_CLASSIFIERS} machines; split the largest families."
        )

    def fit_classifier(
        positive_labels: Sequence[str], negative_labels: Sequence[str]
    ) -> np.ndarray:
        indices = np.flatnonzero(np.isin(targets, [*positive_labels, *negative_labels]))
        return fit_svm(
            [vectors[i] for i in indices],
            np.where(np.isin(targets[indices], positive_labels), 1, -1),
            _NUM_FEATURES,
            cost,
        )

    return LanguageModel(
        list(languages_by_family),
        list(languages_by_family.values()),
        [
            fit_classifier(members, sorted(set(targets) - set(members)))
            for members in languages_by_family.values()
        ],
        [
            [
                fit_classifier([positive], [negative])
                for positive, negative in combinations(members, 2)
            ]
            for members in languages_by_family.values()
        ],
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred, score and family for each row, predicted solely from its full text.

    The prediction is the language with the most one-vs-one votes in the top-scoring family; ties are broken by
    the larger sum of margins, then by name. The score is an uncalibrated confidence from 0 to 1 that decreases
    with the smallest decision margin at each stage. Null texts and texts with no letters get ``und`` with score 0,
    as do all texts if the model is empty. Every input row produces an output row, even with a null or duplicate
    ID, and other columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            languages, scores, families = _predict(
                LanguageModel(*broadcast_model.value), batch["text"]
            )
            columns = [
                batch["doc_id"],
                pa.array(languages, pa.string()),
                scores,
                pa.array(families, pa.string()),
            ]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score", "family"])

    return texts(documents).mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double, family string"
    )


def _extract_ngram_features(
    column: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, feature indices and values for the hashed byte n-grams of each text's letters.

    Values are square roots of relative frequencies, so each text's vector has unit L2 norm.
    """
    data, offsets = concat_text_bytes(
        pc.utf8_lower(replace_unicode_symbols(column)), gap=max(_NGRAM_LENGTHS) - 1
    )
    four_grams = np.ndarray(
        offsets[-1], "<u4", _LETTER_BYTE_MAP.take(data), strides=(1,)
    ).copy()
    ngram_counts = []
    for index, length in enumerate(_NGRAM_LENGTHS):
        hashes = (
            (four_grams & np.uint32((1 << 8 * length) - 1)) * np.uint32(0x9E3779B1)
        ) >> (32 - _HASH_BITS)
        ngram_counts.append(
            count_per_text(hashes.view(np.int32) + (index << _HASH_BITS), offsets)
        )
    row_indices, features, counts = map(np.concatenate, zip(*ngram_counts))
    totals = np.diff(offsets).astype(np.float32) * len(_NGRAM_LENGTHS)
    return (
        row_indices,
        features,
        np.sqrt(counts.astype(np.float32) / totals[row_indices]),
    )


def _predict(
    model: LanguageModel, column: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    num_rows = len(column)
    languages = np.full(num_rows, UNDETERMINED, object)
    scores = np.zeros(num_rows)
    families = np.full(num_rows, None)
    if not model.families:
        return languages, scores, families
    row_indices, features, values = _extract_ngram_features(column)
    margins = np.array(
        [
            np.bincount(row_indices, weights.take(features) * values, num_rows)
            for weights in model.family_machines
        ]
    )
    has_letter = pc.match_substring_regex(column, r"\pL").to_numpy(zero_copy_only=False)
    sorted_margins = np.sort(margins, axis=0)
    family_margin = (
        (sorted_margins[-1] - sorted_margins[-2]) / 2
        if len(sorted_margins) > 1
        else np.full(num_rows, np.inf)
    )

    for family_index, (family, members, classifiers) in enumerate(
        zip(model.families, model.languages, model.duel_machines)
    ):
        in_family = has_letter & (margins.argmax(axis=0) == family_index)
        selected = np.flatnonzero(in_family[row_indices])
        family_rows = row_indices[selected]
        family_features = features[selected]
        family_values = values[selected]
        pair_margins = np.zeros((in_family.sum(), len(members), len(members)))
        for (i, j), weights in zip(combinations(range(len(members)), 2), classifiers):
            pair_margins[:, i, j] = np.bincount(
                family_rows, weights.take(family_features) * family_values, num_rows
            )[in_family]
            pair_margins[:, j, i] = -pair_margins[:, i, j]
        predictions = (
            (pair_margins > 0).sum(axis=2) + sigmoid(pair_margins.mean(axis=2))
        ).argmax(axis=1)
        min_pair_margin = (pair_margins + np.diag(np.full(len(members), np.inf)))[
            np.arange(len(pair_margins)), predictions
        ].min(axis=1)
        languages[in_family], families[in_family] = (
            np.array(members, object)[predictions],
            family,
        )
        scores[in_family] = sigmoid(
            _CONFIDENCE_SLOPE * family_margin[in_family]
        ) * sigmoid(_CONFIDENCE_SLOPE * min_pair_margin)
    return languages, scores, families
