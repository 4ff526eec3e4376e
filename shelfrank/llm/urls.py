"""Classify URLs with host and path rules, falling back to logistic regression on character n-grams.

Parsing, training and scoring all use built-in Spark expressions. Scoring is a single projection with no shuffle.
"""

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.planning import with_optimizer_barrier
from shelfrank.sources.workspace import materialize, scratch_scope

NGRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 1 << 14
MAX_TRAINING_ROWS = 2000


class UrlRule(NamedTuple):
    """A verdict for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hashed n-gram."""

    weights: tuple[float, ...]
    bias: float

    def block_probability(self, ngrams: Column) -> Column:
        # The JSON is parsed once during plan optimization; a list literal would cost one JVM call per weight.
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        weight_sum = F.aggregate(
            ngrams, F.lit(0.0), lambda acc, ngram: acc + F.get(weights, ngram)
        )
        return 1 / (1 + F.exp(-(weight_sum * _ngram_feature_value(ngrams) + self.bias)))


def apply_rules(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add host, path, and the longest fitting ``rule`` (such as ``example.com/en/``) with its ``rule_verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A to Z in lower case, and the path
    from there to ``?``, ``#`` or the end. Both are empty for a null url or one without ``://``. Of equally long
    rules the one with the longer host wins, then the one listed first. Columns of these names are replaced.
    """
    url, pattern = (
        F.coalesce(F.col("url").cast("string"), F.lit("")),
        r"://([^/?#]*)([^?#]*)",
    )
    host = F.translate(
        F.regexp_extract(url, pattern, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = df.withColumns({"host": host, "path": F.regexp_extract(url, pattern, 2)})

    def match_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match, F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    )
    best_match = F.coalesce(
        *map(match_rule, sorted_rules), F.lit(None).cast("array<string>")
    )
    return parsed.withColumns({"rule": best_match[0], "rule_verdict": best_match[1]})


def fit_url_model(
    labelled: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    num_features: int = NUM_FEATURES,
    num_steps: int = 20,
    learning_rate: float = 0.3,
    l2_penalty: float = 1e-5,
) -> UrlModel:
    """Fit the model on up to ``max_rows`` rows of ``url`` and ``verdict`` (allow or block).

    Each step aggregates the log-loss gradient, collects at most one sum per parameter, and applies one Adam
    update. Rows are deduplicated, and rows with any other verdict are ignored. With no training rows, every URL
    gets probability 0.5 and is allowed.
    """
    valid_df = (
        labelled.select("url", "verdict")
        .filter(F.col("verdict").isin("allow", "block"))
        .distinct()
    )
    sample = valid_df.orderBy(F.xxhash64("url"), "url", "verdict").limit(max_rows)
    label = (F.col("verdict") == "block").cast("double").alias("label")
    # The bias is the last parameter.
    parameters, first_moments, second_moments = (
        [0.0] * (num_features + 1) for _ in range(3)
    )
    with scratch_scope():
        examples = materialize(
            apply_rules(sample, ()).select(
                label, _hash_ngrams(num_features).alias("grams")
            )
        )
        num_rows = examples.count()
        for step in range(1, num_steps + 1 if num_rows else 0):
            for feature, gradient_sum in _compute_gradient(
                examples, UrlModel(tuple(parameters[:-1]), parameters[-1])
            ).collect():
                gradient = gradient_sum / num_rows + l2_penalty * parameters[feature]
                first_moments[feature] = 0.9 * first_moments[feature] + 0.1 * gradient
                second_moments[feature] = (
                    0.99 * second_moments[feature] + 0.01 * gradient * gradient
                )
                denominator = (
                    math.sqrt(second_moments[feature] / (1 - 0.99**step))
                    + 0.1 / num_rows
                )
                parameters[feature] -= (
                    learning_rate
                    * first_moments[feature]
                    / (1 - 0.9**step)
                    / denominator
                )
    return UrlModel(tuple(parameters[:-1]), parameters[-1])


def filter_urls(
    df: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add host, path, rule, verdict and block_probability to every row, including duplicates.

    A matching rule determines the verdict. Otherwise it is ``block`` if the probability is strictly above
    ``threshold``. A url with no host or path is scored by the bias alone. Existing columns with these names are
    replaced.
    """
    with_rules = apply_rules(df.select(F.struct("*").alias("row"), "url"), rules)
    featurized = with_rules.withColumn(
        "grams", with_optimizer_barrier(_hash_ngrams(len(model.weights)))
    )
    scored = featurized.withColumn(
        "block_probability",
        with_optimizer_barrier(model.block_probability(F.col("grams"))),
    )
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    classified = scored.withColumn("verdict", F.coalesce("rule_verdict", model_verdict))
    added_cols = ["host", "path", "rule", "verdict", "block_probability"]
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in added_cols
    ]
    return classified.select(*passthrough_cols, *added_cols)


def _hash_ngrams(num_features: int) -> Column:
    """Return the feature indices of all host and path n-grams.

    Host and path are each padded with boundary markers and hashed in separate namespaces.
    """

    def hash_component(component: str, length: int) -> Column:
        padded = F.concat(F.lit("^"), F.lower(component), F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(component), ngram), F.lit(num_features)),
        )

    return F.concat(
        *(
            hash_component(component, length)
            for component in ("host", "path")
            for length in NGRAM_LENGTHS
        )
    )


def _ngram_feature_value(ngrams: Column) -> Column:
    """Return the per-n-gram feature value that gives long and short URLs roughly the same L2 norm."""
    return 1 / F.sqrt(F.greatest(F.size(ngrams), F.lit(1)))


def _compute_gradient(examples: DataFrame, model: UrlModel) -> DataFrame:
    bias_index = len(model.weights)
    ngrams = F.col("grams")
    errors = examples.withColumn(
        "error",
        with_optimizer_barrier(model.block_probability(ngrams) - F.col("label")),
    )
    terms = errors.select("error", _ngram_feature_value(ngrams).alias("value"), "grams")
    terms = terms.select(
        "error", "value", F.explode(F.array_append(ngrams, bias_index)).alias("feature")
    )
    value = F.when(F.col("feature") == bias_index, 1.0).otherwise(F.col("value"))
    return terms.groupBy("feature").agg(F.sum(F.col("error") * value))
