"""Secret detection and redaction, using ownership counts to distinguish live credentials from copied examples.

A real credential belongs to one owner. A value that appears under many owners is a documentation example, a test
fixture or a default, regardless of its entropy.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.corpus import arrow_schema_from_ddl, deduplicate_by_id, sanitize_utf8
from shelfrank.llm.words import split_batches
from shelfrank.operators.skew import join_dimension
from shelfrank.sources.workspace import materialize


class SecretPattern(NamedTuple):
    """A secret detection rule. The value is the capture group (or the whole match) and must match ``shape``."""

    name: str
    pattern: str
    shape: str = ""


# Matches of these patterns are always reported, regardless of verdict.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        ".{6}",
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
# Matches of these patterns are reported only when classified as live.
CANDIDATE_PATTERNS = (
    SecretPattern(
        "vendor",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza|npm_|hf_)[A-Za-z0-9_-]{20,}",
    ),
    SecretPattern(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"
    ),
    SecretPattern("bearer", r"\bBearer +([A-Za-z0-9+/_.=-]{20,})"),
    SecretPattern("url_password", r"://[A-Za-z0-9._%-]+:([A-Za-z0-9!$%&*+._=~-]{6,})@"),
    SecretPattern(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\r\n ]{32,})-----END [A-Z ]*KEY-----",
    ),
    # Atomic groups prevent backtracking, so the shape check runs in linear time on tokens of any length.
    SecretPattern(
        "random",
        r"\b[A-Za-z0-9]{32,}\b",
        r"(?=(?>.*?[a-z][A-Z]){3})(?=(?>.*?[0-9][A-Za-z]){3})",
    ),
)
SECRET_PATTERNS = BASE_PATTERNS + CANDIDATE_PATTERNS

# Keywords that identify a value as a placeholder.
_PLACEHOLDER = re.compile(
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxxx|^password$"
)
_MIN_BITS_PER_CHARACTER = 2.0
_CANDIDATE_SCHEMA = (
    "doc_id long, owner string, repository string, kind string, start long, end long, value_start long, "
    "value_end long, secret_hash string, plausible boolean"
)


def find_secrets(
    documents: DataFrame,
    owner_column: str = "source",
    repository_column: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 20,
) -> DataFrame:
    """Return one row per finding: doc_id, kind, start, end, value_start, value_end, secret_hash, owners, repositories
    and verdict. Offsets are in code points and end-exclusive. The plaintext secret never leaves the scanning task.

    The verdict is ``example`` if the value occurs under at least ``example_owners`` owners, or under multiple
    owners in at least ``example_repositories`` repositories. Otherwise it is ``live``, or ``placeholder`` if the
    value has low entropy or contains a placeholder keyword. Repetition under a single owner never makes it an example.

    Null texts have no findings. Null owners count as one owner, and an owner's null repositories as one repository.
    Rows with a null doc_id are dropped and the rest are deduplicated by doc_id.
    """
    ownership_columns = [
        F.col(owner_column).cast("string").alias("owner"),
        F.col(repository_column).cast("string").alias("repository"),
    ]
    unique_docs = deduplicate_by_id(
        documents.select(
            F.col("doc_id").cast("long"), sanitize_utf8(), *ownership_columns
        )
    )
    schema = arrow_schema_from_ddl(_CANDIDATE_SCHEMA)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        combined_pattern = "|".join(rule.pattern for rule in SECRET_PATTERNS)
        for batch in split_batches(batches):
            matched_rows = batch.filter(
                pc.match_substring_regex(batch["text"], combined_pattern)
            ).to_pylist()
            yield pa.RecordBatch.from_pylist(
                [
                    row | match
                    for row in matched_rows
                    for match in _iter_secret_matches(row["text"])
                ],
                schema,
            )

    candidates = materialize(unique_docs.mapInArrow(scan_partition, _CANDIDATE_SCHEMA))
    # Aggregate in stages to limit skew: a hot value (say, in a third of all documents) is spread by repository first.
    per_owner = (
        candidates.select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
    )
    agg_exprs = F.count("*").alias("owners"), F.sum("count").alias("repositories")
    ownership_counts = per_owner.count().groupBy("secret_hash").agg(*agg_exprs)

    owner_count = F.col("owners")
    is_example = (owner_count >= example_owners) | (
        (owner_count > 1) & (F.col("repositories") >= example_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("plausible"), "live")
        .otherwise("placeholder")
    )
    findings = join_dimension(
        candidates.drop("owner", "repository"), ownership_counts, "secret_hash", "inner"
    )
    findings = findings.withColumn("verdict", verdict).drop("plausible")
    return findings.filter(
        is_kind(F.col("kind"), BASE_PATTERNS) | (F.col("verdict") == "live")
    )


def findings_per_document(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Collect ``findings`` (start, kind, end, verdict) for every doc_id, sorted by start, then ``SECRET_PATTERNS`` order."""
    pattern_order = F.array_position(
        F.lit([rule.name for rule in SECRET_PATTERNS]), F.col("kind")
    ).alias("order")
    sorted_findings = F.array_sort(
        F.collect_list(F.struct("start", pattern_order, "kind", "end", "verdict"))
    )
    findings_by_doc = findings.groupBy("doc_id").agg(
        F.transform(sorted_findings, lambda x: x.dropFields("order")).alias("findings")
    )
    doc_ids = documents.select(F.col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(findings_by_doc, "doc_id", "left").withColumn(
        "findings", F.coalesce("findings", F.array())
    )


def redact(
    documents: DataFrame,
    findings: DataFrame,
    replacement: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace the value of every live finding with ``replacement``, merging overlapping spans.

    ``length_column``, if present, is updated for redacted texts. All other values are unchanged.
    As in ``find_secrets``, rows with a null doc_id are dropped and the rest are deduplicated by doc_id.
    """
    live_by_doc = findings.filter(F.col("verdict") == "live").groupBy("doc_id")
    spans_df = live_by_doc.agg(
        F.array_sort(F.collect_set(F.struct("value_start", "value_end"))).alias("spans")
    )

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
        return pa.array(
            [
                _mask_spans(text, spans, replacement) if spans else None
                for text, spans in pairs
            ],
            pa.string(),
        )

    joined_df = (
        deduplicate_by_id(documents)
        .select("doc_id", F.struct("*").alias("row"))
        .join(spans_df, "doc_id", "left")
    )
    text_to_mask = F.when(F.col("spans").isNotNull(), F.make_valid_utf8("row.text"))
    redacted_row = F.col("row").withField("text", F.col("masked"))
    if length_column in documents.columns:
        redacted_row = redacted_row.withField(
            length_column,
            F.length("masked").cast(documents.schema[length_column].dataType),
        )
    output_row = F.when(F.col("masked").isNull(), F.col("row")).otherwise(redacted_row)
    return (
        joined_df.withColumn("masked", mask_texts(text_to_mask, "spans"))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def is_kind(kind: Column, rules: Sequence[SecretPattern]) -> Column:
    return kind.isin([rule.name for rule in rules])


def _iter_secret_matches(text: str) -> Iterator[dict[str, Any]]:
    for rule in SECRET_PATTERNS:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            value = match[match.re.groups]
            if re.match(rule.shape, value):
                yield {
                    "kind": rule.name,
                    "start": match.start(),
                    "end": match.end(),
                    "value_start": match.start(match.re.groups),
                    "value_end": match.end(match.re.groups),
                    "secret_hash": hashlib.sha256(
                        "".join(value.split()).rstrip(".").encode()
                    ).hexdigest(),
                    "plausible": _entropy(value) >= _MIN_BITS_PER_CHARACTER
                    and not _PLACEHOLDER.search(value),
                }


def _entropy(value: str) -> float:
    return -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )


def _mask_spans(text: str, spans: Sequence[dict[str, int]], replacement: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["value_start"] >= cursor:
            parts += [text[cursor : span["value_start"]], replacement]
        cursor = max(cursor, span["value_end"])
    return "".join(parts) + text[cursor:]
