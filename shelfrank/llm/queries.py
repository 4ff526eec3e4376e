"""Corpus operators with their production settings, each exposed as ``query(spark, data_dir) -> DataFrame``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import (
    credentials,
    decontamination,
    jaccard,
    language,
    licenses,
    packing,
    search,
    tokens,
    toxicity,
    urls,
    warc,
)
from shelfrank.sources.tables import read_table
from shelfrank.sources.workspace import new_scratch_path

VOCABULARY = "word_bpe_49k.json"
URL_RULES = (
    urls.UrlRule("allow", "com", "/"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
)


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hits, including self-matches, for the text of each document whose ID is divisible by 50."""
    documents = read_table(spark, data_dir, "documents")
    queries_df = documents.filter(F.col("doc_id") % 50 == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search.search(search.build_index(documents), queries_df, k=10)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 4,096-token sequences, with a checksum of its token IDs."""
    pieces = packing.split_into_pieces(
        read_table(spark, data_dir, "documents"),
        tokens.resolve_vocabulary_path(VOCABULARY),
    )
    assigned_df = packing.assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return assigned_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document and their permitted use."""
    scanned_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.withColumns(
        {name: F.array_join(name, ",") for name in ("licenses", "sentence_ids")}
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document as toxic or not, with a probability per category."""
    return toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), fit_toxicity_chain(spark, data_dir)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are flagged ``held_out`` and not used in training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    predictions_df = language.identify_languages(
        documents, language.fit_language_model(documents.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind and by verdict, and list their spans as ``kind:start:end``."""
    documents = read_table(spark, data_dir, "documents")
    findings_df = credentials.findings_per_document(
        documents, credentials.find_secrets(documents)
    )

    def count_findings(field: str, value: str) -> Column:
        return (
            F.size(F.filter("findings", lambda x: x[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    base_findings = F.filter(
        "findings", lambda x: credentials.is_kind(x.kind, credentials.BASE_PATTERNS)
    )
    return findings_df.select(
        "doc_id",
        *(count_findings("kind", kind.name) for kind in credentials.BASE_PATTERNS),
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    documents = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.contamination_report(documents, leaks)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record's metadata and verification status."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    return warc.read_archives(spark, archive_dir).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
        F.col("error").isNull().alias("verified"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. URLs matched by a rule serve as labeled training data for the model."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labeled_df = urls.apply_rules(pages, URL_RULES).withColumnRenamed(
        "rule_verdict", "verdict"
    )
    return urls.filter_urls(pages, URL_RULES, urls.fit_url_model(labeled_df)).drop(
        "url"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return jaccard.similarity_groups(
        read_table(spark, data_dir, "documents"), words_per_shingle=4, threshold=0.85
    )


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ToxicityChain:
    """Fit a classifier chain on the two labeled categories: junk (quality 0), then toxic."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("junk"), "toxic"
    )
    return toxicity.fit_chain(
        read_table(spark, data_dir, "documents"), labels, ["junk", "toxic"]
    )
