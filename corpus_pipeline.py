"""Pipeline that cleans raw documents and packs them into training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the documents, labels and benchmark tables.
All stages but the last preserve the schema of ``docs``. Null and empty texts pass every filter and are packed as a
single end token. From the second stage on, rows with a null doc_id are dropped and rows are deduplicated by doc_id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import credentials, decontamination, jaccard, packing, toxicity
from shelfrank.llm.queries import VOCABULARY, fit_toxicity_chain
from shelfrank.llm.tokens import resolve_vocabulary_path
from shelfrank.session import build_session
from shelfrank.sources.tables import read_table, write_table
from shelfrank.sources.workspace import (
    ScratchTables,
    materialize,
    scratch_scope,
    short_lived_shuffles,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity chain on the labelled documents and drop the documents it rejects."""
    return toxicity.drop_toxic(docs, fit_toxicity_chain(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard.drop_near_duplicates(docs, words_per_shingle=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely live credentials and update n_chars. Widely copied examples and all documents are kept."""
    return credentials.redact(
        docs, credentials.find_secrets(docs), length_column="n_chars"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4,096-token sequence."""
    packed = packing.pack_documents(
        docs, resolve_vocabulary_path(VOCABULARY)
    ).withColumn("ids_crc32", F.crc32("ids"))
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table.

    Each stage's output is materialized in the shared directory and deleted once the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_tables = ScratchTables()
    for _, stage in STAGES:
        stage_tables = ScratchTables()
        with stage_tables.collecting(), scratch_scope(), short_lived_shuffles(spark):
            docs = materialize(stage(spark, docs, sf_dir), outlive_scope=True)
        previous_tables.remove()
        previous_tables = stage_tables
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the location of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="where the table sequences is written"
    )
    options = parser.parse_args()
    pieces = run(build_session("shelfrank corpus pipeline"), options.data)
    write_table(packing.assemble_sequences(pieces), options.output, "sequences")
