"""End-to-end tests for the corpus pipeline. The abusive word and the credential are synthetic."""

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfrank.llm import queries, tokens
from shelfrank.sources.tables import read_table, create_local_dataframe, write_table
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import rows

CLEAN_TEXTS = [random_text(Random(seed), 80) for seed in range(100)]
BENCHMARK_ITEM = random_text(Random(-1000), 30)
TOXIC_DOCS = {100 + n: f"{random_text(Random(100 + n), 30)} grumbo" for n in range(30)}
DIRTY_DOCS = {
    200: CLEAN_TEXTS[0],
    201: CLEAN_TEXTS[1] + " qz",
    202: f"qz {BENCHMARK_ITEM}",
    203: "the password=Zx81-kQp",
    204: None,
    205: "",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    docs_df = documents(
        spark,
        [
            *enumerate(CLEAN_TEXTS),
            *TOXIC_DOCS.items(),
            *DIRTY_DOCS.items(),
            (5, CLEAN_TEXTS[5]),
            (None, "qb"),
        ],
    )
    write_table(with_clashing_columns(docs_df), corpus_dir, "documents")
    labels = [(doc_id, 1, int(doc_id in TOXIC_DOCS)) for doc_id in range(120)]
    write_table(
        create_local_dataframe(spark, labels, "doc_id long, quality int, toxic int"),
        corpus_dir,
        "labels",
    )
    write_table(
        create_local_dataframe(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
        corpus_dir,
        "benchmark",
    )
    return corpus_dir


def test_pipeline_applies_all_stages_and_packs_clean_documents_intact(spark, folder):
    tokenizer = Tokenizer.from_file(tokens.resolve_vocabulary_path(queries.VOCABULARY))
    expected_texts = dict(enumerate(CLEAN_TEXTS)) | {
        203: "the password=[SECRET]",
        204: "",
        205: "",
    }
    packed_rows = rows(corpus_pipeline.run(spark, folder), "doc_id", "ids")
    assert [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, ids in packed_rows
    ] == [
        (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, 2])
        for doc_id, text in expected_texts.items()
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_schema_on_empty_input(spark, folder, name, stage):
    empty_df = (
        read_table(spark, folder, "documents")
        .select("text", "score", "doc_id", "source")
        .limit(0)
    )
    result_df = stage(spark, empty_df, folder)
    assert result_df.isEmpty()
    assert name == "packing" or result_df.dtypes == empty_df.dtypes
