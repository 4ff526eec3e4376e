import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import queries, wand, words
from shelfrank.llm.search import SearchIndex, build_index, search
from shelfrank.sources.tables import read_table
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import assert_same_rows, rows


def brute_force_bm25(doc_rows, query_rows, k):
    term_freqs_by_doc = {
        doc_id: Counter(re.findall(r"[^\W_]+", (text or "").lower()))
        for doc_id, text in doc_rows
    }
    doc_freqs = Counter(
        term for term_freqs in term_freqs_by_doc.values() for term in term_freqs
    )
    idf = {
        term: math.log(1 + (len(term_freqs_by_doc) - doc_freq + 0.5) / (doc_freq + 0.5))
        for term, doc_freq in doc_freqs.items()
    }
    avg_doc_length = sum(
        term_freqs.total() for term_freqs in term_freqs_by_doc.values()
    ) / len(term_freqs_by_doc)
    for query_id, text in query_rows:
        query_terms, scored_docs = set(re.findall(r"[^\W_]+", (text or "").lower())), []
        for doc_id, term_freqs in term_freqs_by_doc.items():
            length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / avg_doc_length)
            term_scores = [
                idf[term] * term_freqs[term] * 2.2 / (term_freqs[term] + length_norm)
                for term in query_terms & term_freqs.keys()
            ]
            scored_docs += (
                [
                    (
                        -sum(round(term_score * 2**24) for term_score in term_scores)
                        / 2**24,
                        doc_id,
                    )
                ]
                if term_scores
                else []
            )
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(sorted(scored_docs)[:k], 1)
        )


def make_queries(spark, query_rows):
    return with_clashing_columns(documents(spark, query_rows)).withColumnRenamed(
        "doc_id", "query_id"
    )


@pytest.mark.parametrize("partitions, block_terms", [(1, 10**6), (9, 150)])
def test_search_matches_brute_force_regardless_of_sharding(
    spark, tmp_path, partitions, block_terms
):
    rng = Random(1)
    texts = [random_text(rng, rng.randint(1, 80)) for _ in range(2500)]
    texts = list(
        enumerate(
            [
                *texts,
                *[texts[7]] * 1200,
                None,
                "",
                "?!",
                random_text(rng, 200_000),
                "Ünïcode — WORDS",
            ]
        )
    )
    query_rows = [
        *((n, random_text(rng, 1 + n % 4)) for n in range(100, 130)),
        *texts[5:9],
        *texts[-5:],
        (99, "unheard"),
    ]
    build_index(
        with_clashing_columns(documents(spark, texts)).repartition(partitions)
    ).save(str(tmp_path))
    result_df = search(
        SearchIndex.load(spark, str(tmp_path)),
        make_queries(spark, query_rows),
        k=7,
        block_terms=block_terms,
    )
    assert_same_rows(rows(result_df), brute_force_bm25(texts, query_rows, 7))


def test_bm25_search_query_matches_brute_force(spark, data_dir):
    texts = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = brute_force_bm25(texts, [row for row in texts if row[0] % 50 == 0], 10)
    assert_same_rows(rows(queries.bm25_search(spark, data_dir)), expected)


def test_top_k_search_prunes_most_documents():
    rng = Random(2)
    batch = pa.record_batch(
        {"doc_id": range(20_000), "text": [random_text(rng, 40) for _ in range(20_000)]}
    )
    [shard] = wand.build_shards(words.split_batches([batch]), 10**7)
    vocabulary = words.word_hashes(
        words.split_lowercase_words(pa.array(["qb qc qd qbbb"]))
    ).view(np.int64)
    searcher = wand.ShardSearcher(
        shard.to_struct_array()[0],
        vocabulary,
        np.array([0.1, 0.2, 0.3, 3]),
        40,
        1.2,
        0.75,
    )
    all_matches, _ = searcher.top(np.arange(4), 20_000, 1)
    searcher.fully_scored = 0
    assert searcher.top(np.arange(4), 10, 1)[0].tolist() == all_matches[:10].tolist()
    assert searcher.fully_scored < len(all_matches) / 20


def test_splits_large_partition_into_multiple_shards():
    batches = [pa.record_batch({"doc_id": [n], "text": ["a b c"]}) for n in range(5)]
    assert [
        shard["documents"][0].as_py() for shard in wand.build_shards(batches, 6)
    ] == [2, 2, 1]


def test_handles_empty_input_and_null_or_duplicate_ids(spark):
    edge_case_rows = [(1, "a b"), (1, "a b"), (None, "a"), (2, "c")]
    index = build_index(documents(spark, edge_case_rows))
    assert rows(
        search(index, make_queries(spark, edge_case_rows)), "query_id", "rank", "doc_id"
    ) == [(1, 1, 1), (2, 1, 2)]
    assert rows(search(index, make_queries(spark, []))) == []
    assert (
        rows(
            search(
                build_index(documents(spark, [])), make_queries(spark, edge_case_rows)
            )
        )
        == []
    )
    assert (
        rows(
            search(
                build_index(documents(spark, [None, ""])),
                make_queries(spark, edge_case_rows),
            )
        )
        == []
    )


def test_document_length_queries_fully_score_few_documents():
    rng = np.random.default_rng(0)
    doc_lengths = rng.lognormal(5, 0.7, 3000).astype(int) + 1
    texts = [
        " ".join(
            f"w{word_id}" for word_id in (30_000 ** rng.random(length)).astype(int)
        )
        for length in doc_lengths
    ]
    [shard] = wand.build_shards(
        words.split_batches([pa.record_batch({"doc_id": range(3000), "text": texts})]),
        10**7,
    )
    vocabulary, doc_freqs = (
        shard[name].values.to_numpy() for name in ("terms", "list_sizes")
    )
    idf = np.log1p((3000 - doc_freqs + 0.5) / (doc_freqs + 0.5))
    searcher = wand.ShardSearcher(
        shard.to_struct_array()[0], vocabulary, idf, doc_lengths.mean(), 1.2, 0.75
    )
    hashes_per_query = (
        words.word_hashes(words.split_lowercase_words(pa.array([text]))).view(np.int64)
        for text in texts[:200]
    )
    terms_per_query = [
        np.searchsorted(vocabulary, np.unique(hashes)) for hashes in hashes_per_query
    ]

    unbatched_results = [
        searcher.top(terms, 10, 1)[0].tolist() for terms in terms_per_query
    ]
    assert searcher.fully_scored < 100 * len(terms_per_query)
    assert [
        ids.tolist() for ids, _ in searcher.top_of_each(terms_per_query, 10, [1] * 200)
    ] == unbatched_results
    assert sum(unbatched_results[:3], []) == [
        row[2] for row in brute_force_bm25(enumerate(texts), enumerate(texts[:3]), 10)
    ]
