"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes its own partition, so texts and postings are never shuffled. Shards are scored with corpus-wide
document frequencies and average document length, which makes their scores comparable and the merge exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.corpus import deduplicate_by_id, texts
from shelfrank.llm.wand import SCORE_UNIT, SHARD_SCHEMA, ShardSearcher, build_shards
from shelfrank.llm.words import (
    count_per_text,
    split_lowercase_words,
    to_list_array,
    split_batches,
    word_hashes,
)
from shelfrank.operators.ordering import add_running_totals, top_n
from shelfrank.sources.tables import read_table, create_local_dataframe, write_table
from shelfrank.sources.workspace import materialize, scratch_scope

SHARD_POSTINGS = 4_000_000
BLOCK_TERMS = 2_000_000
WAVE_GROWTH_FACTOR = 6

_HIT_SCHEMA = "query_id long, doc_id long, points long"


@dataclass(frozen=True)
class SearchIndex:
    """Inverted index shards and the document frequency of each term."""

    shards: DataFrame
    terms: DataFrame

    def save(self, path: str) -> "SearchIndex":
        return SearchIndex(
            write_table(self.shards, path, "shards"),
            write_table(self.terms, path, "terms"),
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "SearchIndex":
        return SearchIndex(
            read_table(spark, path, "shards"), read_table(spark, path, "terms")
        )


def build_index(
    documents: DataFrame, postings_per_shard: int = SHARD_POSTINGS
) -> SearchIndex:
    """Build an inverted index of all words, where a word is a lowercased run of letters and digits.

    A null or empty text counts as a document of length 0. Rows with a null doc_id are dropped, the rest are
    deduplicated by doc_id, and other columns are ignored.
    """
    deduped_df = deduplicate_by_id(texts(documents))
    indexed_df = deduped_df.mapInArrow(
        lambda batches: build_shards(split_batches(batches), postings_per_shard),
        SHARD_SCHEMA,
    )
    shards = materialize(indexed_df.withColumn("part", F.spark_partition_id()))
    shard_terms_df = shards.select(F.inline(F.arrays_zip("terms", "list_sizes")))
    terms = shard_terms_df.groupBy(F.col("terms").alias("term")).agg(
        F.sum("list_sizes").alias("documents")
    )
    return SearchIndex(shards, materialize(terms))


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``k`` documents for each (query_id, text) row as query_id, rank, doc_id and score.

    A query is a set of terms of any size. Each term contributes ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b *
    length / mean length))``, with ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``, rounded to 24 fractional bits. Ties
    are broken by ascending doc_id. Only documents matching at least one term are returned, so a query with no terms
    yields no rows. Rows with a null query_id are dropped and the rest are deduplicated by query_id.

    Queries are broadcast in blocks of at most ``block_terms`` terms plus one query. Each block searches the shards in
    waves of increasing size, using the k-th best scores from earlier waves as pruning thresholds. Within a task, the
    thresholds are also carried from one shard to the next.
    """
    if k < 1 or not 0 <= k1 <= 8 or not 0 <= b <= 1:
        raise ValueError(
            "k must be positive, k1 between 0 and 8, and b between 0 and 1."
        )
    num_docs, num_words, max_partition = index.shards.agg(
        F.sum("documents"), F.sum("words"), F.max("part")
    ).first()
    results = [
        create_local_dataframe(queries.sparkSession, [], f"{_HIT_SCHEMA}, rank int")
    ]
    if num_words:
        blocks_df = _build_query_blocks(queries, block_terms)
        idf = F.log1p(
            (num_docs - F.col("documents") + 0.5) / (F.col("documents") + 0.5)
        )
        terms_df = (
            blocks_df.select("block", F.explode("terms").alias("term"))
            .distinct()
            .join(index.terms, "term", "left")
        )
        weights = terms_df.select("block", "term", F.zeroifnull(idf).alias("idf"))
        weights = materialize(weights.sortWithinPartitions("block"))
        for (block_id,) in sorted(weights.select("block").distinct().collect()):
            in_block = F.col("block") == block_id
            block_bc = _broadcast_block(
                blocks_df.filter(in_block), weights.filter(in_block)
            )
            results.append(
                _search_block(
                    index.shards,
                    max_partition,
                    block_bc,
                    k,
                    (num_words / num_docs, k1, b),
                )
            )
            block_bc.destroy()
    score = (F.col("points") * SCORE_UNIT).alias("score")
    return reduce(DataFrame.unionByName, results).select(
        "query_id", "rank", "doc_id", score
    )


def _build_query_blocks(queries: DataFrame, block_terms: int) -> DataFrame:
    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_lowercase_words(batch["text"])
            query_indices, terms, _ = count_per_text(
                word_hashes(words).view(np.int64), words.firsts
            )
            offsets = np.searchsorted(query_indices, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {"query_id": batch["query_id"], "terms": to_list_array(offsets, terms)}
            )

    deduped_df = deduplicate_by_id(texts(queries, "query_id"), "query_id")
    terms_df = materialize(
        deduped_df.mapInArrow(extract_terms, "query_id long, terms array<long>")
    )
    sizes_df = terms_df.select(
        "query_id",
        F.size("terms").alias("size"),
        (F.size("terms") > 0).alias("has_terms"),
    )
    totals_df = add_running_totals(
        sizes_df.filter("has_terms"),
        ["has_terms"],
        ["query_id"],
        {"reached": F.col("size")},
    )
    block_id = F.floor((F.col("reached") - F.col("size")) / block_terms).alias("block")
    return materialize(
        terms_df.join(
            totals_df.select("query_id", block_id), "query_id"
        ).sortWithinPartitions("block")
    )


def _broadcast_block(queries: DataFrame, weights: DataFrame) -> Broadcast:
    query_table = queries.toArrow().sort_by("query_id")
    idf_table = weights.toArrow().sort_by("term")
    terms = query_table["terms"].combine_chunks()
    vocabulary = idf_table["term"].to_numpy()
    block = {
        "ids": query_table["query_id"].to_numpy(),
        "offsets": terms.offsets.to_numpy(),
        "places": np.searchsorted(vocabulary, terms.values.to_numpy()).astype(np.int32),
        "vocabulary": vocabulary,
        "idf": idf_table["idf"].to_numpy(),
    }
    return queries.sparkSession.sparkContext.broadcast(block)


def _search_block(
    shards: DataFrame,
    max_partition: int,
    block_bc: Broadcast,
    k: int,
    bm25_params: tuple[float, ...],
) -> DataFrame:
    query_ids = block_bc.value["ids"]
    top_k_df = None
    thresholds = np.ones(len(query_ids), np.int64)
    wave_start = 0
    with scratch_scope():
        while True:
            wave_end = max(
                WAVE_GROWTH_FACTOR * (wave_start + 1),
                shards.sparkSession.sparkContext.defaultParallelism,
            )
            wave_shards = shards.filter(
                F.col("part").between(wave_start, wave_end - 1) & (F.col("words") > 0)
            )
            hits_df = _search_wave(
                wave_shards, block_bc, thresholds.copy(), k, bm25_params
            )
            hits_df = (
                hits_df
                if top_k_df is None
                else hits_df.unionByName(top_k_df.drop("rank"))
            )
            ranked_df = top_n(
                hits_df, ["query_id"], [F.desc("points"), "doc_id"], k, "rank"
            )
            if wave_end > max_partition:
                return materialize(ranked_df, outlive_scope=True)
            top_k_df, wave_start = materialize(ranked_df), wave_end
            kth_hits = top_k_df.filter(F.col("rank") == k).toArrow()
            thresholds[np.searchsorted(query_ids, kth_hits["query_id"].to_numpy())] = (
                kth_hits["points"].to_numpy()
            )


def _search_wave(
    shards: DataFrame,
    block_bc: Broadcast,
    thresholds: np.ndarray,
    k: int,
    bm25_params: tuple[float, ...],
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = block_bc.value
        queries = np.split(block["places"], block["offsets"][1:-1])
        local_thresholds = thresholds.copy()
        top_scores = [np.empty(0, np.int64)] * len(queries)
        for batch in batches:
            for shard in batch.to_struct_array():
                searcher = ShardSearcher(
                    shard, block["vocabulary"], block["idf"], *bm25_params
                )
                doc_ids, scores = zip(
                    *searcher.top_of_each(queries, k, local_thresholds)
                )
                del searcher
                for query_idx in np.flatnonzero([len(hits) for hits in scores]):
                    top_scores[query_idx] = np.sort(
                        np.append(top_scores[query_idx], scores[query_idx])
                    )[-k:]
                    if len(top_scores[query_idx]) == k:
                        local_thresholds[query_idx] = top_scores[query_idx][0]
                query_ids = np.repeat(block["ids"], [len(hits) for hits in doc_ids])
                yield pa.record_batch(
                    {
                        "query_id": query_ids,
                        "doc_id": np.concatenate(doc_ids),
                        "points": np.concatenate(scores),
                    }
                )

    return shards.mapInArrow(search_partition, _HIT_SCHEMA)
