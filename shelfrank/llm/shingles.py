"""Shingle (word n-gram) sets, each sorted by ascending document frequency.

There is one shingle per word, so counting them is the largest shuffle in a similarity join. Shingles are shuffled
in packed arrays at just over eight bytes each. They are first bucketed by shingle for counting, and only those that
occur in multiple documents are then re-bucketed by document.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.words import (
    NOT_SPACE,
    count_per_text,
    to_list_array,
    mix64,
    counts_to_offsets,
    lookup_indices,
    concat_ranges,
    run_starts,
    split_batches,
    span_hashes,
    split_words,
    word_hashes,
)
from shelfrank.sources.workspace import materialize

SHINGLES_PER_BUCKET = 1_000_000
# Minimum document frequency for a shingle to be a hot key. The most frequent ones are pre-counted and broadcast.
HOT_DOCUMENTS = 500
MAX_HOT_SHINGLES = 1 << 17

_BATCH_BYTES = 4 << 20
_PACKET_SCHEMA = "bucket long, doc_ids binary, shingles binary, frequencies binary"
_SET_SCHEMA = "doc_id long, size long, shared array<long>, copy_key binary"


def shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of each distinct shingle per text.

    A text shorter than ``words_per_shingle`` yields one shingle, and an empty text yields none.
    """
    words = split_words(pc.ascii_lower(texts), NOT_SPACE)
    word_counts = np.diff(words.firsts)
    shingle_counts = np.maximum(word_counts - words_per_shingle + 1, word_counts > 0)
    span_lengths = np.repeat(np.minimum(word_counts, words_per_shingle), shingle_counts)
    hashes = span_hashes(
        word_hashes(words),
        concat_ranges(words.firsts[:-1], shingle_counts),
        span_lengths,
    )
    return count_per_text(hashes.view(np.int64), counts_to_offsets(shingle_counts))[:2]


def build_frequency_ordered_sets(
    df: DataFrame, words_per_shingle: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return every document's set size, and the candidate sets with enough shared shingles to reach ``threshold``.

    The first DataFrame has doc_id and size. The second adds ``shared``: the shingles that also occur in other
    documents, rarest first. Shingles unique to one document would sort first but cannot match, so they are omitted.
    Identical sets have the same ``copy_key``.
    """
    spark = df.sparkSession
    sizes_df, hot_counts = _compute_sizes_and_hot_shingles(df, words_per_shingle)
    hot_bc = spark.sparkContext.broadcast(
        {name: hot_counts[name].to_numpy() for name in hot_counts.column_names}
    )
    total_shingles = sizes_df.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        math.ceil(total_shingles / SHINGLES_PER_BUCKET),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            doc_indices, shingles = shingle_sets(batch["text"], words_per_shingle)
            doc_ids = batch["doc_id"].to_numpy()
            # Hot shingles are already counted, so salt them with the doc_id hash to avoid skew.
            salt = np.where(
                lookup_indices(shingles, hot_bc.value["shingle"]) < 0,
                0,
                _hash_doc_ids(doc_ids)[doc_indices],
            )
            yield _encode_packets(
                (shingles ^ salt) % num_buckets, doc_ids[doc_indices], shingles
            )

    def count_shingles(packets: pa.Table) -> pa.Table:
        doc_ids, shingles, _ = _decode_packets(packets)
        distinct, inverse, frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        hot_indices = lookup_indices(distinct, hot_bc.value["shingle"])
        frequencies[hot_indices >= 0] = hot_bc.value["documents"][
            hot_indices[hot_indices >= 0]
        ]
        shared_indices = np.flatnonzero((frequencies > 1)[inverse])
        doc_ids = doc_ids[shared_indices]
        frequencies = frequencies[inverse[shared_indices]].astype(np.float32)
        return pa.Table.from_batches(
            [
                _encode_packets(
                    _hash_doc_ids(doc_ids) % num_buckets,
                    doc_ids,
                    shingles[shared_indices],
                    frequencies,
                )
            ]
        )

    def assemble_sets(packets: pa.Table, documents: pa.Table) -> pa.Table:
        return _build_ordered_sets(*_decode_packets(packets), documents, threshold)

    counts_df = (
        df.mapInArrow(bucket_shingles, _PACKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_shingles, _PACKET_SCHEMA)
    )
    doc_buckets_df = sizes_df.select(
        F.pmod("spread", F.lit(num_buckets)).alias("bucket"), "doc_id", "size"
    )
    sets_df = (
        counts_df.groupBy("bucket")
        .cogroup(doc_buckets_df.groupBy("bucket"))
        .applyInArrow(assemble_sets, _SET_SCHEMA)
    )
    return sizes_df.drop("spread"), materialize(sets_df)


def _compute_sizes_and_hot_shingles(
    df: DataFrame, words_per_shingle: int
) -> tuple[DataFrame, pa.Table]:
    """Compute set sizes and hot shingles in one pass. Hot shingles are detected from repeats within each batch."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            doc_indices, shingles = shingle_sets(batch["text"], words_per_shingle)
            distinct, counts = np.unique(shingles, return_counts=True)
            is_frequent = counts > max(1, len(batch) // 200)
            doc_ids = batch["doc_id"].to_numpy()
            columns = {
                "doc_id": doc_ids,
                "spread": _hash_doc_ids(doc_ids),
                "size": np.bincount(doc_indices, minlength=len(batch)),
                "shingle": distinct[is_frequent],
                "documents": counts[is_frequent],
            }
            yield pa.record_batch(
                {
                    name: to_list_array([0, len(values)], values)
                    for name, values in columns.items()
                }
            )

    schema = ", ".join(
        f"{name} array<long>"
        for name in ("doc_id", "spread", "size", "shingle", "documents")
    )
    summaries_df = materialize(df.mapInArrow(summarize_batches, schema))
    batch_counts_df = summaries_df.select(
        F.inline(F.arrays_zip("shingle", "documents"))
    )
    totals_df = batch_counts_df.groupBy("shingle").agg(
        F.sum("documents").alias("documents")
    )
    hot_df = totals_df.filter(F.col("documents") >= HOT_DOCUMENTS).orderBy(
        F.desc("documents"), "shingle"
    )
    return (
        summaries_df.select(F.inline(F.arrays_zip("doc_id", "spread", "size"))),
        hot_df.limit(MAX_HOT_SHINGLES).toArrow(),
    )


def _build_ordered_sets(
    doc_ids: np.ndarray,
    shingles: np.ndarray,
    frequencies: np.ndarray,
    documents: pa.Table,
    threshold: Fraction,
) -> pa.Table:
    ids = documents["doc_id"].to_numpy()
    sizes = documents["size"].to_numpy()
    doc_indices = lookup_indices(doc_ids, ids)
    shared_counts = np.bincount(doc_indices, minlength=len(ids))
    is_candidate = (shared_counts > 0) & (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )
    selected = np.flatnonzero(is_candidate[doc_indices])
    shared = shingles[
        selected[
            np.lexsort(
                (shingles[selected], frequencies[selected], doc_indices[selected])
            )
        ]
    ]
    offsets = counts_to_offsets(shared_counts[is_candidate])
    dedup_keys = [
        hashlib.sha256(shared[start:stop]).digest() if stop - start == size else None
        for (start, stop), size in zip(pairwise(offsets), sizes[is_candidate])
    ]
    columns = [
        ids[is_candidate],
        sizes[is_candidate],
        to_list_array(offsets, shared),
        pa.array(dedup_keys, pa.binary()),
    ]
    return pa.table(columns, ["doc_id", "size", "shared", "copy_key"])


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return mix64(doc_ids.view(np.uint64)).view(np.int64)


def _encode_packets(
    buckets: np.ndarray,
    doc_ids: np.ndarray,
    shingles: np.ndarray,
    frequencies: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Encode one row per bucket. Document IDs occur in runs, so their deltas compress to a few bits each."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets, doc_ids, shingles = buckets[order], doc_ids[order], shingles[order]
    frequencies = np.empty(0, np.float32) if frequencies is None else frequencies[order]
    starts = run_starts(buckets)
    deltas = np.diff(doc_ids, prepend=0)
    deltas[starts] = doc_ids[starts]
    spans = [slice(*bounds) for bounds in pairwise([*starts, len(order)])]
    codec = pa.Codec("zstd")
    packed = {
        "doc_ids": [codec.compress(deltas[span], asbytes=True) for span in spans],
        "shingles": [shingles[span].tobytes() for span in spans],
        "frequencies": [frequencies[span].tobytes() for span in spans],
    }
    return pa.record_batch(
        {"bucket": buckets[starts]}
        | {name: pa.array(packed[name], pa.binary()) for name in packed}
    )


def _decode_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    encoded_ids, shingles, frequencies = (
        packets[name].to_pylist() for name in ("doc_ids", "shingles", "frequencies")
    )
    codec = pa.Codec("zstd")
    doc_ids = [
        np.frombuffer(codec.decompress(deltas, len(hashes)), np.int64).cumsum()
        for deltas, hashes in zip(encoded_ids, shingles)
    ]
    return (
        np.concatenate([np.empty(0, np.int64), *doc_ids]),
        np.frombuffer(b"".join(shingles), np.int64),
        np.frombuffer(b"".join(frequencies), np.float32),
    )
