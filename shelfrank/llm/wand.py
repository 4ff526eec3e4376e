"""Build inverted index shards and search them with block-max WAND (Ding and Suel, 2011).

WAND's cursor operations are vectorized over all documents in a shard. Blocks are variable-sized and their maxima
are quantized upward to one byte (Mallia et al., 2017). Scores are fixed-point integers, so sums are independent
of order: upper bounds hold exactly, and identical texts get identical scores in every shard.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfrank.llm.words import (
    count_per_text,
    split_lowercase_words,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    run_starts,
    word_hashes,
)

SCORE_UNIT = 2.0**-24
BLOCK_DOCUMENTS = 16
SHARD_SCHEMA = (
    "documents long, words long, doc_ids binary, lengths binary, terms array<long>, list_sizes array<int>, "
    "postings binary, counts binary"
)

# Leaves headroom for one more batch, so shard-local document ids still fit in 16 bits.
_MAX_SHARD_DOCUMENTS = 50_000
# Scoring a posting takes several times as much memory as storing it, so posting lists are scored in batches.
_POSTINGS_PER_BATCH = 1 << 16
# A posting list is long if it contains at least this fraction of a shard's documents.
_LONG_LIST_FRACTION = 1 / 40
# Number of queries and posting lists per matrix product when summing block maxima.
_QUERIES_AT_ONCE, _LISTS_AT_ONCE = 96, 512
# Number of most frequently queried posting lists used as features for grouping similar queries.
_PRUNING_LIST_COUNT = 192


def build_shards(
    batches: Iterable[pa.RecordBatch], postings_per_shard: int
) -> Iterator[pa.RecordBatch]:
    """Index consecutive document batches into ``SHARD_SCHEMA`` rows of about ``postings_per_shard`` postings each."""
    buffer, num_docs, num_postings = [], 0, 0
    for batch in batches:
        words = split_lowercase_words(batch["text"])
        row_indices, terms, term_freqs = count_per_text(
            word_hashes(words).view(np.int64), words.firsts
        )
        local_ids = (row_indices + num_docs).astype(np.uint16)
        buffer.append(
            (
                np.array(batch["doc_id"]),
                np.diff(words.firsts),
                terms,
                local_ids,
                term_freqs.astype(np.uint32),
            )
        )
        num_docs = num_docs + len(batch)
        num_postings = num_postings + len(terms)
        if num_postings >= postings_per_shard or num_docs >= _MAX_SHARD_DOCUMENTS:
            yield _build_inverted_shard(buffer)
            num_docs = num_postings = 0
    if buffer:
        yield _build_inverted_shard(buffer)


def _build_inverted_shard(buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Build a shard from ``buffer`` and clear it. Documents are numbered longest first to tighten block bounds."""
    doc_ids, doc_lengths, terms, local_ids, term_freqs = map(
        np.concatenate, zip(*buffer)
    )
    buffer.clear()
    doc_order = np.argsort(-doc_lengths, kind="stable")
    term_order = np.argsort(terms)
    terms.sort()
    list_starts = run_starts(terms)
    shard = {
        "documents": [len(doc_ids)],
        "words": [int(doc_lengths.sum())],
        "doc_ids": [doc_ids[doc_order].tobytes()],
        "lengths": [doc_lengths[doc_order].tobytes()],
        "terms": to_list_array([0, len(list_starts)], terms[list_starts]),
        "list_sizes": to_list_array(
            [0, len(list_starts)],
            np.diff(list_starts, append=len(terms)).astype(np.int32),
        ),
        "postings": [
            np.argsort(doc_order).astype(np.uint16)[local_ids[term_order]].tobytes()
        ],
        "counts": [
            term_freqs.astype(np.min_scalar_type(term_freqs.max(initial=0)))[
                term_order
            ].tobytes()
        ],
    }
    return pa.record_batch(shard)


class ShardSearcher:
    """Searches a shard's posting lists for the terms in ``vocabulary``, using corpus-wide BM25 statistics.

    Long lists get block maxima and random access by document to support skipping. Short lists are cheaper to
    scan than to skip, so they are stored as (document, impact) pairs.
    """

    def __init__(
        self,
        shard: Mapping[str, pa.Scalar],
        vocabulary: np.ndarray,
        idf: np.ndarray,
        avg_doc_length: float,
        k1: float,
        b: float,
    ):
        self.doc_ids = np.frombuffer(shard["doc_ids"].as_buffer(), np.int64)
        self.fully_scored = 0
        terms, sizes = (
            shard["terms"].values.to_numpy(),
            shard["list_sizes"].values.to_numpy(),
        )
        postings = np.frombuffer(shard["postings"].as_buffer(), np.uint16)
        term_freqs = shard["counts"].as_buffer()
        doc_lengths = np.frombuffer(shard["lengths"].as_buffer(), np.int64)
        self.damping = k1 * (1 - b + b * doc_lengths / avg_doc_length)
        weights = idf * (k1 + 1) / SCORE_UNIT

        positions = np.minimum(np.searchsorted(terms, vocabulary), len(terms) - 1)
        offsets = counts_to_offsets(sizes)[positions]
        term_freqs = np.frombuffer(term_freqs, f"<u{term_freqs.size // len(postings)}")
        sizes = np.where(terms[positions] == vocabulary, sizes[positions], 0)
        is_long = sizes >= _LONG_LIST_FRACTION * len(doc_lengths)
        long_list_terms = np.flatnonzero(is_long)
        short_list_terms = np.flatnonzero(~is_long & (sizes > 0))

        self.short_lists = np.full(len(vocabulary), b"", object)
        for batch in np.split(
            short_list_terms,
            run_starts(
                counts_to_offsets(sizes[short_list_terms])[:-1] // _POSTINGS_PER_BATCH
            )[1:],
        ):
            indices = concat_ranges(offsets[batch], sizes[batch])
            impacts = self._impacts(
                postings[indices],
                term_freqs[indices],
                np.repeat(weights[batch], sizes[batch]),
            )
            pairs = np.stack([postings[indices], impacts], axis=1).tobytes()
            self.short_lists[batch] = [
                pairs[start:end]
                for start, end in pairwise(
                    (8 * counts_to_offsets(sizes[batch])).tolist()
                )
            ]

        # Size each block to one average document's word count. A much larger block would match most terms of a long query.
        cumulative_lengths = np.maximum(
            doc_lengths / avg_doc_length, 1 / BLOCK_DOCUMENTS
        ).cumsum()
        blocks, self.block_of = np.unique(
            np.ceil(cumulative_lengths), return_inverse=True
        )
        self.long_list = np.where(is_long, is_long.cumsum() - 1, -1)
        self.weights = weights[long_list_terms]
        self.step = (self.weights.max(initial=0) + 1) // 255 + 1
        self.direct = np.zeros(
            (len(doc_lengths), len(long_list_terms)), term_freqs.dtype
        )
        self.block_max = np.zeros((len(long_list_terms), len(blocks)), np.uint8)
        for list_id, term in enumerate(long_list_terms):
            indices = slice(offsets[term], offsets[term] + sizes[term])
            self.direct[postings[indices], list_id] = term_freqs[indices]
            quantized = np.ceil(
                self._impacts(postings[indices], term_freqs[indices], weights[term])
                / self.step
            )
            np.maximum.at(
                self.block_max[list_id],
                self.block_of[postings[indices]],
                quantized.astype(np.uint8),
            )
        self.list_max = self.block_max.max(axis=1) * self.step

    def top(
        self, term_ids: np.ndarray, k: int, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents that score at least ``threshold``.

        ``term_ids`` are indices into the vocabulary.
        """
        return self.top_of_each([term_ids], k, [threshold])[0]

    def top_of_each(
        self, queries: Sequence[np.ndarray], k: int, thresholds: Sequence[int]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Run ``top`` for multiple queries, batching those with many lists in common to share block-max reads."""
        lists_by_query = [
            list_ids[list_ids >= 0] for list_ids in map(self.long_list.take, queries)
        ]
        results = [None] * len(queries)
        order = self._alike_together(lists_by_query)
        for batch in np.split(
            order, range(_QUERIES_AT_ONCE, len(order), _QUERIES_AT_ONCE)
        ):
            for i, block_max_sums in zip(
                batch, self._summed_maxima([lists_by_query[i] for i in batch])
            ):
                results[i] = self._top(
                    queries[i], lists_by_query[i], block_max_sums, k, thresholds[i]
                )
        return results

    def _top(
        self,
        term_ids: np.ndarray,
        long_list_ids: np.ndarray,
        block_max_sums: np.ndarray,
        k: int,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        short_postings = np.frombuffer(
            b"".join(self.short_lists[term_ids].tolist()), np.uint32
        )
        partial_scores = np.bincount(
            short_postings[::2], short_postings[1::2], len(self.doc_ids)
        )
        ids = scores = np.empty(0, np.int64)

        # Pivot check: stop if no document can reach the threshold even with the maximum score of every long list.
        if partial_scores.max() + self.list_max[long_list_ids].sum() < threshold:
            return ids, scores

        # Shallow move: use the long lists' block maxima to decide which documents to score fully.
        upper_bounds = (block_max_sums * self.step).take(self.block_of, mode="wrap")
        upper_bounds += partial_scores
        candidates = np.flatnonzero(upper_bounds >= threshold)
        batch_size = 2 * k
        while len(candidates):
            # Score the highest upper bounds first, since they raise the threshold the most.
            if len(candidates) > batch_size:
                candidates = candidates[
                    np.argpartition(-upper_bounds[candidates], batch_size)
                ]
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            full_scores = (
                partial_scores[batch] + self._looked_up(long_list_ids, batch)
            ).astype(np.int64)
            if (qualifies := full_scores >= threshold).any():
                ids = np.append(ids, self.doc_ids[batch[qualifies]])
                scores = np.append(scores, full_scores[qualifies])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                if len(top_k) == k:
                    threshold = scores[-1]
                    candidates = candidates[upper_bounds[candidates] >= threshold]
            batch_size = max(
                batch_size,
                min(4 * batch_size, _POSTINGS_PER_BATCH // (len(long_list_ids) + 1)),
            )
        return ids, scores

    def _impacts(
        self, local_ids: np.ndarray, term_freqs: np.ndarray, weights: np.ndarray | float
    ) -> np.ndarray:
        scores = term_freqs / (term_freqs + self.damping[local_ids]) * weights
        return np.maximum(np.rint(scores), 1).astype(np.uint32)

    def _uses(self, lists_by_query: Sequence[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of which long lists each query uses."""
        usage = np.zeros((len(lists_by_query), len(self.weights)), bool)
        for row, list_ids in zip(usage, lists_by_query):
            row[list_ids] = True
        return usage

    def _alike_together(self, lists_by_query: Sequence[np.ndarray]) -> np.ndarray:
        """Order queries by the principal components of their list usage, which reflect e.g. language or topic."""
        if (
            len(lists_by_query) <= _QUERIES_AT_ONCE
            or len(self.weights) <= _PRUNING_LIST_COUNT
        ):
            return np.arange(len(lists_by_query))
        frequent_lists = np.bincount(
            np.concatenate(lists_by_query), minlength=len(self.weights)
        ).argsort()[-_PRUNING_LIST_COUNT:]
        batch_starts = range(0, len(lists_by_query), _QUERIES_AT_ONCE)
        usage = np.vstack(
            [
                self._uses(lists_by_query[start : start + _QUERIES_AT_ONCE])[
                    :, frequent_lists
                ]
                for start in batch_starts
            ]
        )
        centered = usage - usage.mean(axis=0, dtype=np.float32)
        projected = (
            centered @ np.linalg.eigh(centered.T @ centered).eigenvectors[:, -4:]
        )
        return np.lexsort(
            (projected[:, -1], *(projected > projected.std(axis=0) / 2).T)
        )

    def _summed_maxima(self, lists_by_query: Sequence[np.ndarray]) -> np.ndarray:
        """Sum the quantized block maxima of each query's long lists, giving an upper bound per query and block."""
        usage = self._uses(lists_by_query)
        used_lists = np.flatnonzero(usage.any(axis=0))
        exact_dtype = np.float32 if 255 * len(used_lists) < 2**24 else np.float64
        sums = np.zeros((len(lists_by_query), self.block_max.shape[1]), exact_dtype)
        for list_ids in np.split(
            used_lists, range(_LISTS_AT_ONCE, len(used_lists), _LISTS_AT_ONCE)
        ):
            sums += usage[:, list_ids].astype(exact_dtype) @ self.block_max[
                list_ids
            ].astype(exact_dtype)
        return sums

    def _looked_up(
        self, long_list_ids: np.ndarray, local_ids: np.ndarray
    ) -> np.ndarray:
        """Return the total score that the given long lists contribute to each document in ``local_ids``."""
        self.fully_scored += len(local_ids)
        term_freqs = self.direct.take(
            local_ids[:, None] * self.direct.shape[1] + long_list_ids
        ).ravel()
        matches = np.flatnonzero(term_freqs > 0)
        row_indices = matches // len(long_list_ids)
        impacts = self._impacts(
            local_ids[row_indices],
            term_freqs[matches],
            self.weights[long_list_ids][matches - row_indices * len(long_list_ids)],
        )
        return np.bincount(row_indices, impacts, len(local_ids))
