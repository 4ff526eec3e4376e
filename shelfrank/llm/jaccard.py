"""Exact Jaccard self-join on word n-grams using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

When all sets are sorted by ascending global shingle frequency, two similar sets share a shingle within a short
prefix of each. Documents are joined on those shingles, the length, positional and suffix filters prune most pairs
inside the join, and each remaining candidate is verified once. Identical sets are deduplicated to one representative.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.planning import with_optimizer_barrier
from shelfrank.llm.components import connected_components
from shelfrank.llm.corpus import deduplicate_by_id, texts, exclude_doc_ids
from shelfrank.llm.shingles import build_frequency_ordered_sets
from shelfrank.llm.words import counts_to_offsets, concat_ranges
from shelfrank.operators.skew import join_dimension
from shelfrank.sources.workspace import materialize, scratch_scope, short_lived_shuffles

WORDS_PER_SHINGLE = 5
THRESHOLD = 0.8
# A shingle is hot if it appears in the indexing prefix of more than this many components.
HOT_SHINGLE_GROUPS = 256
# Approximate maximum number of entries per side for one salted join key.
TILE_ENTRIES = 4096

_SUFFIX_COLUMNS = ("suffix_0", "suffix_1", "suffix_2", "suffix_3")
_ENTRY_COLUMNS = ("doc_id", "size", "position", *_SUFFIX_COLUMNS)
_SETS_PER_BATCH = 512
_PRUNING_RATIO_THRESHOLD = 0.9


def jaccard_join(
    documents: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    threshold: float = THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (first, second, overlap, similarity) and each document's membership
    (doc_id, n_shingles, representative). Pairs refer to representatives: the smallest doc_id with a given set.

    Shingling and edge cases are handled as in ``similarity_groups``. A group of near duplicates produces an edge
    for every pair in it, so prefer that function if only the groups are needed.
    """
    share = _to_fraction(threshold)
    with scratch_scope(), short_lived_shuffles(documents.sparkSession):
        sizes, sets = build_frequency_ordered_sets(
            deduplicate_by_id(texts(documents)), words_per_shingle, share
        )
        copies, sets = _deduplicate_sets(sets)
        entries = _build_prefix_index(sets, share)
        edges = _verified(
            _generate_candidate_pairs(entries, entries, share), sets, share
        )
        membership = _attach_root_ids(sizes, copies, "representative")
        return materialize(edges, outlive_scope=True), materialize(
            membership, outlive_scope=True
        )


def similarity_groups(
    documents: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each document's doc_id, n_shingles and component_id (the smallest doc_id in its connected component).

    Text is split on ASCII whitespace, with A to Z lowercased. A set contains the distinct shingles of the full
    text, or a single shingle of all words if the text is too short. Two sets share an edge if their Jaccard
    similarity is at least ``threshold``, compared using integer arithmetic. Null texts and texts without words have
    no edges. Rows with a null doc_id are skipped, duplicate IDs count once, and other columns are ignored.

    The components equal those of the full similarity graph, but pairs already known to be connected are skipped.
    For each prefix shingle, every document is first compared with one hub, which connects a group of near
    duplicates in linear time. This repeats with new hubs as long as it keeps shrinking the hot shingles. The final
    join then pairs only documents that are still in different components.
    """
    share = _to_fraction(threshold)
    with scratch_scope(), short_lived_shuffles(documents.sparkSession):
        sizes, sets = build_frequency_ordered_sets(
            deduplicate_by_id(texts(documents)), words_per_shingle, share
        )
        tracker = _ComponentTracker(*_deduplicate_sets(sets), share)
        entries, hub_order, hot_count = (
            _build_prefix_index(tracker.sets, share),
            F.col("position"),
            math.inf,
        )
        while True:
            entries = _attach_hubs(entries, hub_order, share)
            tracker.examine(
                _distinct_pairs(entries.filter("near_hub"), "doc_id", "hub")
            )
            entries, previous_hot_count = tracker.regrouped(entries), hot_count
            hot_count = entries.filter(
                F.col("outside") & (F.col("indexed_groups") > HOT_SHINGLE_GROUPS)
            ).count()
            if not 0 < hot_count < previous_hot_count * _PRUNING_RATIO_THRESHOLD:
                break
            hub_order = F.struct(
                ~F.col("outside"), F.xxhash64("doc_id", F.lit(hot_count))
            )
        outside_largest = entries.filter("outside")
        inside_largest = entries.filter("NOT outside")
        tracker.examine(
            _generate_candidate_pairs(entries, outside_largest, share)
            .union(_generate_candidate_pairs(outside_largest, inside_largest, share))
            .distinct()
        )
        return materialize(
            _attach_root_ids(sizes, tracker.roots, "component_id"), outlive_scope=True
        )


def drop_near_duplicates(
    documents: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the document with the smallest doc_id in each ``similarity_groups`` group, preserving all columns."""
    groups = similarity_groups(documents, words_per_shingle, threshold)
    return exclude_doc_ids(documents, groups.filter("doc_id != component_id"))


class _ComponentTracker:
    """Track the connected components found so far (``roots``) and the pairs that have already been verified."""

    def __init__(self, copies: DataFrame, sets: DataFrame, share: Fraction):
        self.roots = copies
        self.sets = sets
        self.share = share
        self.verified = copies.limit(0).toDF("first", "second")

    def examine(self, pairs: DataFrame) -> None:
        pairs = materialize(pairs.join(self.verified, ["first", "second"], "left_anti"))
        if not pairs.isEmpty():
            self.verified = self.verified.union(pairs)
            edges = materialize(
                _verified(pairs, self.sets, self.share).select("first", "second")
            )
            self.roots = (
                self.roots
                if edges.isEmpty()
                else connected_components(edges.union(self.roots))
            )

    def regrouped(self, entries: DataFrame) -> DataFrame:
        """Return entries that may still form edges, with their ``group`` and an ``outside`` flag.

        ``outside`` is true if the entry is not in the largest group for its shingle.
        """
        with_roots = join_dimension(
            entries.select("shingle", *_ENTRY_COLUMNS),
            self.roots.toDF("doc_id", "group"),
            "doc_id",
        )
        with_groups = with_roots.withColumn("group", F.coalesce("group", "doc_id"))
        group_aggs = F.count("*").alias("members"), F.bool_or(
            _in_indexing_prefix(self.share)
        ).alias("indexed")
        shingle_stats = (
            with_groups.groupBy("shingle", "group")
            .agg(*group_aggs)
            .groupBy("shingle")
            .agg(
                F.max(F.struct("members", "group"))["group"].alias("largest"),
                F.count("*").alias("groups"),
                F.count_if("indexed").alias("indexed_groups"),
            )
        )
        with_stats = join_dimension(
            with_groups,
            shingle_stats.filter("groups > 1 AND indexed_groups > 0"),
            "shingle",
            "inner",
        )
        return materialize(
            with_stats.withColumn("outside", F.col("group") != F.col("largest"))
        )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(1_000_000)


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a mapping from each duplicate (node) to its set's smallest doc_id (root), and the deduplicated sets."""
    keyed = sets.select(F.col("doc_id").alias("node"), "copy_key").dropna()
    roots = keyed.groupBy("copy_key").agg(F.min("node").alias("root"))
    copies = materialize(
        join_dimension(keyed, roots, "copy_key")
        .filter("node != root")
        .select("node", "root")
    )
    return copies, materialize(
        sets.drop("copy_key").join(
            copies, F.col("doc_id") == F.col("node"), "left_anti"
        )
    )


def _build_prefix_index(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return one row per shared prefix shingle, with its position and a bitmap signature of the suffix after it.

    The signature splits the hash range into 256 fixed buckets and stores one parity bit per bucket, set if the
    suffix has an odd number of shingles in that bucket.
    """

    def build_entries(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = batch["size"].to_numpy()
        shingles = batch["shared"].flatten().to_numpy()
        offsets = counts_to_offsets(batch["shared"].value_lengths().to_numpy())
        min_overlap = -(-sizes * share.numerator // share.denominator)
        prefix_lengths = np.diff(offsets) - min_overlap + 1
        row_indices = np.repeat(np.arange(len(batch)), prefix_lengths)
        prefix_indices = concat_ranges(offsets[:-1], prefix_lengths)
        last_indices = offsets[1:][row_indices] - 1
        columns = {
            "shingle": shingles[prefix_indices],
            "doc_id": batch["doc_id"].to_numpy()[row_indices],
            "size": sizes[row_indices],
            "position": sizes[row_indices] - 1 - (last_indices - prefix_indices),
        }
        buckets = (shingles >> 56) & 255
        for index, name in enumerate(_SUFFIX_COLUMNS):
            parity = np.bitwise_xor.accumulate(
                (buckets // 64 == index).astype(np.int64) << buckets % 64
            )
            columns[name] = parity[last_indices] ^ parity[prefix_indices]
        return pa.record_batch(columns)

    def explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SETS_PER_BATCH):
                yield build_entries(batch.slice(start, _SETS_PER_BATCH))

    schema = ", ".join(f"{name} long" for name in ("shingle", *_ENTRY_COLUMNS))
    return materialize(sets.mapInArrow(explode_prefixes, schema)).withColumn(
        "group", F.col("doc_id")
    )


def _passes_candidate_filters(left: Column, right: Column, share: Fraction) -> Column:
    """Apply the length, positional and suffix filters to two entries for the same shingle.

    Every similar pair passes at its first common shingle. The filters bound the size of the symmetric difference:
    it includes all shingles before the common one, and after it at least as many as both the difference in suffix
    lengths and the number of buckets with different parity.
    """
    sizes = left["size"], right["size"]
    passes_length_filter = (
        F.least(*sizes) * share.denominator >= F.greatest(*sizes) * share.numerator
    )
    positional_bound = F.abs(
        (left["size"] - left["position"]) - (right["size"] - right["position"])
    )
    suffix_bound = sum(
        F.bit_count(left[name].bitwiseXOR(right[name])) for name in _SUFFIX_COLUMNS
    )
    min_distance = (
        left["position"]
        + right["position"]
        + F.greatest(positional_bound, suffix_bound)
    )
    scaled_max_distance = (left["size"] + right["size"]) * (
        share.denominator - share.numerator
    )
    return passes_length_filter & (
        min_distance * (share.denominator + share.numerator) <= scaled_max_distance
    )


def _in_indexing_prefix(share: Fraction) -> Column:
    """Check whether an entry is in the shorter indexing prefix.

    The first common shingle of a similar pair always falls within this prefix of the smaller set.
    """
    remaining = F.col("size") - F.col("position")
    return remaining * (
        share.denominator + share.numerator
    ) >= 2 * share.numerator * F.col("size")


def _generate_candidate_pairs(
    indexed: DataFrame, probing: DataFrame, share: Fraction
) -> DataFrame:
    """Return pairs from different groups that pass the filters, taking the smaller set from ``indexed``."""
    entry = F.struct("group", *_ENTRY_COLUMNS)
    index_entries = indexed.filter(_in_indexing_prefix(share)).select(
        "shingle", entry.alias("one")
    )
    pairs = _salted_shingle_join(
        index_entries, probing.select("shingle", entry.alias("other"))
    ).filter(
        "one.group != other.group AND (one.size < other.size OR one.size = other.size AND one.doc_id < other.doc_id)"
    )
    return _distinct_pairs(
        pairs.filter(_passes_candidate_filters(F.col("one"), F.col("other"), share)),
        "one.doc_id",
        "other.doc_id",
    )


def _salted_shingle_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join the ``one`` and ``other`` entries on shingle, salting hot shingles to mitigate skew.

    A side with too many entries for a shingle is hashed by doc_id into salt buckets (the ``*_strip`` columns).
    Each combination of left and right bucket has its own join key, so every pair is still produced exactly once.
    """
    sides = left.select("shingle", F.lit("one").alias("side")).union(
        right.select("shingle", F.lit("other"))
    )
    salt_counts = [
        F.ceil(F.count_if(sides.side == side) / TILE_ENTRIES).alias(f"{side}_strips")
        for side in ("one", "other")
    ]
    hot_shingles = materialize(
        sides.groupBy("shingle")
        .agg(*salt_counts)
        .filter("one_strips * other_strips > 1")
    )

    def add_salts(entries: DataFrame, side: str, opposite_side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(f"{side}.doc_id"), F.col(f"{side}_strips")).alias(
            f"{side}_strip"
        )
        opposite_salts = F.explode(
            F.sequence(F.lit(0), F.col(f"{opposite_side}_strips") - 1)
        ).alias(f"{opposite_side}_strip")
        with_salt_counts = join_dimension(entries, hot_shingles, "shingle").fillna(
            {"one_strips": 1, "other_strips": 1}
        )
        return with_salt_counts.select("shingle", side, salt, opposite_salts)

    # Use a sort-merge join: a broadcast would send all salt buckets of one side to every task.
    salted_right = add_salts(right, "other", "one").hint("merge")
    return add_salts(left, "one", "other").join(
        salted_right, ["shingle", "one_strip", "other_strip"]
    )


def _attach_hubs(entries: DataFrame, hub_order: Column, share: Fraction) -> DataFrame:
    """Return the non-hub entries, each with its shingle's hub: the entry that sorts first by ``hub_order``."""
    hub = F.min(
        F.struct(
            hub_order.alias("preference"),
            "size",
            "doc_id",
            "group",
            "position",
            *_SUFFIX_COLUMNS,
        )
    )
    non_hubs = join_dimension(
        entries, entries.groupBy("shingle").agg(hub.alias("hub")), "shingle"
    ).filter("doc_id != hub.doc_id")
    is_hub_candidate = (
        F.col("group") != F.col("hub.group")
    ) & _passes_candidate_filters(F.struct(*_ENTRY_COLUMNS), F.col("hub"), share)
    return materialize(
        non_hubs.withColumns({"near_hub": is_hub_candidate, "hub": F.col("hub.doc_id")})
    )


def _distinct_pairs(df: DataFrame, *id_columns: str) -> DataFrame:
    return df.select(
        F.least(*id_columns).alias("first"), F.greatest(*id_columns).alias("second")
    ).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, share: Fraction) -> DataFrame:
    for side in ("first", "second"):
        pairs = join_dimension(
            pairs, sets.toDF(side, f"{side}_size", f"{side}_shared"), side, "inner"
        )
    with_overlap = pairs.withColumn(
        "overlap",
        with_optimizer_barrier(
            F.size(F.array_intersect("first_shared", "second_shared"))
        ),
    )
    overlap = F.col("overlap").cast("long")
    union_size = F.col("first_size") + F.col("second_size") - overlap
    edges = with_overlap.filter(
        overlap * share.denominator >= union_size * share.numerator
    )
    return edges.select(
        "first",
        "second",
        overlap.alias("overlap"),
        (overlap / union_size).alias("similarity"),
    )


def _attach_root_ids(
    sizes: DataFrame, roots: DataFrame, output_column: str
) -> DataFrame:
    joined = sizes.join(roots, F.col("doc_id") == F.col("node"), "left")
    return joined.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias(output_column),
    )
