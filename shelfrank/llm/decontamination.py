"""Detect benchmark contamination in a corpus, including items whose numbers, names and units have been changed.

Document and benchmark token windows are joined by hash, both verbatim and as templates. Template matches with the
same position offset form an alignment, which counts only if its slots are consistent: each item value maps to a
single document value, and distinct names map to distinct names.

A match requires an anchor: a verbatim window, or a template window with four fixed (non-slot) words, extended if
those words are far apart. Windows with fewer fixed words count only for a document and item that share an anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.corpus import (
    deduplicate_by_id,
    texts,
    sanitize_utf8,
    exclude_doc_ids,
)
from shelfrank.llm.templates import (
    MIN_FIXED_WORDS,
    NAME,
    TYPE_BITS,
    Tokens,
    iter_tokenizations,
)
from shelfrank.llm.words import concat_ranges, split_batches
from shelfrank.operators.skew import join_dimension
from shelfrank.sources.workspace import materialize, scratch_scope

WINDOW = 8
MIN_ITEM_WORDS = 5
MAX_FILTER_CELLS = 1 << 22
# Windows that occur more often than this in the benchmark are common. Affects performance only, not results.
COMMON_USES = 8

# Each key sets four bits in one 64-bit Bloom filter cell, indexed by the key's 6-bit fields at these offsets.
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_words: int = 13,
    min_coverage: float = 0.8,
    min_consistency: float = 0.85,
) -> DataFrame:
    """Return one row per document and leaked item: doc_id, item_id, matched_words, coverage and reparameterised.

    An item is leaked if matching windows cover at least ``min_words`` of its words or a ``min_coverage`` fraction
    of them. It is ``reparameterised`` if an alignment changes a slot value. At least a ``min_consistency`` fraction
    of an alignment's slots must be conflict-free. Items shorter than ``window`` must match in full, and items with
    fewer than five words or null text are ignored. Items with fewer than four fixed words in total, such as a row
    of numbers, require a verbatim window match.

    Null and empty documents never match. Rows with a null doc_id are skipped, duplicate doc_ids and benchmark rows
    count once, and other columns are ignored.
    """
    coverage = F.col("matched_words") / F.col("item_words")
    is_leak = (F.col("matched_words") >= min_words) | (coverage >= min_coverage)
    with scratch_scope():
        items = materialize(_build_benchmark_windows(benchmark, window))
        matches = _hits(
            materialize(_build_document_windows(documents, items, window)),
            _flag_common_windows(items, is_leak),
        )

        slot_pairs = F.transform(
            F.arrays_zip("item_slots", "slots"),
            lambda pair, index: pair.withField(
                "position", F.col("item_position") + index
            ),
        )
        pair_keys = ["doc_id", "item_id", "item_key", "item_words"]
        # Also evaluate text-heavy windows separately, so that conflicting numbers nearby cannot mask a leak.
        is_text_heavy = (
            F.col("templated") & F.col("anchor") & (F.col("length") <= window)
        )
        matches = matches.withColumn(
            "wordy", F.explode(F.array_distinct(F.array(F.lit(False), is_text_heavy)))
        )
        alignments = matches.groupBy(
            *pair_keys, "templated", "wordy", F.col("position") - F.col("item_position")
        ).agg(
            _collect_distinct_elements(
                F.filter(slot_pairs, lambda slot: slot["item_slots"] != 0)
            ).alias("filled"),
            _collect_distinct_elements(F.sequence("first_word", "last_word")).alias(
                "covered"
            ),
            F.bool_or("anchor").alias("anchored"),
        )
        slots = F.col("filled")
        has_changed_slot = F.exists(
            slots, lambda slot: slot["item_slots"] != slot["slots"]
        )
        consistent_alignments = alignments.filter(
            _count_slot_conflicts(slots) <= (1 - min_consistency) * F.size(slots)
        )
        leaks = consistent_alignments.groupBy(*pair_keys).agg(
            F.size(_collect_distinct_elements(F.col("covered")))
            .cast("long")
            .alias("matched_words"),
            F.size(
                _collect_distinct_elements(F.when(~has_changed_slot, F.col("covered")))
            ).alias("unchanged_words"),
            F.bool_or(has_changed_slot & F.col("wordy")).alias("changed"),
            F.bool_or("anchored").alias("anchored"),
        )
        # A list of quantities also aligns with its own copy shifted by one entry. Treat that as a change only if
        # it covers additional words.
        adds_coverage = F.col("matched_words") > F.col("unchanged_words")
        reparameterised = (F.col("changed") | adds_coverage).alias("reparameterised")
        columns = [
            "doc_id",
            "item_id",
            "matched_words",
            coverage.alias("coverage"),
            reparameterised,
        ]
        return materialize(
            leaks.filter(F.col("anchored") & is_leak).select(columns),
            outlive_scope=True,
        )


def contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return one row per doc_id: contaminated, n_items, and the highest-coverage item (lowest item_id on ties)."""
    details = F.struct("item_id", "matched_words", "coverage", "reparameterised")
    top_leak = F.min_by(details, F.struct(-F.col("coverage"), "item_id"))
    leak_summary = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), top_leak.alias("worst")
    )
    doc_ids = documents.select(F.col("doc_id").cast("long")).dropna().distinct()
    report = doc_ids.join(leak_summary, "doc_id", "left")
    report = report.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "worst.*",
    )
    return report.fillna(
        {"n_items": 0, "matched_words": 0, "coverage": 0.0, "reparameterised": False}
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the documents that ``find_leaks`` scanned and found no leaks in, preserving all columns."""
    return exclude_doc_ids(documents, leaks)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for tokens in iter_tokenizations(batch["text"]):
                token_counts = np.diff(tokens.firsts)
                window_counts = np.maximum(token_counts - window + 1, 1) * (
                    token_counts >= MIN_ITEM_WORDS
                )
                long_starts, long_lengths = tokens.long_windows(window)
                lengths = np.append(
                    np.repeat(np.minimum(token_counts, window), window_counts),
                    long_lengths,
                )
                starts = np.append(
                    concat_ranges(tokens.firsts[:-1], window_counts), long_starts
                )
                selected = tokens.telling(starts, lengths)
                starts = starts[selected]
                lengths = lengths[selected]
                rows = np.searchsorted(tokens.firsts, starts, "right") - 1
                word_offsets = tokens.words[tokens.firsts]
                columns = {
                    "item_id": batch["item_id"].take(rows),
                    "item_key": batch["item_key"].take(rows),
                    "item_words": np.diff(word_offsets)[rows],
                    "key": tokens.keys(starts, lengths),
                    "length": lengths,
                    "fixed_words": tokens.fixed_words(starts, lengths),
                    "item_position": starts - tokens.firsts[rows],
                    "first_word": tokens.words[starts] - word_offsets[rows],
                    "last_word": tokens.words[starts + lengths]
                    - word_offsets[rows]
                    - 1,
                    "templated": np.full(len(rows), tokens.slots is not None),
                    "item_slots": tokens.slot_lists(starts, lengths),
                }
                yield pa.record_batch(columns)

    items = (
        benchmark.select("item_id", sanitize_utf8())
        .distinct()
        .withColumn("item_key", F.xxhash64("text"))
    )
    schema = (
        f"item_id {dict(items.dtypes)['item_id']}, item_key long, item_words long, key long, length long, "
        "fixed_words long, item_position long, first_word long, last_word long, templated boolean, "
        "item_slots array<long>"
    )
    is_anchor = ~F.col("templated") | (F.col("fixed_words") >= MIN_FIXED_WORDS)
    return items.mapInArrow(extract_windows, schema).withColumn("anchor", is_anchor)


def _build_document_windows(
    documents: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Return document windows that pass a Bloom filter of the item keys (at most 32 MB, no false negatives)."""
    num_windows, window_sizes = items.agg(
        F.count("*"), F.collect_set(F.when(F.col("length") <= window, F.col("length")))
    ).first()
    cells = np.zeros(
        min(1 << (4 * num_windows).bit_length(), MAX_FILTER_CELLS), np.int64
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    cell_masks = (
        items.groupBy(F.col("key").bitwiseAND(len(cells) - 1))
        .agg(F.bit_or(F.expr(bitmask_sql)))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    bloom = documents.sparkSession.sparkContext.broadcast(cells)

    def iter_window_spans(tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for size in window_sizes:
            starts = concat_ranges(
                tokens.firsts[:-1], np.maximum(np.diff(tokens.firsts) - size + 1, 0)
            )
            yield starts, np.broadcast_to(size, len(starts))
        if tokens.slots is not None:
            yield tokens.long_windows(window)

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for tokens in iter_tokenizations(batch["text"]):
                for starts, lengths in iter_window_spans(tokens):
                    keys = tokens.keys(starts, lengths)
                    for shift in _BLOOM_FILTER_SHIFTS:
                        selected = np.flatnonzero(
                            bloom.value[keys & (len(bloom.value) - 1)]
                            >> (keys >> shift & 63)
                            & 1
                        )
                        starts = starts[selected]
                        lengths = lengths[selected]
                        keys = keys[selected]
                    selected = tokens.telling(starts, lengths)
                    starts = starts[selected]
                    lengths = lengths[selected]
                    keys = keys[selected]
                    rows = np.searchsorted(tokens.firsts, starts, "right") - 1
                    columns = (
                        batch["doc_id"].take(rows),
                        keys,
                        starts - tokens.firsts[rows],
                    )
                    yield pa.record_batch(
                        [*columns, tokens.slot_lists(starts, lengths)], column_names
                    )

    column_names = ["doc_id", "key", "position", "slots"]
    return deduplicate_by_id(texts(documents)).mapInArrow(
        extract_windows, "doc_id long, key long, position long, slots array<long>"
    )


def _flag_common_windows(items: DataFrame, is_leak: Column) -> DataFrame:
    """Add a ``stock`` flag for windows that cannot produce a leak unless another window of the item also matches.

    An item's common windows are flagged if they include an anchor and stay below the leak threshold even when
    combined with its slot-only windows. Otherwise, its non-anchor windows are flagged.
    """
    key_flags = items.groupBy("key").agg((F.count("*") > COMMON_USES).alias("common"))
    flagged = join_dimension(items, key_flags, "key")
    matched_words = F.size(
        _collect_distinct_elements(F.sequence("first_word", "last_word"))
    ).alias("matched_words")
    common_by_item = flagged.filter("common OR fixed_words = 0").groupBy(
        "item_key", "item_words"
    )
    common_coverage = common_by_item.agg(
        matched_words, F.bool_or("anchor").alias("anchored")
    )
    with_coverage = join_dimension(
        flagged,
        common_coverage.select(
            "item_key", (F.col("anchored") & ~is_leak).alias("too_little")
        ),
        "item_key",
    )
    is_boilerplate = F.when(F.col("too_little"), F.col("common")).otherwise(
        ~F.col("anchor")
    )
    return materialize(
        with_coverage.select(*items.columns, is_boilerplate.alias("stock"))
    )


def _hits(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Return the matching windows for every document-item pair that could be a leak.

    Joining on boilerplate such as "which of the following statements is true about" would cross join all documents
    and items that contain it. A leak also needs a non-boilerplate match, so boilerplate is only checked for pairs
    that have one. Slot-only windows match any table at any position, so they are only checked at the offset of
    another matching window.
    """
    text_windows = items.filter("fixed_words > 0")
    slot_only_windows = items.filter("fixed_words = 0")
    distinctive_matches = join_dimension(
        windows, text_windows.filter("NOT stock"), "key", "inner"
    )
    boilerplate_candidates = join_dimension(
        distinctive_matches.select("doc_id", "item_key").distinct(),
        text_windows.filter("stock"),
        "item_key",
        "inner",
    )
    matches = distinctive_matches.unionByName(
        boilerplate_candidates.join(windows, ["doc_id", "key"])
    )
    if slot_only_windows.isEmpty():
        return matches
    shift = (F.col("position") - F.col("item_position")).alias("shift")
    slot_candidates = join_dimension(
        matches.filter("templated").select("doc_id", "item_key", shift).distinct(),
        slot_only_windows,
        "item_key",
        "inner",
    )
    aligned_candidates = slot_candidates.withColumn(
        "position", F.col("item_position") + F.col("shift")
    ).drop("shift")
    return matches.unionByName(
        aligned_candidates.join(windows, ["doc_id", "key", "position"])
    )


def _collect_distinct_elements(arrays: Column) -> Column:
    """Aggregate a group's arrays into their distinct elements. At every call site, item length bounds the size."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _count_slot_conflicts(slots: Column) -> Column:
    """Count the excess mappings from one item value to many document values, and from many item names to one."""
    mappings = F.array_distinct(
        F.transform(slots, lambda slot: slot.dropFields("position"))
    )
    name_mappings = F.filter(
        mappings, lambda pair: pair["item_slots"].bitwiseAND(TYPE_BITS) == NAME
    )
    one_to_many_count = F.size(mappings) - F.size(
        F.array_distinct(mappings["item_slots"])
    )
    return (
        one_to_many_count
        + F.size(name_mappings)
        - F.size(F.array_distinct(name_mappings["slots"]))
    )
