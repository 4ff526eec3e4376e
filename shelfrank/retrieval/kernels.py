"""Per-task top-k search kernels: score a batch of users against one block of items and keep the top matches.

A fast float32 matrix product selects candidates, using a margin that covers its worst-case error. The candidates
are then rescored pair by pair in float64. Unlike the last digits of a matrix product, that score does not depend
on how the work was batched, so identical vectors always tie.

Norms and coarse scores are relative to the block's centroid, which shifts all of a user's scores equally. Trained
vectors of rare items cluster together far from the origin, so they can only be pruned by norm after centring.
A block that is clustered into cells is pruned by angle instead, which also works when all norms are equal.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MATCH_SCHEMA = "user_id bigint, wanted int, item_rank int, item_id bigint, score double"
_MATCH_ARROW_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "wanted": pa.int32(),
        "item_rank": pa.int32(),
        "item_id": pa.int64(),
        "score": pa.float64(),
    }
)

# Scores per batch. They are scanned repeatedly and should fit in CPU cache, but cell search needs large user batches.
_STRIP_SCORES, _CELL_SCORES = 1 << 19, 1 << 21
_MIN_USER_BATCH_SIZE = 48
_ITEM_BATCH_SIZE = 1 << 13
_PAIR_BATCH_SIZE = 1 << 9
# Near-ties all become candidates. Above this many pairs, the candidates are reduced to the exact top-k so far.
_SHORTLIST_PAIRS = 1 << 16
# Large cells are split into cones of at most this many items. Their scores are copied, so the batches are smaller.
_CONE_ITEMS = 1 << 10
_CONE_SCORES = _STRIP_SCORES // 4
# The matches do not depend on the centroid, so the median of a sample of this size is sufficient.
_CENTROID_SAMPLE_SIZE = 1 << 10


def to_double_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of same-dimension vectors to a float64 matrix."""
    return _to_native_matrix(vectors).astype(np.float64)


def _to_native_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_match_table(matches: Iterator[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches(matches, _MATCH_ARROW_SCHEMA)


class Block(NamedTuple):
    """A block of items sorted by cell and then by descending norm, measured from the centroid ``centre``.

    ``vectors`` keep their input precision, and ``longest`` is the maximum norm, or 1 if all norms are zero.
    ``by_id`` holds the indices in id order, and ``lower_copies`` counts each item's duplicates with a lower id.
    """

    ids: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    longest: float
    norms: np.ndarray
    cells: np.ndarray
    by_id: np.ndarray
    lower_copies: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> "Block":
        ids, vectors = items["item_id"].to_numpy(), _to_native_matrix(items["factors"])
        cells = (
            items["cell"].to_numpy()
            if "cell" in items.column_names
            else np.zeros(len(ids), np.int32)
        )
        chunks = [
            slice(start, start + _ITEM_BATCH_SIZE)
            for start in range(0, len(ids), _ITEM_BATCH_SIZE)
        ]
        centroid = np.median(
            vectors[:: 1 + len(ids) // _CENTROID_SAMPLE_SIZE].astype(np.float64), axis=0
        )
        norms = np.concatenate(
            [np.linalg.norm(vectors[chunk] - centroid, axis=1) for chunk in chunks]
        )
        # Sorting by a random projection makes duplicates adjacent among vectors of equal norm.
        direction = np.random.default_rng(0).normal(size=vectors.shape[1])
        projections = np.concatenate(
            [(vectors[chunk] * direction).sum(axis=1) for chunk in chunks]
        )
        order = np.lexsort((ids, projections, -norms, cells))
        ids, vectors, norms, cells = (
            ids[order],
            vectors[order],
            norms[order],
            cells[order],
        )
        is_new_vector = [
            (vectors[1:][chunk] != vectors[:-1][chunk]).any(axis=1) for chunk in chunks
        ]
        return cls(
            ids=ids,
            vectors=vectors,
            centre=centroid,
            longest=norms.max() or np.float64(1),
            norms=norms,
            cells=cells,
            by_id=np.argsort(ids),
            lower_copies=_positions_within_groups(
                np.concatenate([[0], *is_new_vector]).cumsum()
            ).astype(np.int32),
        )

    def coarse(self, indices: slice | np.ndarray) -> np.ndarray:
        """Return the centred vectors at ``indices`` as float32, scaled so that the block's maximum norm is 1."""
        vectors = self.vectors[indices] - self.centre
        return np.multiply(
            vectors, 1 / self.longest, out=np.empty(vectors.shape, np.float32)
        )


class Cone(NamedTuple):
    """A bounding cone for the block indices ``items``: within angle ``radius`` of ``axis``, norm up to ``length``."""

    items: np.ndarray
    axis: np.ndarray
    radius: float
    length: float

    @classmethod
    def around(cls, block: Block, indices: np.ndarray) -> "Cone":
        """Build the bounding cone for ``indices``. A zero item vector or axis counts as orthogonal to everything."""
        vectors = block.vectors[indices].astype(np.float64)
        norms = np.linalg.norm(vectors, axis=1)
        vector_sum = vectors.sum(axis=0)
        axis = vector_sum / (np.linalg.norm(vector_sum) or 1)
        min_cosine = (vectors @ axis / np.where(norms > 0, norms, 1)).min()
        return cls(
            indices,
            axis.astype(np.float32),
            float(np.arccos(min_cosine.clip(-1, 1))),
            norms.max(),
        )


class BlockSearch:
    """Top-k search for a batch of users over one block of items.

    ``users`` has the columns ``user_id``, ``factors`` and ``wanted`` (k). Optional columns are ``floor`` (the minimum
    score), ``seen`` (items of this block to exclude) and ``cells`` (the cells to probe). With ``decimals``, scores
    equal to that many places tie. Coarse scores, thresholds and margins are fractions of the maximum possible score.
    """

    def __init__(self, users: pa.RecordBatch, block: Block, decimals: int | None):
        self.users = users
        self.block = block
        self.decimals = decimals
        self.vectors = to_double_matrix(users["factors"])
        self.wanted = users["wanted"].to_numpy().astype(np.int64)
        norms = np.linalg.norm(self.vectors, axis=1)
        self.is_zero = norms == 0
        norms[self.is_zero] = 1.0
        self.coarse = (self.vectors / norms[:, None]).astype(np.float32)

        max_scores = norms * block.longest
        columns = users.schema.names
        precision = (
            np.finfo(np.float32).eps
            + 2 * np.finfo(float).eps * np.linalg.norm(block.centre) / block.longest
        )
        error_bound = (self.vectors.shape[1] + 4) * precision
        self.margin = (
            2 * error_bound + (10.0**-decimals if decimals else 0.0) / max_scores
        )
        threshold = users["floor"].to_numpy() if "floor" in columns else -np.inf
        self.floor = (threshold - self.vectors @ block.centre) / max_scores
        self.seen = (
            users["seen"]
            if "seen" in columns
            else pa.nulls(len(users), pa.list_(pa.int64()))
        )
        self.seen_count = pc.list_value_length(self.seen).fill_null(0).to_numpy()

    def everywhere(self) -> Iterator[pa.RecordBatch]:
        """Return the exact matches over the whole block, pruning items that cannot rank in the top k."""
        return self._by_direction() if self.block.cells.any() else self._by_length()

    def _by_length(self) -> Iterator[pa.RecordBatch]:
        """Prune by norm: seed the threshold from the highest-norm items and skip items that cannot reach it."""
        item_count = len(self.block.ids)
        norms = self.block.norms / self.block.longest
        first_chunk = self.block.coarse(slice(_ITEM_BATCH_SIZE))
        for k in np.unique(self.wanted):
            user_rows = np.flatnonzero(self.wanted == k)
            seed_count = max(4 * k, min(item_count // 32, _ITEM_BATCH_SIZE), 256)
            if 2 * seed_count < item_count:
                for rows in _batch_rows_by_width(
                    user_rows, np.full(len(user_rows), seed_count), _STRIP_SCORES
                ):
                    for _, scores in self._scores(rows, seed_count, first_chunk):
                        self.floor[rows] = np.maximum(
                            self.floor[rows], _kth_score_lower_bound(scores, k)
                        )
            scan_widths = np.maximum(
                np.searchsorted(-norms, self.margin - self.floor, side="right"), 1
            )
            for rows in _batch_rows_by_width(
                user_rows, scan_widths[user_rows], _STRIP_SCORES, _ITEM_BATCH_SIZE
            ):
                pairs = np.empty((2, 0), np.intp)
                for offset, scores in self._scores(
                    rows, scan_widths[rows[0]], first_chunk
                ):
                    hit_rows, columns = self._shortlist(rows, scores, k, offset)
                    pairs = np.hstack([pairs, (rows[hit_rows], columns)])
                    if pairs.shape[1] > max(_SHORTLIST_PAIRS, 2 * k * len(rows)):
                        pairs = pairs[:, self._best(*pairs)[0]]
                yield self._ranked(*pairs)

    def _by_direction(self) -> Iterator[pa.RecordBatch]:
        """Prune by angle: skip cones that cannot reach a user's threshold, which is their k-th best score so far."""
        if self.seen_count.any():
            raise ValueError(
                "Seen items cannot be left out of a block that is grouped into cells."
            )
        k = self.wanted.max()
        top_scores = np.full((len(self.users), k), -np.inf, np.float32)
        candidates = [
            (np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.float32))
        ]
        num_added = 0
        for rows, items, scores in self._cone_scores(k):
            has_candidates = scores.max(axis=1) >= self.floor[rows] - self.margin[rows]
            if not has_candidates.any():
                continue
            rows = rows[has_candidates]
            scores = scores[has_candidates]
            top_scores[rows] = np.partition(np.hstack([top_scores[rows], scores]), -k)[
                :, -k:
            ]
            self.floor[rows] = np.maximum(self.floor[rows], top_scores[rows, 0])
            is_candidate = scores >= (self.floor[rows] - self.margin[rows])[:, None]
            hit_rows, columns = np.divmod(np.flatnonzero(is_candidate), len(items))
            candidates.append(
                (
                    rows.astype(np.int32)[hit_rows],
                    items.astype(np.int32)[columns],
                    scores[hit_rows, columns],
                )
            )
            num_added += len(hit_rows)
            if num_added > max(_SHORTLIST_PAIRS, top_scores.size):
                candidates = [self._contenders(candidates, 2 * top_scores.size)]
                num_added = 0
        yield self._ranked(*self._contenders(candidates)[:2])

    def _cone_scores(
        self, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield user rows, item indices and coarse scores for each user's nearest cone, then for unpruned cones."""
        block = self.block

        def score_cone(
            user_rows: np.ndarray, cone: Cone
        ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            vectors = block.coarse(cone.items).T.copy()
            batch_size = 1 + _CONE_SCORES // max(len(cone.items), k)
            for start in range(0, len(user_rows), batch_size):
                rows = user_rows[start : start + batch_size]
                yield rows, cone.items, self.coarse[rows] @ vectors
                # The caller has raised the thresholds by now. A non-positive threshold cannot prune any direction.
                min_cosine = (
                    (self.floor[rows] - self.margin[rows]) * block.longest
                    + score_offsets[rows]
                ) / max_norm
                max_angles[rows] = np.where(
                    min_cosine > 0, np.arccos(min_cosine.clip(0, 1)), np.pi
                )

        # Among duplicate vectors, only the k lowest ids can rank in the top k.
        eligible = np.flatnonzero(block.lower_copies < k)
        cells = np.split(eligible, np.flatnonzero(np.diff(block.cells[eligible])) + 1)
        chunks = (
            cell[start : start + _CONE_ITEMS]
            for cell in cells
            for start in range(0, len(cell), _CONE_ITEMS)
        )
        cones = [Cone.around(block, items) for items in chunks]
        axes = np.stack([cone.axis for cone in cones], axis=1)
        max_norm = max(cone.length for cone in cones) or 1
        user_batches = np.array_split(
            self.coarse, 1 + len(self.users) * len(cones) // _CONE_SCORES
        )
        nearest_cone = np.concatenate(
            [(batch @ axes).argmax(axis=1) for batch in user_batches]
        )
        score_offsets = (
            self.vectors
            @ block.centre
            / np.where(self.is_zero, 1, np.linalg.norm(self.vectors, axis=1))
        )
        # Per user, the maximum angle at which an item can still qualify. The tolerance exceeds the cosine's error.
        max_angles = np.full(len(self.users), np.pi, np.float32)
        tolerance = (len(axes) + 32) * np.finfo(np.float32).eps
        for cone_idx, cone in enumerate(cones):
            yield from score_cone(np.flatnonzero(nearest_cone == cone_idx), cone)
        for cone_idx, cone in enumerate(cones):
            in_range = self.coarse @ cone.axis + tolerance >= np.cos(
                np.minimum(max_angles + cone.radius, np.pi)
            )
            yield from score_cone(
                np.flatnonzero(in_range & (nearest_cone != cone_idx)), cone
            )

    def _contenders(
        self, candidates: list[tuple[np.ndarray, ...]], limit: float = np.inf
    ) -> tuple[np.ndarray, ...]:
        """Drain ``candidates`` and return those meeting their threshold, or the exact top-k if over ``limit`` do."""
        rows, columns, scores = map(np.concatenate, zip(*candidates))
        candidates.clear()
        selected = np.flatnonzero(scores >= (self.floor - self.margin)[rows])
        if len(selected) > limit:
            selected = selected[self._best(rows[selected], columns[selected])[0]]
        return rows[selected], columns[selected], scores[selected]

    def in_cells(self) -> Iterator[pa.RecordBatch]:
        """Yield the top matches among the items in each user's ``cells``."""

        def explode_probes(
            cells: pa.Array,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            user_idx = pc.list_parent_indices(cells).to_numpy()
            cell_ids = cells.flatten().to_numpy()
            starts, ends = (
                np.searchsorted(self.block.cells, cell_ids, side)
                for side in ("left", "right")
            )
            return (
                user_idx[starts < ends],
                starts[starts < ends],
                (ends - starts)[starts < ends],
            )

        user_idx, _, sizes = explode_probes(self.users["cells"])
        coarse_vectors = self.block.coarse(slice(None))
        widths = np.bincount(user_idx, sizes, len(self.users)).astype(np.int64)
        for rows in _batch_rows_by_width(
            np.flatnonzero(widths), widths[widths > 0], _CELL_SCORES
        ):
            # The scores for all of a user's cells are concatenated into one row.
            user_idx, cell_starts, sizes = explode_probes(
                self.users["cells"].take(rows)
            )
            width = widths[rows[0]]
            offsets = (
                user_idx * width
                + (np.cumsum(sizes) - sizes)
                - (np.cumsum(widths[rows]) - widths[rows])[user_idx]
            )
            scores = np.full(len(rows) * width, -np.inf, np.float32)
            cell_order = np.argsort(cell_starts, kind="stable")
            for probes in np.split(
                cell_order, np.flatnonzero(np.diff(cell_starts[cell_order])) + 1
            ):
                items = coarse_vectors[cell_starts[probes[0]] :][: sizes[probes[0]]]
                scores[offsets[probes, None] + np.arange(len(items))] = (
                    self.coarse[rows[user_idx[probes]]] @ items.T
                )
            hit_rows, positions = self._shortlist(
                rows, scores.reshape(-1, width), self.wanted[rows].max()
            )
            positions += hit_rows * width
            probes = np.searchsorted(offsets, positions, side="right") - 1
            yield self._ranked(
                rows[hit_rows], cell_starts[probes] + positions - offsets[probes]
            )

    def _scores(
        self, rows: np.ndarray, width: int, first_chunk: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield coarse scores for the ``width`` highest-norm items, with ineligible items masked as ``-inf``.

        Scores come in chunks of bounded width, each with the offset of its first item, until no remaining item can
        reach a threshold. ``first_chunk`` caches the coarse vectors of the first chunk, which every user batch needs.
        """
        block = self.block
        seen = self.seen.take(rows)
        user_vectors = self.coarse[rows]
        seen_rows = pc.list_parent_indices(seen).to_numpy()
        seen_columns = block.by_id[
            np.searchsorted(block.ids, seen.flatten().to_numpy(), sorter=block.by_id)
        ]
        # Duplicate vectors tie for every user, and all items tie for a zero user vector, so only low ids can qualify.
        max_rank = (self.wanted[rows] + self.seen_count[rows]).max()
        for start in range(0, width, _ITEM_BATCH_SIZE):
            chunk = slice(start, min(start + _ITEM_BATCH_SIZE, width))
            if (
                start
                and block.norms[start] / block.longest
                < (self.floor[rows] - self.margin[rows]).min()
            ):
                return
            scores = (
                user_vectors @ (block.coarse(chunk) if start else first_chunk[chunk]).T
            )
            in_chunk = (seen_columns >= start) & (seen_columns < chunk.stop)
            scores[seen_rows[in_chunk], seen_columns[in_chunk] - start] = -np.inf
            scores[:, block.lower_copies[chunk] >= max_rank] = -np.inf
            if self.is_zero[rows].any():
                scores[
                    np.ix_(
                        self.is_zero[rows],
                        block.ids[chunk] > block.ids[block.by_id[:max_rank][-1]],
                    )
                ] = -np.inf
            yield start, scores

    def _shortlist(
        self, rows: np.ndarray, scores: np.ndarray, k: int, offset: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column (shifted by ``offset``) of every coarse score that may be in the top ``k``."""

        def meets_threshold() -> np.ndarray:
            return (
                scores
                >= (self.floor[rows] - self.margin[rows])
                .clip(-2, 2)
                .astype(np.float32)[:, None]
            )

        # After the first chunk, raising the threshold is rarely worth the cost.
        if not offset or np.count_nonzero(is_candidate := meets_threshold()) > k * len(
            rows
        ):
            self.floor[rows] = np.maximum(
                self.floor[rows], _kth_score_lower_bound(scores, k)
            )
            is_candidate = meets_threshold()
        hit_rows, columns = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
        return hit_rows, offset + columns

    def _best(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rescore the pairs in float64 and return the indices, ranks and exact scores of each user's top k."""
        block = self.block
        scores = np.empty(len(rows))
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            scores[batch] = (
                self.vectors[rows[batch]] * block.vectors[columns[batch]]
            ).sum(axis=1) + 0.0
        order = np.lexsort(
            (
                block.ids[columns],
                -(scores.round(self.decimals) if self.decimals else scores),
                rows,
            )
        )
        ranks = _positions_within_groups(rows[order]) + 1
        in_top_k = ranks <= self.wanted[rows[order]]
        return order[in_top_k], ranks[in_top_k], scores[order[in_top_k]]

    def _ranked(self, rows: np.ndarray, columns: np.ndarray) -> pa.RecordBatch:
        top_indices, ranks, scores = self._best(rows, columns)
        users = self.users.select(["user_id", "wanted"]).take(rows[top_indices])
        match_columns = [
            ranks.astype(np.int32),
            self.block.ids[columns[top_indices]],
            scores,
        ]
        return pa.record_batch(
            [*users.columns, *match_columns], schema=_MATCH_ARROW_SCHEMA
        )


def _kth_score_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a usually tight lower bound on each row's k-th highest score: the k-th highest group maximum."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    group_size = max(1, scores.shape[1] // max(8 * k, 512))
    maxima = (
        scores[:, : scores.shape[1] // group_size * group_size]
        .reshape(len(scores), group_size, -1)
        .max(axis=1)
    )
    return np.partition(maxima, -k, axis=1)[:, -k]


def _positions_within_groups(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group of equal keys. ``keys`` must be sorted."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys)))


def _batch_rows_by_width(
    rows: np.ndarray, widths: np.ndarray, batch_scores: int, chunk_size: float = np.inf
) -> Iterator[np.ndarray]:
    """Yield batches of similar-width rows, widest first, each with about ``batch_scores`` scores per item chunk."""
    order = np.argsort(-widths, kind="stable")
    start = 0
    while start < len(order):
        end = start + max(
            _MIN_USER_BATCH_SIZE, batch_scores // min(widths[order[start]], chunk_size)
        )
        yield rows[order[start:end]]
        start = end
