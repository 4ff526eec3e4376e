"""Pack tokenized documents into training sequences using best-fit decreasing (Ding et al., 2024)."""

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfrank.llm.corpus import arrow_schema_from_ddl, texts
from shelfrank.llm.tokens import ID_BYTES, build_encoder, pack_token_ids
from shelfrank.llm.words import split_batches
from shelfrank.sources.workspace import materialize

WINDOW = 4096
END_ID = 2
PIECES_PER_GROUP = 20_000

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    documents: DataFrame, vocab_path: str, window: int = WINDOW, eos_id: int = END_ID
) -> DataFrame:
    """Tokenize and pack all rows, returning the columns of ``split_into_pieces`` and ``assign_pieces_to_sequences``.

    Every row is packed, even if its ID is null or duplicated. A null or empty text yields only the EOS token, and
    an empty table yields no pieces.
    """
    return assign_pieces_to_sequences(
        split_into_pieces(documents, vocab_path, window, eos_id), window
    )


def split_into_pieces(
    documents: DataFrame, vocab_path: str, window: int = WINDOW, eos_id: int = END_ID
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the token IDs into full windows plus a remainder.

    Returns one row per piece: doc_id, start, length, doc_tokens, and ``ids`` as little-endian 32-bit integers. A
    document that fits in one window is never split. ``vocab_path`` is read on the driver and its contents broadcast.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(vocab_path).read_text(encoding="utf-8")
    )
    eos_bytes = pack_token_ids([eos_id])
    schema = arrow_schema_from_ddl(_PIECE_SCHEMA)

    def iter_pieces(doc_id: int | None, ids: bytes) -> Iterator[dict]:
        num_tokens = len(ids) // ID_BYTES
        for start in range(0, num_tokens, window):
            chunk = ids[start * ID_BYTES : (start + window) * ID_BYTES]
            yield {
                "doc_id": doc_id,
                "start": start,
                "length": len(chunk) // ID_BYTES,
                "doc_tokens": num_tokens,
                "ids": chunk,
            }

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in split_batches(batches):
            encode = encode or build_encoder(Tokenizer.from_str(tokenizer_json.value))
            rows = zip(
                batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
            )
            pieces = [
                piece
                for doc_id, text in rows
                for piece in iter_pieces(doc_id, encode(text) + eos_bytes)
            ]
            yield pa.RecordBatch.from_pylist(pieces, schema)

    return texts(documents).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def assign_pieces_to_sequences(
    pieces: DataFrame, window: int = WINDOW, group_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence. Other columns are preserved.

    Pieces are hash-partitioned into groups of about ``group_pieces``, which are packed independently. Each group
    has the length distribution of the corpus, so it packs about as efficiently, and the packing step shuffles only
    keys and lengths. Ties on length are broken by doc_id and start. Sequence IDs are unique but not consecutive.
    """
    pieces_df = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            "_piece", F.monotonically_increasing_id()
        )
    )
    num_groups = max(1, math.ceil(pieces_df.count() / group_pieces))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        ordered = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        local_ids, offsets = np.array(
            pack_best_fit(ordered["length"].to_pylist(), window), np.int64
        ).T
        sequence_ids = local_ids * num_groups + key[0].as_py()
        return pa.table(
            {
                "_piece": ordered["_piece"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    # Hashing (doc_id, start) gives the same sequences on any cluster, but duplicate keys would skew the groups.
    is_unique = (
        pieces_df.groupBy("doc_id", "start").count().filter("count > 1").isEmpty()
    )
    group_key = F.pmod(
        F.xxhash64("doc_id", "start") if is_unique else F.xxhash64("_piece"),
        F.lit(num_groups),
    ).alias("_group")
    lengths_df = pieces_df.select(group_key, "_piece", "doc_id", "start", "length")
    assignments_df = lengths_df.groupBy("_group").applyInArrow(
        pack_group, "_piece long, sequence_id long, offset long"
    )
    return pieces_df.join(assignments_df, "_piece").drop("_piece")


def assemble_sequences(
    assigned_pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: sequence_id, tokens, padding, the doc_ids and offsets of its pieces, and ids.

    Token IDs are padded to ``window`` unless the token count is already a power of two.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences_df = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), parts
    )
    padding = F.when(F.bit_count("tokens") == 1, 0).otherwise(window - F.col("tokens"))
    pad_bytes = F.substring(
        F.lit(pad_id.to_bytes(ID_BYTES, "little") * window),
        1,
        (padding * ID_BYTES).cast("int"),
    )
    return sequences_df.select(
        "sequence_id",
        "tokens",
        padding.alias("padding"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.concat(
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)),
            pad_bytes,
        ).alias("ids"),
    )


def pack_best_fit(lengths: Iterable[int], window: int) -> list[tuple[int, int]]:
    """Assign each length to the open sequence with the least sufficient capacity. Return (sequence, offset) pairs."""
    open_sequences = _CapacitySegmentTree(window)
    num_sequences = 0
    assignments = []
    for length in lengths:
        if not 0 < length <= window:
            raise ValueError(
                f"A piece of {length} tokens does not fit a window of {window}."
            )
        if (best_fit := open_sequences.take_tightest(length)) is None:
            best_fit = (num_sequences, window)
            num_sequences = num_sequences + 1
        sequence, capacity = best_fit
        assignments.append((sequence, window - capacity))
        if capacity > length:
            open_sequences.put(sequence, capacity - length)
    return assignments


class _CapacitySegmentTree:
    """A segment tree indexed by remaining capacity. Each node stores the maximum capacity in its subtree."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.most = [0] * (2 * self.leaves)
        self.sequences = [[] for _ in range(window)]

    def put(self, sequence: int, capacity: int) -> None:
        self.sequences[capacity].append(sequence)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop a sequence with the smallest capacity >= ``length``. Return (sequence, capacity), or None if none fits."""
        if self.most[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node if self.most[2 * node] >= length else 2 * node + 1
        capacity = node - self.leaves
        sequence = self.sequences[capacity].pop()
        self._refresh(capacity)
        return sequence, capacity

    def _refresh(self, capacity: int) -> None:
        node = self.leaves + capacity
        self.most[node] = capacity if self.sequences[capacity] else 0
        while node := node // 2:
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])
