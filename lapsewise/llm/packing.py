"""Pack documents into training sequences with balanced compute cost.

With attention masked per document, a chunk of ``n`` tokens costs ``n + n**2 / attention_parity``: a linear term for
the dense layers and a quadratic term for attention. Sequences of equal length can therefore differ widely in cost,
and the slowest one delays the whole training step. To balance them, chunks are processed longest first, and each is
greedily assigned to the lowest-cost sequence with enough remaining capacity.

Only documents longer than a sequence are split, into full-length chunks plus a remainder. Chunks are hash-partitioned
into pools of a few thousand, which are packed independently. This bounds memory per task and mixes the sources. Short
chunks fill the gaps left by long ones, so little padding is needed as long as lengths vary.

Token ids are stored as binary, one little-endian unsigned 32-bit integer each.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from lapsewise.llm.encoding import TOKEN_ID, Encoder, pack_ids
from lapsewise.llm.shipping import broadcast_with_code
from lapsewise.llm.tokens import slice_text_batches

SEQUENCE_TOKENS = 4096
POOL_PIECES = 4096
# Sequence length at which attention costs as much as the dense layers: 12 times the hidden size, here 1024.
ATTENTION_PARITY = 12 * 1024


def tokenize_and_split(
    docs: DataFrame,
    encoder: Encoder,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = POOL_PIECES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split the result into chunks of at most ``capacity`` tokens.

    Each chunk has the document id, ``start``, ``length``, ``doc_tokens``, its token ``ids`` and its packing ``pool``.
    Null or empty text yields only the EOS token. Each row is a separate document, even if its id is null or duplicated
    (e.g. after mixing); rows with the same id are spread across pools. Other columns are ignored.
    """
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)
    eos_bytes = pack_ids([eos_id])

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        occurrences: Counter[int | None] = Counter()
        for batch in slice_text_batches(batches):
            chunks = []
            for doc_id, encoded in zip(
                batch["id"].to_pylist(),
                broadcast_encoder.value.encode(batch["text"]),
                strict=True,
            ):
                token_ids = np.frombuffer(encoded + eos_bytes, TOKEN_ID)
                occurrences[doc_id] += 1
                for start in range(0, len(token_ids), capacity):
                    chunk = token_ids[start : start + capacity]
                    chunks.append(
                        (
                            doc_id,
                            start,
                            len(chunk),
                            len(token_ids),
                            occurrences[doc_id],
                            chunk.tobytes(),
                        )
                    )
            *int_columns, payloads = zip(*chunks, strict=True)
            yield pa.record_batch(
                [
                    *(pa.array(column, pa.int64()) for column in int_columns),
                    pa.array(payloads),
                ],
                column_names,
            )

    column_names = ["id", "start", "length", "doc_tokens", "sighting", "ids"]
    texts_df = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    chunks_df = texts_df.mapInArrow(
        tokenize_partition,
        "id long, start long, length long, doc_tokens long, sighting long, ids binary",
    )
    # The byte count is an upper bound on the token count, so pools stay small even for very long documents.
    num_rows, total_bytes = texts_df.agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    ).first()
    pool = F.pmod(
        F.xxhash64("id", "start", "sighting"),
        F.lit((num_rows + total_bytes // capacity) // pool_pieces + 1),
    )
    return (
        chunks_df.withColumn("pool", pool)
        .drop("sighting")
        .withColumnRenamed("id", id_col)
    )


def pack_pieces(
    chunks_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    attention_parity: float = ATTENTION_PARITY,
) -> DataFrame:
    """Assign each chunk to a sequence, replacing ``pool`` with ``sequence_id`` and ``offset`` (contiguous from 0).

    All other columns are carried through the shuffle, so drop ``ids`` first if only the plan is needed. Ties in length
    are broken by the remaining columns, which makes the plan independent of input row order.
    """
    passthrough_schema = chunks_df.drop("pool", "sequence_id", "offset").schema
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in passthrough_schema.names),
    ]

    def pack_pool(pool: pa.Table) -> pa.Table:
        sorted_chunks = pool.select(passthrough_schema.names).sort_by(sort_keys)
        local_ids, offsets = assign_to_sequences(
            sorted_chunks["length"].to_pylist(), capacity, attention_parity
        )
        global_ids = pa.array(
            np.array(local_ids, np.int64) + (pool["pool"][0].as_py() << 32)
        )
        return sorted_chunks.append_column("sequence_id", global_ids).append_column(
            "offset", pa.array(offsets, pa.int64())
        )

    output_schema = (
        StructType(list(passthrough_schema))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return chunks_df.groupBy("pool").applyInArrow(pack_pool, output_schema.toNullable())


def assign_to_sequences(
    lengths: list[int], capacity: int, attention_parity: float
) -> tuple[list[int], list[int]]:
    """Return the sequence id and offset of each chunk. ``lengths`` must be sorted in descending order.

    Starts with the minimum number of sequences for the total length, and adds one only when a chunk fits in none.
    """
    num_sequences = math.ceil(sum(lengths) / capacity)
    available_heap = [(0.0, sequence_id, 0) for sequence_id in range(num_sequences)]
    pending_heap: list[tuple[int, float, int]] = []
    sequence_ids, offsets = [], []
    for length in lengths:
        while pending_heap and pending_heap[0][0] + length <= capacity:
            used_tokens, cost, sequence_id = heappop(pending_heap)
            heappush(available_heap, (cost, sequence_id, used_tokens))
        cost, sequence_id, used_tokens = (
            heappop(available_heap) if available_heap else (0.0, num_sequences, 0)
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens)
        heappush(
            pending_heap,
            (
                used_tokens + length,
                cost + length + length**2 / attention_parity,
                sequence_id,
            ),
        )
    return sequence_ids, offsets


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and the chunk ``lengths`` that define attention boundaries.

    Each sequence is padded to ``capacity`` unless its length is a power of two.
    """
    chunks = F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        chunks, F.sum("length").alias("filled")
    )
    concatenated_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    byte_length = (padded_length(F.col("filled"), capacity) * TOKEN_ID.itemsize).cast(
        "int"
    )
    padded_ids = F.rpad(concatenated_ids, byte_length, F.lit(pack_ids([pad_id])))
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def padded_length(num_tokens: Column, capacity: int = SEQUENCE_TOKENS) -> Column:
    """Return the length of a sequence after padding."""
    return F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(capacity)
