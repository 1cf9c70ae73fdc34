"""Pack tokenised documents into fixed-length sequences with little padding and few document splits.

Documents are tokenised once and split into full-length chunks plus one remainder. Only the histogram of chunk
lengths is collected to the driver, where ``cutting_stock`` converts it into packing patterns. Chunks of the same
length are ranked in input order, and the rank alone determines a chunk's position in the patterns, so token ids
never pass through a sort or aggregation.

Every row is packed, including rows with a null or duplicate id. An empty text produces only the end token.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorpulse.cluster import store
from doorpulse.llm.cutting_stock import Pattern, plan_patterns
from doorpulse.llm.text import to_binary_array, ranges, iter_text_slices
from doorpulse.llm.tokens import ID_TYPE, Encoder
from doorpulse.operators.spread.joins import skew_aware_join

_TOKENISING_BYTES = 1 << 20
_CHUNKS_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, shard long, place long"
_SLOTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["slot_length", "first_rank", "end_rank", "first_position", "copies"],
        pa.int64(),
    )
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    max_padding: float = 0.05,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and pack the tokens, returning one row per document piece.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian uint32 values. If a
    pattern's padding fraction would exceed ``max_padding``, its chunks are concatenated instead and split again at
    sequence boundaries.
    """
    chunks = store(
        _tokenise_into_chunks(docs, tokenizer_file, capacity, end_id),
        compression="zstd",
    )
    chunk_counts = chunks.groupBy("length", "shard").count()
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_offsets = store(chunk_counts.withColumn("earlier", rank_offset))
    histogram = (
        shard_offsets.groupBy("length").agg(F.sum("count"), F.count("*")).collect()
    )
    n_shard_rows = sum(n_shards for _, _, n_shards in histogram)
    patterns = plan_patterns(
        {length: count for length, count, _ in histogram}, capacity
    )
    slots = docs.sparkSession.createDataFrame(
        _build_slot_table(patterns, capacity, max_padding)
    )

    length = F.col("length")
    position = F.col("position")
    piece_offset = F.col("skip")
    rank = F.col("earlier") + F.col("place")
    in_slot = (
        (length == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    head_length = F.least(length, capacity - position % capacity)
    piece_length = F.when(piece_offset == 0, head_length).otherwise(
        length - head_length
    )
    return (
        skew_aware_join(
            chunks,
            shard_offsets,
            ["length", "shard"],
            "count",
            n_keys=n_shard_rows,
            row_bytes=48,
        )
        .join(F.broadcast(slots), in_slot)
        .withColumn("nth", rank - F.col("first_rank"))
        .withColumn(
            "position",
            F.expr(
                f"first_position + (nth DIV copies) * {capacity} + (nth % copies) * length"
            ),
        )
        .withColumn(
            "skip",
            F.explode(
                F.when(head_length < length, F.array(F.lit(0), head_length)).otherwise(
                    F.array(F.lit(0))
                )
            ),
        )
        .select(
            "doc_id",
            (F.col("start") + piece_offset).alias("start"),
            piece_length.alias("length"),
            "doc_tokens",
            F.expr(f"(position + skip) DIV {capacity}").alias("sequence_id"),
            ((position + piece_offset) % capacity).alias("offset"),
            F.substring(
                "ids",
                piece_offset * ID_TYPE.itemsize + 1,
                piece_length * ID_TYPE.itemsize,
            ).alias("ids"),
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its token ``ids``, unpadded ``length`` and piece ``offsets``.

    Sequences are padded to ``capacity``, except those with a power-of-two length, which can be batched as is.
    """
    parts, length = F.col("parts"), F.col("length")
    token_ids = F.aggregate(
        parts["ids"], F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_ids = F.rpad(
        token_ids,
        capacity * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum(length).alias("length"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
        )
        .select(
            "sequence_id",
            length,
            parts["offset"].alias("offsets"),
            F.when(F.bit_count(length) == 1, token_ids)
            .otherwise(padded_ids)
            .alias("ids"),
        )
    )


def _tokenise_into_chunks(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise documents into chunks of at most ``capacity`` tokens.

    ``shard`` is the partition id, and ``place`` is the chunk's index among same-length chunks in that partition.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        """Return the encoder, cached on the worker's broadcast value so its word cache is reused across tasks."""
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        return tokenizer_bc.value["encoder"]

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], _TOKENISING_BYTES):
                token_ids, doc_lengths = get_encoder().encode(texts)
                token_ids = np.insert(token_ids, np.cumsum(doc_lengths), end_id)
                doc_lengths = doc_lengths + 1
                n_chunks = -(-doc_lengths // capacity)
                doc_idx = np.repeat(np.arange(len(doc_lengths)), n_chunks)
                chunk_starts = ranges(np.zeros_like(doc_lengths), n_chunks) * capacity
                chunk_lengths = np.minimum(
                    doc_lengths[doc_idx] - chunk_starts, capacity
                )
                counts = np.bincount(chunk_lengths, minlength=capacity + 1)
                local_ranks = np.empty_like(chunk_lengths)
                local_ranks[np.argsort(chunk_lengths, kind="stable")] = ranges(
                    running_counts, counts
                )
                running_counts += counts
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "start": chunk_starts,
                        "length": chunk_lengths,
                        "doc_tokens": doc_lengths[doc_idx],
                        "ids": to_binary_array(
                            token_ids, chunk_lengths * ID_TYPE.itemsize
                        ),
                        "shard": np.full(len(doc_idx), TaskContext.get().partitionId()),
                        "place": local_ranks,
                    }
                )

    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(tokenise_partition, _CHUNKS_SCHEMA)


def _build_slot_table(
    patterns: list[Pattern], capacity: int, max_padding: float
) -> pa.Table:
    """Build the lookup table that maps each chunk length and rank range to a token position.

    A slot holds ``copies`` consecutive chunks per sequence, starting at ``first_position``. Positions are global
    token offsets across all sequences. The table has at most a few rows per possible length.
    """
    slots = []
    next_rank = Counter()
    overflow_counts = Counter()
    position = 0

    def add_slot(length: int, count: int, first_position: int, copies: int) -> None:
        slots.append(
            dict(
                zip(
                    _SLOTS_SCHEMA.names,
                    (
                        length,
                        next_rank[length],
                        next_rank[length] + count,
                        first_position,
                        copies,
                    ),
                )
            )
        )
        next_rank[length] += count

    for pieces, n_sequences in patterns:
        if sum(length * copies for length, copies in pieces.items()) < capacity * (
            1 - max_padding
        ):
            overflow_counts.update(
                {length: copies * n_sequences for length, copies in pieces.items()}
            )
            continue
        offset = 0
        for length, copies in sorted(pieces.items(), reverse=True):
            add_slot(length, copies * n_sequences, position + offset, copies)
            offset += length * copies
        position += n_sequences * capacity
    for length, count in sorted(overflow_counts.items(), reverse=True):
        add_slot(length, count, position, count)
        position += length * count
    return pa.Table.from_pylist(slots, _SLOTS_SCHEMA)
