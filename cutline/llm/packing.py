"""Pack documents into fixed-length training sequences by concatenating their tokens and splitting the stream.

The first pass tokenises each document and records its offset within its partition. A prefix sum over the partition
totals converts that to a global offset, and the second pass splits the stream into sequences. Splitting does not
shuffle tokens, and only the final sequence can need padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    call_function,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    substring,
    transform,
)

from cutline.llm.arrays import let
from cutline.llm.batches import (
    Columns,
    add_arrow_columns,
    to_list_array,
    map_slices,
    sanitise_text,
)
from cutline.llm.tables import materialise_as_parquet
from cutline.llm.vocabulary import (
    BYTE_BPE_FILE,
    TOKEN_ID_DTYPE,
    load_byte_bpe,
    resolve_tokenizer_path,
)
from cutline.runtime import broadcast_if_small

SEQUENCE_LENGTH = 1024


def pack_documents(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise documents and split them at sequence boundaries, returning one row per segment.

    Each document is encoded as its token ids followed by ``end_id``, for a total of ``doc_tokens``. A segment holds
    ``length`` tokens from position ``start``, stored in ``ids`` as little-endian 32-bit integers, and is located at
    ``offset`` within sequence ``sequence_id``.

    A null or empty text yields only ``end_id``, and a long text spans multiple sequences. Rows with null or duplicate
    keys are still packed. Other columns are ignored, and empty input returns no rows. Documents are concatenated in
    input partition order.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    path = resolve_tokenizer_path(tokenizer_path, BYTE_BPE_FILE)
    # Materialise to fix the offsets: they depend on row order, which can change if a partition is recomputed.
    tokenised = materialise_as_parquet(
        _tokenise(docs.select(col(key).cast("long"), sanitise_text(text)), path, end_id)
    )
    with_offsets = tokenised.join(
        broadcast_if_small(_compute_partition_offsets(tokenised)), "partition"
    )
    segments = let(
        col("ids"), lambda ids: _split_at_sequence_boundaries(ids, sequence_length)
    )
    return with_offsets.select("doc_id", "doc_tokens", inline(segments))


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble segments into one row per sequence.

    Each row has ``input_ids``, ``n_tokens`` before padding, and the ``doc_ids`` and ``offsets`` of its segments.
    A short sequence is padded to ``sequence_length`` unless its length is a power of two.
    """
    sorted_segments = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("n_tokens")
    )

    def concat_and_pad(buffers: list[bytes]) -> np.ndarray:
        ids = np.frombuffer(b"".join(buffers), TOKEN_ID_DTYPE)
        pad_length = 0 if len(ids).bit_count() == 1 else sequence_length - len(ids)
        return (
            np.pad(ids, (0, pad_length), constant_values=pad_id) if pad_length else ids
        )

    def build_input_ids(segment_tokens: pa.Array) -> Columns:
        return {
            "input_ids": to_list_array(
                [concat_and_pad(row) for row in segment_tokens.to_pylist()]
            )
        }

    assembled = add_arrow_columns(
        sequences, build_input_ids, [col("pieces.ids")], "input_ids array<int>"
    )
    return assembled.withColumns(
        {"doc_ids": col("pieces.doc_id"), "offsets": col("pieces.offset")}
    ).drop("pieces")


def _tokenise(texts: DataFrame, path: str, end_id: int) -> DataFrame:
    end_token_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def tokenise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        running_total = 0
        for batch in batches:
            ids = [
                load_byte_bpe(path).encode(text).tobytes() + end_token_bytes
                for text in batch[1].to_pylist()
            ]
            token_counts = np.array(
                [len(encoded) // TOKEN_ID_DTYPE.itemsize for encoded in ids]
            )
            yield {
                "doc_id": batch[0],
                "partition": np.full(len(ids), TaskContext.get().partitionId()),
                "tokens_before": running_total + np.cumsum(token_counts) - token_counts,
                "doc_tokens": token_counts,
                "ids": ids,
            }
            running_total += token_counts.sum()

    return map_slices(
        texts,
        tokenise_partition,
        "doc_id long, partition long, tokens_before long, doc_tokens long, ids binary",
    )


def _compute_partition_offsets(tokenised: DataFrame) -> DataFrame:
    """Compute each partition's starting token offset. The global window only processes one row per partition."""
    totals = tokenised.groupBy("partition").agg(F.sum("doc_tokens").alias("total"))
    running_total = F.sum("total").over(
        Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, 0)
    )
    return totals.select(
        "partition", (running_total - col("total")).alias("partition_start")
    )


def _split_at_sequence_boundaries(ids: Column, sequence_length: int) -> Column:
    """Split a document into an array of segments. Slicing before exploding avoids copying all of ``ids`` per row."""
    doc_start = col("partition_start") + col("tokens_before")
    doc_end = doc_start + col("doc_tokens")
    sequence_ids = sequence(
        *[
            call_function("div", pos, lit(sequence_length))
            for pos in (doc_start, doc_end - 1)
        ]
    )

    def build_segment(sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_length
        segment_start = greatest(doc_start, sequence_start)
        start = segment_start - doc_start
        length = least(doc_end, sequence_start + sequence_length) - segment_start
        return struct(
            substring(
                ids,
                start * TOKEN_ID_DTYPE.itemsize + 1,
                length * TOKEN_ID_DTYPE.itemsize,
            ).alias("ids"),
            start.alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (segment_start - sequence_start).alias("offset"),
        )

    return transform(sequence_ids, build_segment)
