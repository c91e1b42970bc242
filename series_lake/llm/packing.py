"""Tokenize documents and pack them into training sequences with little padding."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.execution import spread
from series_lake.llm.batches import (
    binary_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    task_text,
    iter_text_slices,
)
from series_lake.llm.packing_plan import plan_patterns, iter_slots
from series_lake.llm.tokens import Vocabulary
from series_lake.operators.numbering import assign_row_numbers

_SLOT_COLUMNS = (
    "slot_length",
    "first_piece",
    "n_pieces",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only documents longer than ``capacity``.

    Every chunk of a document except the first has exactly ``capacity`` tokens. Returns the id,
    ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``token_ids`` (little-endian uint32 values in one binary value). Other columns are ignored.

    A null or empty text produces one chunk containing only the end id. Every row is treated as a
    document, even if its id is null or duplicated. Empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_batch = partial(
            _chunk_batch, Vocabulary.load(tokenizer_path), end_id, capacity
        )
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield chunk_batch(batch[row_slice])

    texts = spread(
        docs.select(F.col(id_column).alias("id"), task_text(text_column).alias("text"))
    )
    id_type = texts.schema["id"].dataType.simpleString()
    chunks = texts.mapInArrow(
        chunk_partition,
        f"id {id_type}, piece int, start long, length long, token_ids binary",
    )
    return chunks.withColumnRenamed("id", id_column)


def pack_chunks(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Spark computes a histogram of ``length``, :func:`~series_lake.llm.packing_plan.plan_patterns` turns
    its ``capacity`` counts into patterns, and the n-th chunk of a length takes the n-th slot of that
    length. Packing is therefore global, yet only the histogram is collected and the patterns broadcast.

    The two columns overwrite input columns of the same names; others pass through. Chunks of equal
    length are interchangeable and are assigned in their existing row order. A row whose length is null
    or outside 1 to ``capacity`` is kept, with null in both columns. Empty input returns an empty DataFrame.
    """
    # Order longest first: the Parquet writer estimates when a page will be full from the rows seen so far.
    # Shortest first would put thousands of chunks in one page, and codecs never release buffers of that size.
    numbered = assign_row_numbers(chunks, -F.greatest("length", F.lit(0)))
    length = F.col("row.length")
    histogram = np.zeros(capacity + 1, np.int64)
    for n_tokens, count in (
        numbered.filter(length.between(1, capacity)).groupBy(length).count().collect()
    ):
        histogram[n_tokens] = count

    plan = np.array(list(iter_slots(plan_patterns(histogram))), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    plan = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMNS, plan.T)))
    )
    index_in_slot = F.col("number") - F.col("first_piece")
    join_conditions = [
        length == F.col("slot_length"),
        index_in_slot >= 0,
        index_in_slot < F.col("n_pieces"),
    ]
    assigned = numbered.join(F.broadcast(plan), join_conditions, "left")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", index_in_slot, "per_sequence"
    )
    offset = F.col("first_offset") + index_in_slot % F.col("per_sequence") * length
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``token_ids`` and the ``lengths`` of its chunks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _chunk_batch(
    vocabulary: Vocabulary, end_id: int, capacity: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    token_ids, doc_token_offsets = vocabulary.encode(batch["text"])
    n_full_chunks, remainder = np.divmod(np.diff(doc_token_offsets), capacity)
    doc_chunk_offsets = sizes_to_offsets(n_full_chunks + 1)
    doc_indices = offsets_to_parent_indices(doc_chunk_offsets)
    chunk_indices = np.arange(len(doc_indices)) - doc_chunk_offsets[doc_indices]
    lengths = np.where(chunk_indices == 0, remainder[doc_indices] + 1, capacity)
    chunk_token_offsets = sizes_to_offsets(lengths)
    return pa.record_batch(
        {
            "id": batch["id"].take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_token_offsets[:-1]
            - chunk_token_offsets[doc_chunk_offsets[doc_indices]],
            "length": lengths,
            "token_ids": binary_array(
                np.insert(token_ids, doc_token_offsets[1:], end_id), chunk_token_offsets
            ),
        }
    )
