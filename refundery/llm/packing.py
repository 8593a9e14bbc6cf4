"""Pack tokenized documents into as few training sequences as possible, splitting only oversized documents.

The packing plan is computed from the histogram of piece lengths (see `patterns`). Slot assignment is
then distributed: the n-th piece of a given length takes the n-th slot of that length. This step uses
only a few numeric columns per piece; token ids are materialized once and joined to the final assignments.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundery.llm.patterns import Layout, plan_layouts
from refundery.llm.tokens import ID_TYPE, Vocabulary
from refundery.operators.groups import with_exclusive_running_sum
from refundery.storage.scratch import materialize

_SLOT_COLUMNS = (
    "slot_length",
    "first_number",
    "end_number",
    "first_sequence",
    "per_sequence",
    "first_offset",
)
_MAX_BROADCAST_SLOTS = 1_000_000


def split_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append the end token and split it into pieces of at most `capacity` tokens.

    Returns `(doc_id, piece, start, length, ids)`. Only a document's last piece can be shorter than
    `capacity`. A null or empty text yields one piece containing only the end token. Rows with a null
    or duplicate id are split like any other, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, got {capacity}")
    encoded = documents.select(
        F.col(key).alias("doc_id"), vocabulary.encode(text).alias("ids")
    )
    num_tokens = (F.length("ids") / ID_TYPE.itemsize).cast("long")
    starts = encoded.select(
        "*",
        F.posexplode(F.sequence(F.lit(0), num_tokens - 1, F.lit(capacity))).alias(
            "piece", "start"
        ),
    )
    first_byte = (F.col("start") * ID_TYPE.itemsize + 1).cast("int")
    pieces = starts.withColumn(
        "ids", F.substring("ids", first_byte, capacity * ID_TYPE.itemsize)
    )
    return pieces.select("doc_id", "piece", "start", num_tokens.alias("length"), "ids")


def pack_pieces(pieces: DataFrame, capacity: int, max_pieces: int = 3) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, overwriting those columns if present.

    Requires `doc_id`, `piece` and `length` columns. Sequences are numbered from 0, have no gaps and hold
    at most `capacity` tokens. Pieces of equal length are assigned in id order, and duplicate rows each
    get their own slot. A piece whose length is null or outside 1 to `capacity` cannot be placed and
    gets nulls. Empty input yields empty output. `max_pieces` limits only the fitted patterns;
    leftover pieces may share a sequence with any number of others.
    """
    length = F.col("length").cast("long").alias("length")
    indexed = materialize(
        pieces.select(
            length,
            F.monotonically_increasing_id().alias("copy"),
            F.struct("*").alias("row"),
        )
    )
    valid_pieces = indexed.filter(F.col("length").between(1, capacity)).select(
        "length", "row.doc_id", "row.piece", "copy"
    )
    histogram = dict(valid_pieces.groupBy("length").count().collect())
    assignments = materialize(
        _assign_slots(valid_pieces, plan_layouts(histogram, capacity, max_pieces))
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed.join(assignments, "copy", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into `(sequence_id, offsets, ids)`, where `offsets` marks the start of each piece."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    sequences = (
        packed_pieces.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces)
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences.select(
        "sequence_id", F.col("pieces.offset").alias("offsets"), token_ids.alias("ids")
    )


def _assign_slots(pieces: DataFrame, layouts: list[Layout]) -> DataFrame:
    """Return `(copy, sequence_id, offset)` for each piece. `layouts` must have been planned for these pieces."""
    slot_ranges = _build_slot_ranges(layouts)
    slots = pieces.sparkSession.createDataFrame(slot_ranges)
    slots = F.broadcast(slots) if len(slot_ranges) <= _MAX_BROADCAST_SLOTS else slots
    numbered = with_exclusive_running_sum(
        pieces, ["length"], ["doc_id", "piece", "copy"], F.lit(1), "number"
    )
    in_range = (F.col("number") >= F.col("first_number")) & (
        F.col("number") < F.col("end_number")
    )
    slot_index = F.col("number") - F.col("first_number")
    return numbered.join(
        slots, (F.col("length") == F.col("slot_length")) & in_range
    ).select(
        "copy",
        (
            F.col("first_sequence")
            + F.call_function("div", slot_index, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset") + slot_index % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def _build_slot_ranges(layouts: list[Layout]) -> pa.Table:
    """Build one row per length and layout, mapping a range of piece numbers to sequences and offsets."""
    slot_ranges = []
    assigned_counts = Counter()
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, count in layout.slots:
            end = assigned_counts[length] + count * layout.repeats
            slot_ranges.append(
                dict(
                    zip(
                        _SLOT_COLUMNS,
                        (
                            length,
                            assigned_counts[length],
                            end,
                            first_sequence,
                            count,
                            offset,
                        ),
                    )
                )
            )
            assigned_counts[length] = end
            offset += length * count
        first_sequence += layout.repeats
    return pa.Table.from_pylist(
        slot_ranges, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )
