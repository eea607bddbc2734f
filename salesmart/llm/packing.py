"""Pack document pieces into as few fixed-length training sequences as possible.

Only the length histogram, which has at most ``capacity`` entries, is collected to the driver. It is
used to plan how many sequences to fill with each configuration. Pieces are then ranked within each
length, and a piece's rank determines its slot in the plan.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.packing_plan import Plan, plan_sequences
from salesmart.llm.support import arrays
from salesmart.llm.support.staging import staging_conf, task_count
from salesmart.runtime.scratch import materialize

_STORED_BYTES_PER_BUCKET = 16 * 1024 * 1024


def pack_pieces(pieces: DataFrame, *, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``, as returned by
    ``tokenize_into_pieces``; other columns are passed through. Every row gets its own slot,
    including duplicates. Sequences are numbered from 0. Raises ``ValueError`` if a length is null
    or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    row_struct = F.struct("*").alias("row")
    with staging_conf(spark):
        staged_df = pieces.drop("sequence_id", "offset").select(
            "doc_id", "piece", "length", row_struct
        )
        staged_df = materialize(staged_df, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(staged_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slot_runs_bc = spark.sparkContext.broadcast(
        _slot_runs(plan_sequences(histogram, capacity))
    )

    def assign_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        (
            piece_lengths,
            first_slots,
            first_sequences,
            slots_per_sequence,
            first_offsets,
        ) = slot_runs_bc.value
        slot = first_slots[np.searchsorted(piece_lengths, lengths)] + ranks.to_numpy()
        run = np.searchsorted(first_slots, slot, side="right") - 1
        sequence, position = np.divmod(slot - first_slots[run], slots_per_sequence[run])
        columns = [
            first_sequences[run] + sequence,
            first_offsets[run] + position * piece_lengths[run],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    slot = F.arrow_udf(assign_slots, "sequence_id long, offset long")("length", "rank")
    return _rank_by_length(staged_df).withColumn("slot", slot).select("row.*", "slot.*")


def _rank_by_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, salting the window with ``lane`` to avoid skew."""
    num_salts = task_count(pieces, _STORED_BYTES_PER_BUCKET)
    salted_df = pieces.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_salts))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    start_ranks = salted_df.groupBy("length", "lane").count()
    start_ranks = start_ranks.select(
        "length", "lane", (running_total - F.col("count")).alias("start")
    )
    salted_window = Window.partitionBy("length", "lane").orderBy("doc_id", "piece")
    numbered_df = salted_df.withColumn("number", F.row_number().over(salted_window))
    rank = F.col("start") + F.col("number") - 1
    return numbered_df.join(start_ranks, ["length", "lane"]).withColumn("rank", rank)


def _slot_runs(plan: Plan) -> tuple[np.ndarray, ...]:
    """Return a plan's slots sorted by piece length, as one run per configuration and length."""
    runs, first_sequence = [], 0
    for configuration, num_sequences in sorted(plan.items()):
        offset = 0
        for length, repeats in configuration:
            runs.append(
                (length, repeats * num_sequences, first_sequence, repeats, offset)
            )
            offset += length * repeats
        first_sequence += num_sequences
    lengths, slot_counts, *other_columns = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T.copy()
    )
    return lengths, arrays.sizes_to_offsets(slot_counts), *other_columns
