"""Sequence packing using shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is built from a histogram of piece lengths, whose size is bounded by the sequence length regardless
of corpus size. The plan lists patterns of lengths and the number of sequences that use each. Pieces are then assigned
to slots in the patterns by their rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import get_shuffle_partitions
from playmart.storage.scratch import materialize
from playmart.storage.tables import create_small_df

# Run-length encoded piece lengths as (length, repeats) pairs, longest first.
PackingPattern = tuple[tuple[int, int], ...]

_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, repeats bigint, first_sequence bigint, first_offset bigint"


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[PackingPattern, int]]:
    """Return (pattern, sequence count) pairs that cover every piece in the histogram.

    Lengths are processed in descending order and added to the shortest packs with enough space. New packs are
    created only when no existing pack has space, and are filled with as many pieces of that length as fit.
    """
    pack_heap, tie_breaker = [], count()

    def push_pack(used_tokens: int, pattern: PackingPattern, n_sequences: int) -> None:
        if used_tokens and n_sequences:
            heapq.heappush(
                pack_heap, (used_tokens, next(tie_breaker), pattern, n_sequences)
            )

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and pack_heap and pack_heap[0][0] + length <= capacity:
            used_tokens, _, pattern, n_sequences = heapq.heappop(pack_heap)
            n_assigned = min(remaining, n_sequences)
            last_length, repeats = pattern[-1]
            extended_pattern = (
                (*pattern[:-1], (length, repeats + 1))
                if last_length == length
                else (*pattern, (length, 1))
            )
            push_pack(used_tokens + length, extended_pattern, n_assigned)
            push_pack(used_tokens, pattern, n_sequences - n_assigned)
            remaining -= n_assigned
        max_per_pack = capacity // length
        push_pack(
            max_per_pack * length, ((length, max_per_pack),), remaining // max_per_pack
        )
        push_pack(
            remaining % max_per_pack * length, ((length, remaining % max_per_pack),), 1
        )
    return sorted(
        ((pattern, n_sequences) for _, _, pattern, n_sequences in pack_heap),
        reverse=True,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "start")
) -> DataFrame:
    """Pack rows by their `length` column, adding a zero-based `sequence_id` and a contiguous `offset` within it.

    Existing columns with those two names are replaced, and all others are preserved. Pieces of equal length are
    ranked by the `order_by` columns, which may contain nulls. Ties and duplicate rows each get their own slot.
    Raises ValueError if a length is null or outside 1 to `capacity`. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Safe to broadcast: at most 3 patterns per length, each with fewer than sqrt(2 * capacity) distinct lengths.
    slots = F.broadcast(
        create_small_df(
            spark, _generate_slots(plan_patterns(histogram, capacity)), _SLOT_SCHEMA
        )
    )
    assigned = (
        _rank_within_length(pieces, histogram, order_by)
        .join(slots, "length")
        .where("rank >= first_rank AND rank < end_rank")
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV repeats")
    offset = F.expr("first_offset + (rank - first_rank) % repeats * length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Aggregate packed `token_pieces` into one row per sequence, with padded `ids` and per-piece `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            F.expr("pieces.doc_id doc_ids"),
            F.expr("pieces.length lengths"),
        )
    )


def _generate_slots(
    patterns: list[tuple[PackingPattern, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_SCHEMA` row for each length in each pattern, with its rank range and starting position."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_sequences in patterns:
        offset = 0
        for length, repeats in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * n_sequences, repeats, first_sequence, offset
            next_rank[length] += repeats * n_sequences
            offset += repeats * length
        first_sequence += n_sequences


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], order_by: Sequence[str]
) -> DataFrame:
    """Return each piece's `length`, its zero-based `rank` within that length, and its columns as the struct `row`.

    To avoid skew, frequent lengths are salted into buckets of about a quarter of the average partition size. With P
    partitions there are at most 4P more buckets than distinct lengths, so their counts can be collected to the driver.
    """
    spark = pieces.sparkSession
    bucket_size = sum(histogram.values()) // (4 * get_shuffle_partitions(spark)) + 1
    salt_counts = [
        (length, -(-n_pieces // bucket_size)) for length, n_pieces in histogram.items()
    ]
    keyed = pieces.select(
        "length", F.struct(*order_by).alias("key"), F.struct("*").alias("row")
    )
    salted = keyed.join(
        F.broadcast(create_small_df(spark, salt_counts, "length bigint, salts bigint")),
        "length",
    )
    salted = salted.withColumn("salt", F.pmod(F.xxhash64("key"), "salts"))

    next_rank, offset_rows = Counter(), []
    for length, salt, n_pieces in sorted(
        salted.groupBy("length", "salt").count().collect()
    ):
        offset_rows.append((length, salt, next_rank[length]))
        next_rank[length] += n_pieces
    rank_offsets = F.broadcast(
        create_small_df(
            spark, offset_rows, "length bigint, salt bigint, earlier bigint"
        )
    )
    numbered = salted.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("key")),
    )
    return numbered.join(rank_offsets, ["length", "salt"]).selectExpr(
        "length", "earlier + place - 1 AS rank", "row"
    )
