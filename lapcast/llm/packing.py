"""Pack pieces into sequences using shortest-pack-first histogram packing (Krell et al., 2021).

Packing is planned on the length histogram, whose size depends on the sequence length rather than the corpus size.
Each piece is then assigned a position based on its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapcast.llm.frames import (
    with_passthrough_columns,
    materialize,
    restore_passthrough_columns,
)
from lapcast.llm.tokens import ID_TYPE
from lapcast.operators.skew import Groups
from lapcast.runtime import create_summary_table

_PLACEMENTS_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, sequences long, first_offset long"


class Pattern(NamedTuple):
    """A layout shared by a number of ``sequences``, described as ``runs`` of (piece length, piece count)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, num_pieces: int, num_sequences: int) -> "Pattern":
        runs = Counter(dict(self.runs)) + Counter({length: num_pieces})
        return Pattern(
            self.used + length * num_pieces, tuple(runs.items()), num_sequences
        )


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign pieces, longest first, to the shortest sequences, opening new sequences for pieces that don't fit."""
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_placed = min(remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.extended(length, 1, num_placed))
            if num_placed < shortest.sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - num_placed),
                )
            remaining -= num_placed
        # A new sequence remains the shortest until no more pieces of this length fit in it.
        full_sequences, leftover_pieces = divmod(remaining, capacity // length)
        for num_pieces, num_sequences in (
            (capacity // length, full_sequences),
            (leftover_pieces, 1),
        ):
            if num_pieces and num_sequences:
                heapq.heappush(
                    patterns,
                    Pattern(
                        length * num_pieces, ((length, num_pieces),), num_sequences
                    ),
                )
    return sorted(patterns, reverse=True)


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to pieces that have a ``doc_id`` and a ``length``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Pieces of equal length are
    ranked by a null-safe row hash. Duplicate rows each get their own position. Existing columns with the output names
    are overwritten, and empty input produces empty output. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``; ``tokenize_into_pieces`` never produces such lengths.
    """
    hashed_df = materialize(
        with_passthrough_columns(
            pieces_df,
            "length",
            "doc_id",
            F.xxhash64(F.to_json(F.struct("*"))).alias("draw"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(hashed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {capacity} tokens long."
        )

    # Safe to broadcast: each length adds at most three patterns, each with under sqrt(2 * capacity) distinct lengths.
    placements = _generate_placements(shortest_pack_first(histogram, capacity))
    placements = F.broadcast(
        create_summary_table(
            pieces_df.sparkSession, placements, StructType.fromDDL(_PLACEMENTS_SCHEMA)
        )
    )
    ranked_df = (
        Groups.few(hashed_df, ["length"]).row_number("rank", ["draw", "doc_id"]).rows()
    )
    placed_df = ranked_df.join(placements, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    output_columns = {
        "sequence_id": F.expr("first_sequence + (rank - first_rank) % sequences"),
        "offset": F.expr("first_offset + (rank - first_rank) DIV sequences * length"),
    }
    return restore_passthrough_columns(
        placed_df.withColumns(output_columns), *output_columns
    )


def assemble_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to ``capacity``, ``n_tokens``, and its ``pieces`` metadata."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        ids,
        capacity * ID_TYPE.itemsize,
        F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    piece_metadata = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        piece_metadata.alias("pieces"),
    )


def _generate_placements(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, sequence range and start offset for each run of each pattern."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, num_pieces in pattern.runs:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += num_pieces * pattern.sequences
            yield length, first_rank, assigned_counts[
                length
            ] + 1, first_sequence, pattern.sequences, offset
            offset += length * num_pieces
        first_sequence += pattern.sequences
