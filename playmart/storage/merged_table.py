"""Upserts into a Parquet table, with write cost proportional to the size of the changes."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmart.storage import files
from playmart.storage.tables import replace_table, create_small_df

_COMMITS = "_commits"
_COMMIT_NAME = re.compile(r"(\d+)-(\d+)(?:-batch(\d+))?")


class _Segment(NamedTuple):
    """A segment covering write sequence numbers `first` to `last`, with the micro-batch id of the last write."""

    first: int
    last: int
    batch_id: int | None

    @property
    def name(self) -> str:
        return f"{self.first}-{self.last}" + (
            "" if self.batch_id is None else f"-batch{self.batch_id}"
        )


class MergedTable:
    """A merge-on-read table that stores each batch of changes as a separate segment.

    `combine` reduces change rows to the table's rows. It must return the same result for partially combined input.

    A segment becomes visible once its marker exists in `_commits`, so a partial write has no effect. Segments are
    immutable and never deleted. Above `max_segments`, the newest are compacted into one that supersedes them; a large
    old segment is included only once the newer ones add up to its size. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        max_segments: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema)
        self._combine = combine
        self._max_segments = max_segments

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to rows that match `keys`.

        The filter is applied first, so `combine` must not merge rows that differ in the columns of `keys`.
        """
        return self._read(self._live(), keys)

    def start_with(self, rows: DataFrame) -> None:
        """Initialize the table with `rows` if it doesn't exist yet. The rows must already be combined."""
        if not self._live():
            self._commit(rows, _Segment(1, 1, None))

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Merge `changes` into the table. Streams pass their `batch_id`, which makes a replayed batch a no-op."""
        segments = self._live()
        if batch_id is not None and segments and segments[-1].batch_id == batch_id:
            return
        sequence_number = segments[-1].last + 1 if segments else 1
        self._commit(
            self._combine(changes), _Segment(sequence_number, sequence_number, batch_id)
        )
        if len(segments) >= self._max_segments:
            self._compact()

    def superseded(self) -> list[str]:
        """Return the folders of superseded segments. They can be deleted once running queries have finished."""
        return [
            self._folder(segment)
            for segment in sorted(set(self._committed()) - set(self._live()))
        ]

    def _committed(self) -> list[_Segment]:
        matches = map(
            _COMMIT_NAME.fullmatch,
            files.list_names(self.spark, f"{self.path}/{_COMMITS}"),
        )
        return [
            _Segment(*(group and int(group) for group in match.groups()))
            for match in matches
            if match
        ]

    def _live(self) -> list[_Segment]:
        """Return the committed segments that have not been superseded, oldest first."""
        live_segments = []
        for segment in sorted(
            self._committed(), key=lambda segment: (segment.first, -segment.last)
        ):
            if not live_segments or segment.first > live_segments[-1].last:
                live_segments.append(segment)
        return live_segments

    def _folder(self, segment: _Segment) -> str:
        return f"{self.path}/{segment.name}"

    def _read(
        self, segments: list[_Segment], keys: DataFrame | None = None
    ) -> DataFrame:
        if not segments:
            return create_small_df(self.spark, [], self._schema)
        rows = self.spark.read.schema(self._schema).parquet(
            *map(self._folder, segments)
        )
        if keys is not None:
            rows = rows.join(keys, keys.columns, "left_semi")
        return (self._combine(rows) if len(segments) > 1 else rows).select(
            *self._schema.names
        )

    def _commit(self, rows: DataFrame, segment: _Segment) -> None:
        replace_table(rows.to(self._schema), self._folder(segment))
        files.touch(self.spark, f"{self.path}/{_COMMITS}/{segment.name}")

    def _compact(self) -> None:
        segments = self._live()
        sizes = [files.size(self.spark, self._folder(segment)) for segment in segments]
        eligible_indexes = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        to_compact = segments[
            min(next(eligible_indexes, len(segments)), len(segments) - 2) :
        ]
        self._commit(
            self._read(to_compact), to_compact[-1]._replace(first=to_compact[0].first)
        )
