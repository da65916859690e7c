"""Remove passages that already occur in an earlier document, using suffix arrays.

A suffix array over the whole corpus does not fit on one machine, so the work is partitioned by segment key
(see `segments`):

1. Exclude exact duplicates of earlier texts, so each group of duplicates is processed once.
2. Shuffle only the segment keys to find those that occur in more than one document.
3. Shuffle the segments with those keys into buckets and deduplicate them. A suffix array over the distinct segments
   finds the earliest document containing each window.
4. Join the duplicate spans back to their documents and remove them.

Hashes are only used to partition segments: a window is removed only after a byte comparison. The documents are
shuffled once, and steps 2 to 4 all reuse that shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    chunk_slices,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    get_text_buffers,
    iter_text_chunks,
    text_slices,
)
from playmart.llm.corpus import (
    ROW_KEY,
    with_row_key,
    nulls_last_id,
    text_hash,
    text_or_empty,
)
from playmart.llm.parcels import (
    choose_bucket_count,
    assign_buckets,
    group_by_bucket,
    pack_by_destination,
    unpack_column,
)
from playmart.llm.segments import Segments, split_into_segments
from playmart.llm.suffix_array import min_owner_per_window
from playmart.operators.skew import join_summary
from playmart.storage.scratch import materialize

_CHUNK_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 16 << 20
_BYTES_PER_SUFFIX_ARRAY = 1 << 14
# A key is hot if it has at least this many distinct segments in the sample (about 4,000 in the full corpus).
_HOT_SAMPLE_RATE, _HOT_VARIANTS = 1 / 256, 16
_MAX_HOT_KEYS = 1 << 20
_ROW_KEYS_SCHEMA = "id array<bigint>, text_hash array<int>"


def find_repeated_spans(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return one row per input row with `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes.

    A byte of UTF-8 text is removed if it is part of a `min_bytes`-byte substring that also occurs in a document with
    a smaller id. `spans` lists the maximal removed ranges as `(start, end)`, with `end` exclusive. Substrings never
    cross document boundaries, so shorter and empty texts are unchanged. Repeats within one document are kept.

    Rows with the same id, including duplicate rows, are not deduplicated against each other, and null ids sort last.
    Null texts are treated as empty, long texts are not truncated, other columns are ignored, and empty input
    returns no rows.
    """
    size = F.octet_length(text_or_empty("row.text")).cast("bigint")
    return _with_removed_spans(documents, min_bytes).select(
        "row.doc_id", size.alias("n_bytes"), "cut.spans", "cut.kept"
    )


def drop_repeated_passages(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove the spans reported by `find_repeated_spans` from each document, preserving all columns.

    Spans are extended to character boundaries so texts stay valid UTF-8. A document whose text is entirely removed
    is dropped; one without repeated spans is unchanged, even if it is null or empty. `n_chars` is updated if present.
    """
    has_spans = F.size("cut.spans") > 0
    text = F.col("cut.kept").cast("string")
    row = F.col("row").withField("text", text)
    if "n_chars" in documents.columns:
        row = row.withField(
            "n_chars", F.length(text).cast(documents.schema["n_chars"].dataType)
        )
    deduplicated_df = _with_removed_spans(documents, min_bytes, whole_characters=True)
    output_rows = F.when(~has_spans, F.array("row")).when(
        F.length("cut.kept") > 0, F.array(row)
    )
    return deduplicated_df.select(F.inline(output_rows))


def _with_removed_spans(
    documents: DataFrame, length: int, whole_characters: bool = False
) -> DataFrame:
    """Return the `row` struct from `with_row_key` and a `cut` struct containing `spans` and `kept`."""
    spark = documents.sparkSession
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    size = F.octet_length("text").alias("bytes")
    digests_df = materialize(
        documents.select(nulls_last_id(), text_hash(), digest, size).where(
            F.col("bytes") >= length
        )
    )
    num_buckets = choose_bucket_count(
        spark, digests_df.agg(F.sum("bytes")).first()[0] or 0, _TEXT_BYTES_PER_BUCKET
    )
    hot_keys = spark.sparkContext.broadcast(_estimate_hot_keys(documents, length))

    def repartition_by_row_key(df: DataFrame) -> DataFrame:
        return df.repartition(num_buckets, *ROW_KEY)

    def collect_per_document(
        packed_df: DataFrame, column_name: str, element_type: str
    ) -> DataFrame:
        def group_by_row_key(packed: pa.Table) -> pa.Table:
            row_keys = {key: unpack_column(packed, key).to_numpy() for key in ROW_KEY}
            return pa.table(
                pack_by_destination(
                    row_keys, {column_name: unpack_column(packed, column_name)}
                )
            )

        schema = f"id bigint, text_hash int, {column_name} array<{element_type}>"
        return repartition_by_row_key(
            group_by_bucket(packed_df, num_buckets).applyInArrow(
                group_by_row_key, schema
            )
        )

    def emit_key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(
            batch.filter(batch["is_copy"].is_null()) for batch in batches
        ):
            yield _emit_keys(
                chunk,
                split_into_segments(chunk["text"], length, hot_keys.value),
                num_buckets,
            )

    def emit_segment_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(
            batch.filter(batch["tag"].is_valid()) for batch in batches
        ):
            yield _emit_shared_segments(
                chunk,
                split_into_segments(chunk["text"], length, hot_keys.value),
                num_buckets,
            )

    @F.arrow_udf("struct<spans: array<struct<start: int, end: int>>, kept: binary>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        slices = text_slices(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [
                _remove_spans(texts[rows], spans[rows], whole_characters)
                for rows in slices
            ]
        )

    keyed_df = repartition_by_row_key(with_row_key(documents)).join(
        repartition_by_row_key(_find_exact_duplicates(digests_df)), ROW_KEY, "left"
    )
    segment_keys_df = keyed_df.mapInArrow(
        emit_key_batches, f"bucket int, {_ROW_KEYS_SCHEMA}, tag array<int>"
    )
    shared_keys_df = group_by_bucket(segment_keys_df, num_buckets).applyInArrow(
        lambda packed: _partition_by_document(_find_shared_keys(packed), num_buckets),
        f"bucket int, {_ROW_KEYS_SCHEMA}, tag array<int>",
    )
    segments_df = keyed_df.join(
        collect_per_document(shared_keys_df, "tag", "int"), ROW_KEY, "left"
    ).mapInArrow(
        emit_segment_batches,
        f"bucket int, {_ROW_KEYS_SCHEMA}, tag array<int>, start array<int>, size array<int>, content array<binary>",
    )
    spans_df = group_by_bucket(segments_df, num_buckets).applyInArrow(
        lambda packed: _partition_by_document(
            _find_duplicate_spans(packed, length), num_buckets
        ),
        f"bucket int, {_ROW_KEYS_SCHEMA}, span array<bigint>",
    )
    text = text_or_empty("row.text").cast("binary")
    spans = F.when(F.col("is_copy"), F.array(F.length(text).cast("bigint"))).otherwise(
        F.col("span")
    )
    return keyed_df.join(
        collect_per_document(spans_df, "span", "bigint"), ROW_KEY, "left"
    ).select("row", remove_spans_udf(text, spans).alias("cut"))


def _find_exact_duplicates(digests_df: DataFrame) -> DataFrame:
    """Return the keys of rows whose full text also occurs under a smaller id, flagged with `is_copy`."""
    groups_df = digests_df.groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("rows")
    )
    duplicates_df = join_summary(
        digests_df, materialize(groups_df.where("rows > 1")), ["digest"], "rows"
    ).where("id > first")
    return materialize(
        duplicates_df.select(*ROW_KEY, F.lit(True).alias("is_copy")).distinct()
    )


def _estimate_hot_keys(documents: DataFrame, length: int) -> np.ndarray:
    """Estimate which keys have too many distinct segments for one suffix array. This only affects performance."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            segments = split_into_segments(
                chunk["text"], length, np.empty(0, np.uint64)
            )
            yield pa.record_batch(
                {
                    "key": segments.keys.view(np.int64),
                    "content": segments.contents(chunk["text"]),
                }
            )

    sample_df = documents.select(text_or_empty().alias("text")).sample(
        _HOT_SAMPLE_RATE, seed=0
    )
    distinct_df = (
        sample_df.mapInArrow(extract_segments, "key bigint, content binary")
        .select("key", F.hash("content"))
        .distinct()
    )
    hot_keys_df = (
        distinct_df.groupBy("key").count().where(F.col("count") >= _HOT_VARIANTS)
    )
    return np.sort(
        hot_keys_df.orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
        .toArrow()["key"]
        .to_numpy()
        .view(np.uint64)
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text_batches = (
        batch.append_column("text", batch["row"].field("text").fill_null(""))
        for batch in batches
        if len(batch)
    )
    return iter_text_chunks(text_batches, _CHUNK_BYTES)


def _get_row_keys(chunk: pa.RecordBatch, rows: np.ndarray) -> dict[str, np.ndarray]:
    return {name: chunk[name].to_numpy()[rows] for name in ROW_KEY}


def _partition_by_document(
    records: dict[str, np.ndarray], num_buckets: int
) -> pa.Table:
    """Hash-partition and pack records so that all records of a document go to the same bucket."""
    partition_keys = mix64((records["id"] ^ records["text_hash"]).view(np.uint64))
    order = np.argsort(partition_keys, kind="stable")
    sorted_records = {name: column[order] for name, column in records.items()}
    return pa.table(
        pack_by_destination(
            {"bucket": assign_buckets(partition_keys[order], num_buckets)},
            sorted_records,
        )
    )


def _salt_keys(chunk: pa.RecordBatch, keys: np.ndarray) -> np.ndarray:
    """Apply a per-chunk salt, so equal keys share a bucket within a chunk but are spread out across chunks."""
    return mix64(
        keys + mix64(chunk["id"].to_numpy().view(np.uint64) + np.uint64(1)).sum()
    )


def _emit_keys(
    chunk: pa.RecordBatch, segments: Segments, num_buckets: int
) -> pa.RecordBatch:
    """Return (document, segment key) records, packed by the key's bucket.

    Each key is sent to its bucket once per chunk, regardless of its frequency. Documents that share a key within
    the chunk are matched in a salted bucket instead.
    """
    order = np.argsort(segments.keys)
    run_starts, run_lengths = find_runs(segments.keys[order])
    rows = segments.rows[order]
    is_shared = np.repeat(
        np.minimum.reduceat(rows, run_starts) < np.maximum.reduceat(rows, run_starts),
        run_lengths,
    )
    distinct_indices = np.sort(order[run_starts])
    shared_indices = np.sort(order[is_shared])
    partition_keys = np.concatenate(
        [
            segments.keys[distinct_indices],
            _salt_keys(chunk, segments.keys[shared_indices]),
        ]
    )
    selected = segments.where(np.concatenate([distinct_indices, shared_indices]))
    return pack_by_destination(
        {"bucket": assign_buckets(partition_keys, num_buckets)},
        _get_row_keys(chunk, selected.rows) | {"tag": selected.tags},
    )


def _find_shared_keys(packed: pa.Table) -> dict[str, np.ndarray]:
    """Return one record per (document, key) for the keys in this bucket that occur in multiple documents."""
    ids, hashes, tags = (
        unpack_column(packed, name).to_numpy() for name in (*ROW_KEY, "tag")
    )
    order = np.argsort(tags)
    ids = ids[order]
    hashes = hashes[order]
    tags = tags[order]
    pair_starts = find_runs(tags, ids, hashes)[0]
    doc_counts = find_runs(tags[pair_starts])[1]
    shared_indices = pair_starts[np.repeat(doc_counts > 1, doc_counts)]
    return {
        "id": ids[shared_indices],
        "text_hash": hashes[shared_indices],
        "tag": tags[shared_indices],
    }


def _deduplicate_segments(
    contents: pa.Array, ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct contents, the minimum id for each, and each segment's dictionary code."""
    encoded = contents.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, ids)
    return encoded.dictionary, min_ids, codes


def _emit_shared_segments(
    chunk: pa.RecordBatch, segments: Segments, num_buckets: int
) -> pa.RecordBatch:
    """Return the segments whose keys occur in multiple documents, packed by bucket.

    A segment that also occurs in an earlier document of the chunk is a known duplicate. It is sent to a salted
    bucket without its content, so a common passage reaches its unsalted buckets only once per chunk.
    """
    shared_row_tags = (pc.list_parent_indices(chunk["tag"]).to_numpy() << 32) + chunk[
        "tag"
    ].flatten().to_numpy()
    is_shared = pc.is_in(
        pa.array((segments.rows << 32) + segments.tags), pa.array(shared_row_tags)
    )
    segments = segments.where(is_shared.to_numpy(zero_copy_only=False))
    row_keys = _get_row_keys(chunk, segments.rows)
    contents = segments.contents(chunk["text"])
    _, min_ids, codes = _deduplicate_segments(contents, row_keys["id"])
    is_duplicate = min_ids[codes] < row_keys["id"]
    partition_keys = np.where(
        is_duplicate, _salt_keys(chunk, segments.rows.view(np.uint64)), segments.keys
    )
    records = {
        "tag": segments.tags * ~is_duplicate,
        "start": segments.starts,
        "size": segments.sizes,
    }
    records["content"] = pc.if_else(
        is_duplicate, pa.scalar(None, pa.binary()), contents
    )
    return pack_by_destination(
        {"bucket": assign_buckets(partition_keys, num_buckets)}, row_keys | records
    )


def _find_duplicate_spans(packed: pa.Table, length: int) -> dict[str, np.ndarray]:
    """Return this bucket's duplicate spans, encoded as `start << 32 | end`, with their row keys."""
    ids, hashes, tags, starts, sizes = (
        unpack_column(packed, name).to_numpy()
        for name in (*ROW_KEY, "tag", "start", "size")
    )
    contents = unpack_column(packed, "content")
    unresolved = np.flatnonzero(contents.is_valid().to_numpy(zero_copy_only=False))
    distinct_contents, min_ids, codes = _deduplicate_segments(
        contents.drop_null(), ids[unresolved]
    )
    distinct_tags = np.empty(len(distinct_contents), tags.dtype)
    distinct_tags[codes] = tags[unresolved]
    is_repeat, window_offsets = _flag_repeated_windows(
        distinct_contents, distinct_tags, min_ids, length
    )

    # In a segment's earliest document, remove only the windows that an earlier document has in another segment.
    # In later documents, remove the whole segment.
    is_first = min_ids[codes] == ids[unresolved]
    originals = unresolved[is_first]
    duplicates = np.delete(np.arange(len(ids)), unresolved[is_first])
    window_counts = sizes[originals] - length + 1
    repeated_windows = np.flatnonzero(
        is_repeat[concat_ranges(window_offsets[codes[is_first]], window_counts)]
    )
    partial_duplicates = (
        np.searchsorted(
            bounds := sizes_to_offsets(window_counts), repeated_windows, "right"
        )
        - 1
    )
    run_starts, run_lengths = find_runs(
        partial_duplicates, repeated_windows - np.arange(len(repeated_windows))
    )
    partial_duplicates, relative_starts = (
        originals[partial_duplicates[run_starts]],
        repeated_windows[run_starts] - bounds[partial_duplicates[run_starts]],
    )

    segment_indices = np.concatenate([duplicates, partial_duplicates])
    span_starts = np.concatenate(
        [starts[duplicates], starts[partial_duplicates] + relative_starts]
    )
    span_ends = span_starts + np.concatenate(
        [sizes[duplicates], run_lengths + length - 1]
    )
    return {
        "id": ids[segment_indices],
        "text_hash": hashes[segment_indices],
        "span": span_starts << 32 | span_ends,
    }


def _flag_repeated_windows(
    contents: pa.Array, tags: np.ndarray, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of windows that occur in an earlier document, and each distinct segment's offset into it."""
    window_counts = pc.binary_length(contents).to_numpy() - length + 1
    window_offsets = sizes_to_offsets(window_counts)
    is_repeat = np.zeros(window_offsets[-1], bool)
    order = np.argsort(tags)
    group_sizes = find_runs(tags[order])[1]
    # Skip segments with a unique key, since they cannot share a window with another segment.
    candidates = order[np.repeat(group_sizes > 1, group_sizes)]
    data, offsets = get_text_buffers(contents.take(candidates))
    key_bounds = sizes_to_offsets(group_sizes[group_sizes > 1])
    for key_slice in chunk_slices(offsets[key_bounds], _BYTES_PER_SUFFIX_ARRAY):
        start = key_bounds[key_slice.start]
        end = key_bounds[key_slice.stop]
        block = candidates[start:end]
        bounds = offsets[start : end + 1]
        min_ids = min_owner_per_window(
            data[bounds[0] : bounds[-1]], bounds - bounds[0], doc_ids[block], length
        )
        is_repeat[concat_ranges(window_offsets[block], window_counts[block])] = (
            min_ids < np.repeat(doc_ids[block], window_counts[block])
        )
    return is_repeat, window_offsets


def _remove_spans(
    texts: pa.Array, spans: pa.Array, whole_characters: bool
) -> pa.StructArray:
    """Merge each text's overlapping or adjacent spans, and return them with the remaining bytes."""
    data, offsets = get_text_buffers(texts)
    rows, encoded_spans = (
        pc.list_parent_indices(spans).to_numpy(),
        spans.flatten().to_numpy(),
    )
    starts, ends = offsets[rows] + (encoded_spans >> 32), offsets[rows] + (
        encoded_spans & 0xFFFFFFFF
    )
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts, ends = (
                starts - is_continuation_byte[starts],
                ends + is_continuation_byte[ends],
            )

    order = np.argsort(starts)
    rows, starts, ends = rows[order], starts[order], np.maximum.accumulate(ends[order])
    run_starts, run_lengths = find_runs(rows, np.cumsum(starts > np.roll(ends, 1)))
    rows, starts, ends = (
        rows[run_starts],
        starts[run_starts],
        ends[run_starts + run_lengths - 1],
    )

    interval_sizes = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    output_data = data[
        np.repeat(np.arange(len(interval_sizes)) % 2 == 0, interval_sizes)
    ]
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    output_offsets = (offsets - sizes_to_offsets(ends - starts)[span_offsets]).astype(
        np.int32
    )
    output_texts = pa.Array.from_buffers(
        pa.binary(),
        len(texts),
        [None, pa.py_buffer(output_offsets), pa.py_buffer(output_data)],
    )
    relative_bounds = [
        (bound - offsets[rows]).astype(np.int32) for bound in (starts, ends)
    ]
    merged_spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    )
    return pa.StructArray.from_arrays([merged_spans, output_texts], ["spans", "kept"])
