"""Exact substring deduplication across documents using suffix automata.

Matching every document against automata for the whole corpus would take quadratic time, so the
corpus is split into overlapping segments, each routed only to the shards where it can match:

1. Sliding-window hashes identify the earlier segments that a segment may share a window with.
2. Those segments are partitioned into reference shards, and an automaton is built for each shard.
3. The automata are broadcast, and each segment is run through its assigned automata to compute
   matching statistics. Maximal matches of at least the threshold length are the spans to remove.

Hashes are used only for routing. The automata compare the actual words to decide what is removed.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.suffix_automaton import SuffixAutomaton
from salesmart.llm.support import arrays
from salesmart.llm.support.documents import IDENTITY_COLUMNS, annotate, select_texts
from salesmart.llm.support.shards import SHARD_BROADCAST_BYTES, search_shards
from salesmart.llm.support.staging import staging_conf, task_count
from salesmart.llm.support.words import Words, split_batches, text_slices
from salesmart.operators.joins import join_lookup
from salesmart.runtime.scratch import materialize, materialize_and_clean_up

SEGMENT_WINDOWS = 128

_MIN_BUCKETS = 256
_INPUT_BYTES_PER_BUCKET = 8 * 1024 * 1024
_ROUTE_SCHEMA = "doc_id long, segment long, source_id long, source_segment long"
_SEGMENT_SCHEMA = "doc_id long, text_hash long, segment long, shard long, is_source boolean, text string"
_SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long"
_EDIT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 13,
    shard_words: int = 200_000,
    broadcast_bytes: int = SHARD_BROADCAST_BYTES,
) -> DataFrame:
    """Remove passages of ``min_words`` or more words that appear in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matching runs against the original
    input, so a passage is removed even if its earlier occurrence is also removed.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal ``[start, end)`` ranges of word
    positions) and ``kept_text``, the remaining words joined by single spaces.

    A null text has no words and an empty ``kept_text``. Duplicates within a document, or between
    rows with the same id, are kept. Rows with a null id are excluded from both sides of matching.
    ``shard_words`` and ``broadcast_bytes`` limit memory use and do not affect the result.
    """
    spark = docs.sparkSession
    corpus = select_texts(docs).filter(F.isnotnull("doc_id"))

    def find_duplicate_spans() -> DataFrame:
        routes = materialize(_build_routes(corpus, min_words), "passage_routes")
        segments = materialize(
            _extract_routed_segments(corpus, routes, min_words, shard_words), "segments"
        )
        sources = segments.filter("is_source").select("shard", "doc_id", "text")
        earliest = sources.groupBy("shard", "text").agg(F.min("doc_id").alias("doc_id"))
        automata = earliest.groupBy("shard").applyInArrow(
            _build_shard, "shard long, index binary"
        )
        matches = search_shards(
            materialize(automata, "automata"),
            segments.filter(~F.col("is_source")),
            partial(_find_maximal_matches, min_words=min_words),
            _SPAN_SCHEMA,
            probes_per_task=10_000,
            broadcast_bytes=broadcast_bytes,
        )
        return matches.groupBy(*IDENTITY_COLUMNS).agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )

    with staging_conf(spark):
        matches = materialize_and_clean_up(spark, find_duplicate_spans, "passage_spans")
    cleaned = F.arrow_udf(_remove_spans, _EDIT_SCHEMA)("text", "start", "end")
    return annotate(
        docs,
        matches.select(*IDENTITY_COLUMNS, "spans.start", "spans.end"),
        n_words=cleaned.n_words,
        n_removed=cleaned.n_removed,
        removed_spans=cleaned.spans,
        kept_text=cleaned.text,
    )


def _build_routes(corpus: DataFrame, min_words: int) -> DataFrame:
    """Pair each segment with one earlier source segment per duplicate window."""
    buckets = max(_MIN_BUCKETS, task_count(corpus, _INPUT_BYTES_PER_BUCKET))
    partition_fn = partial(_partition_windows, min_words=min_words, buckets=buckets)
    windows = corpus.select("doc_id", "text").mapInArrow(
        partition_fn, "bucket long, windows binary"
    )
    return (
        windows.groupBy("bucket").applyInArrow(_route_bucket, _ROUTE_SCHEMA).distinct()
    )


def _partition_windows(
    batches: Iterator[pa.RecordBatch], min_words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition the windows' (hash, document id, segment) entries into buckets by hash range."""
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        starts = arrays.concat_ranges(
            words.offsets[:-1], np.maximum(words.sizes - min_words + 1, 0)
        )
        if not len(starts):
            continue
        hashes, doc_ids, segments = _deduplicate_batch_windows(
            _window_hashes(words.hashes(), min_words)[starts],
            batch["doc_id"].to_numpy()[words.rows[starts]],
            words.places[starts] // SEGMENT_WINDOWS,
        )
        slices = arrays.split_by_hash_range(hashes, buckets)
        packed = [
            _pack_windows(hashes[rows], doc_ids[rows], segments[rows])
            for _, rows in slices
        ]
        yield pa.record_batch(
            {"bucket": [bucket_id for bucket_id, _ in slices], "windows": packed}
        )


def _window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` words, doubling the hashed length each step."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = arrays.mix64(hashes[:-step]) + hashes[step:]
        current_size += step
    return hashes


def _deduplicate_batch_windows(
    hashes: np.ndarray, doc_ids: np.ndarray, segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate windows map-side, so even a hot key is emitted by only one document per batch.

    A window in a later document can be routed to its first occurrence in the batch. Each such
    segment pair is emitted as two entries keyed by a hash of the pair. Entries are sorted by hash.
    """
    hashes, doc_ids, segments, first_idx = _find_first_occurrences(
        hashes, doc_ids, segments
    )
    dup_idx = np.flatnonzero(doc_ids > doc_ids[first_idx])
    segment_keys = arrays.mix64(
        arrays.mix64(doc_ids.view(np.uint64)) + segments.view(np.uint64)
    )
    pair_keys, pair_idx = np.unique(
        arrays.mix64(segment_keys[dup_idx]) + segment_keys[first_idx[dup_idx]],
        return_index=True,
    )
    unmatched_idx = np.flatnonzero(
        (doc_ids == doc_ids[first_idx]) & arrays.run_starts(hashes, segment_keys)
    )
    keys = np.concatenate([hashes[unmatched_idx], pair_keys, pair_keys])
    order = np.argsort(keys, kind="stable")
    entry_idx = np.concatenate(
        [unmatched_idx, dup_idx[pair_idx], first_idx[dup_idx[pair_idx]]]
    )[order]
    return keys[order], doc_ids[entry_idx], segments[entry_idx]


def _find_first_occurrences(
    hashes: np.ndarray, doc_ids: np.ndarray, segments: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort entries by hash and map each to the index of a same-hash entry with the smallest id."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    doc_ids = doc_ids[order]
    segments = segments[order]
    is_start = arrays.run_starts(hashes)
    group_ids = np.cumsum(is_start) - 1
    min_idx = np.flatnonzero(
        doc_ids == np.minimum.reduceat(doc_ids, np.flatnonzero(is_start))[group_ids]
    )
    return (
        hashes,
        doc_ids,
        segments,
        min_idx[arrays.run_starts(group_ids[min_idx])][group_ids],
    )


def _pack_windows(
    hashes: np.ndarray, doc_ids: np.ndarray, segments: np.ndarray
) -> bytes:
    order = np.argsort(doc_ids)
    return arrays.pack(
        hashes[order], np.diff(doc_ids[order], prepend=0), segments[order]
    )


def _route_bucket(bucket: pa.Table) -> pa.Table:
    hashes, deltas, segments = zip(*map(arrays.unpack, bucket["windows"].to_pylist()))
    _, doc_ids, segments, first_idx = _find_first_occurrences(
        np.concatenate(hashes),
        np.concatenate([*map(np.cumsum, deltas)]),
        np.concatenate(segments),
    )
    dup_idx = np.flatnonzero(doc_ids > doc_ids[first_idx])
    return pa.table(
        {
            "doc_id": doc_ids[dup_idx],
            "segment": segments[dup_idx],
            "source_id": doc_ids[first_idx[dup_idx]],
            "source_segment": segments[first_idx[dup_idx]],
        }
    )


def _extract_routed_segments(
    corpus: DataFrame, routes: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Extract each shard's source segments and the probe segments to match against them."""
    sources = routes.select("source_id", "source_segment").distinct()
    num_shards = max(
        1, math.ceil(sources.count() * (SEGMENT_WINDOWS + min_words) / shard_words)
    )
    shard_id = F.pmod(
        F.xxhash64("source_id", "source_segment"), F.lit(num_shards)
    ).alias("shard")
    assignments = (
        routes.select("doc_id", "segment", shard_id, F.lit(False).alias("is_source"))
        .union(routes.select("source_id", "source_segment", shard_id, F.lit(True)))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("segment", "shard", "is_source")).alias("wanted"))
        .select("doc_id", "wanted.segment", "wanted.shard", "wanted.is_source")
    )
    routed_docs = join_lookup(corpus, assignments, "doc_id", how="inner")
    return routed_docs.mapInArrow(
        partial(_slice_segments, min_words=min_words), _SEGMENT_SCHEMA
    )


def _slice_segments(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        rows = np.repeat(np.arange(len(batch)), batch["segment"].value_lengths())
        assignments = {
            name: batch[name].flatten() for name in ("segment", "shard", "is_source")
        }
        starts = assignments["segment"].to_numpy() * SEGMENT_WINDOWS
        sizes = np.clip(words.sizes[rows] - starts, 0, SEGMENT_WINDOWS + min_words - 1)
        segment_words = words.values.take(
            arrays.concat_ranges(words.offsets[rows] + starts, sizes)
        )
        key_columns = {name: batch[name].take(rows) for name in IDENTITY_COLUMNS}
        text = Words(segment_words, arrays.sizes_to_offsets(sizes)).joined()
        yield pa.record_batch(key_columns | assignments | {"text": text})


def _build_shard(sources: pa.Table) -> pa.Table:
    sources = sources.sort_by("doc_id")
    words = Words.of(sources["text"].combine_chunks())
    automaton = SuffixAutomaton.build(words, sources["doc_id"].to_numpy())
    return pa.table({"shard": sources["shard"][:1], "index": [automaton.to_bytes()]})


def _find_maximal_matches(index: bytes, segments: pa.Table, min_words: int) -> dict:
    """Return matches of at least ``min_words`` words that cannot be extended to the right."""
    words = Words.of(segments["text"].combine_chunks())
    automaton = SuffixAutomaton.from_bytes(index)
    lengths = automaton.matching_statistics(words, segments["doc_id"].to_numpy())
    last_idx = np.flatnonzero(
        (lengths >= min_words) & (np.append(lengths[1:], 0) <= lengths)
    )
    rows = words.rows[last_idx]
    ends = (
        segments["segment"].to_numpy()[rows] * SEGMENT_WINDOWS
        + words.places[last_idx]
        + 1
    )
    key_columns = {name: segments[name].take(rows) for name in IDENTITY_COLUMNS}
    return key_columns | {"start": ends - lengths[last_idx], "end": ends}


def _remove_spans(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove the words in the given spans from each text. Spans may overlap."""
    chunks = []
    for rows in text_slices(text):
        words = Words.of(text[rows])
        doc_offsets = np.repeat(
            words.offsets[:-1], starts[rows].value_lengths().fill_null(0)
        )
        coverage_deltas = np.zeros(len(words.values) + 1, np.int64)
        np.add.at(coverage_deltas, doc_offsets + starts[rows].flatten().to_numpy(), 1)
        np.add.at(coverage_deltas, doc_offsets + ends[rows].flatten().to_numpy(), -1)
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0
        kept_words = Words(
            words.values.filter(~is_removed),
            arrays.sizes_to_offsets(~is_removed)[words.offsets],
        )
        columns = [
            kept_words.joined(),
            words.sizes,
            words.sizes - kept_words.sizes,
            _flagged_spans(words, is_removed),
        ]
        chunks.append(
            pa.StructArray.from_arrays(
                columns, ["text", "n_words", "n_removed", "spans"]
            )
        )
    return pa.concat_arrays(chunks)


def _flagged_spans(words: Words, flags: np.ndarray) -> pa.Array:
    """Return the maximal spans of consecutive flagged words in each text."""
    rows = words.rows
    bounds = np.append(np.flatnonzero(arrays.run_starts(flags, rows)), len(flags))
    is_flagged = flags[bounds[:-1]]
    starts = bounds[:-1][is_flagged]
    ends = bounds[1:][is_flagged]
    doc_offsets = words.offsets[rows[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.offsets), spans)
