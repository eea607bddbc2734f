"""Score documents with an n-gram language model stored in Bloom filters.

The n-grams of all training texts are counted exactly. All counts, from 1 up, are quantised into
log-frequency Bloom filters of two to three bytes per n-gram, which are broadcast if they fit.
Probabilities are computed by Jelinek-Mercer interpolation of the counts that the probes return.

Tokens are the words of a text, with A to Z lower-cased, followed by one end token. Tokens and
n-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.bloom import LogFrequencyBloom
from salesmart.llm.support import arrays, hashes
from salesmart.llm.support.documents import IDENTITY_COLUMNS, annotate, select_texts
from salesmart.llm.support.staging import small_row_groups, staging_conf, task_count
from salesmart.llm.support.words import Words, split_batches, word_hashes
from salesmart.operators.joins import join_lookup
from salesmart.runtime.scratch import (
    materialize,
    materialize_and_clean_up,
    materialize_parts,
    temporary_scratch,
)

FILTER_BROADCAST_BYTES = 128 * 1024 * 1024

# Words are lower-cased, so none can collide with this token.
_END_TOKEN = "END"
_BATCHES_PER_GROUP = 16
_INPUT_BYTES_PER_BUCKET = 2 * 1024 * 1024
_NGRAMS_PER_LANE = 4_000_000
# N-grams take more space than their source texts, so the shuffle is split into several passes.
_NUM_PASSES = 4
_NUM_HASH_POSITIONS = 2**32
# Counts are stored in chunks much smaller than a shard, so that few chunks span two shards.
_PIECES_PER_SHARD = 16
_LEVELS_SCHEMA = "batch long, shard long, levels binary"
_SCORES_SCHEMA = (
    "doc_id long, text_hash long, score double,"
    " n_tokens long, n_frequent long, frequent_logs double, rare array<long>"
)
_KEY_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for ``tokens`` training tokens and a vocabulary of size ``types``.

    Unigrams use add-one smoothing. Each longer context, up to ``order`` - 1 tokens, is interpolated
    with weight ``weight`` if it is found in the filter.
    """

    order: int
    weight: float
    bloom: LogFrequencyBloom
    tokens: int
    types: int

    @property
    def denominator(self) -> int:
        """The add-one smoothing denominator, which reserves mass for one unknown token."""
        return self.tokens + self.types + 1

    def log_probabilities(self, tokens: Words, levels: np.ndarray) -> np.ndarray:
        """Return each text's log10 probability from its n-gram levels (one row per order).

        An n-gram's level is capped at those of its prefix and suffix, which corrects most false
        positives.
        """
        level, has_context = levels[0], tokens.places > 0
        probs = np.minimum((self.bloom.counts(level) + 1) / self.denominator, 1)
        for next_order_level in levels[1:]:
            context = np.roll(level, 1) * has_context
            level = np.minimum(next_order_level, np.minimum(context, level))
            cond_probs = self.bloom.counts(level) / np.maximum(
                self.bloom.counts(context), 1
            )
            probs += self.weight * (cond_probs - probs) * (context > 0)
        return np.bincount(tokens.rows, np.log10(probs))


@dataclass(frozen=True)
class NgramModel:
    """A materialized model: exact token counts, and Bloom filters sharded by n-gram hash range."""

    vocabulary: DataFrame
    filters: DataFrame
    shards: int
    smoothing: Smoothing


@dataclass(frozen=True)
class _Batch:
    """Dictionary-encoded texts: sorted distinct token hashes, and each token's index into them."""

    types: np.ndarray
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "_Batch":
        tokens, offsets = _hash_tokens(rows)
        return cls(*hashes.rank(tokens), offsets)

    def keys(self, order: int) -> list[np.ndarray]:
        """Return the lookup keys of the distinct tokens, then of all n-grams of each order."""
        return [
            self.types,
            *_ngram_keys(self.types.take(self.indices), self.offsets, order),
        ]


def train_ngram_model(
    docs: DataFrame,
    *,
    order: int = 3,
    weight: float = 0.2,
    bloom: LogFrequencyBloom = LogFrequencyBloom(),
    shard_bytes: int = 2 * 1024 * 1024,
) -> NgramModel:
    """Count the n-grams in each row's full text and store them in filters of ``shard_bytes``.

    The number of filters scales with the corpus to keep the error rate from growing. Duplicate rows
    are all counted, and a null text counts as one end token. With empty input, every token is
    out of vocabulary.
    """
    spark = docs.sparkSession
    corpus = select_texts(docs).select("text")
    keys_per_chunk = math.ceil(
        8 * shard_bytes / (bloom.bits_per_insertion * _PIECES_PER_SHARD)
    )

    def count_ngrams(turn: int) -> DataFrame:
        buckets = task_count(docs, _INPUT_BYTES_PER_BUCKET)
        partition_fn = partial(
            _partition_ngram_counts, order=order, buckets=buckets, turn=turn
        )
        partial_counts = corpus.mapInArrow(
            partition_fn, "bucket long, tokens binary, repeated binary, once binary"
        )
        return partial_counts.groupBy("bucket").applyInArrow(
            lambda bucket: _count_bucket(bucket, bloom, keys_per_chunk),
            "first long, last long, insertions long, ngrams binary,"
            " token array<long>, count array<long>",
        )

    def build_filters(ngram_counts: DataFrame) -> Iterator[DataFrame]:
        insertions = ngram_counts.agg(F.sum("insertions")).first()[0] or 0
        shards = math.ceil(bloom.size(insertions) / shard_bytes)
        shard_bounds = (
            F.shiftright(F.col(name) * shards, 32) for name in ("first", "last")
        )
        chunks = ngram_counts.withColumn("shard", F.explode(F.sequence(*shard_bounds)))

        def build_filter(shard_chunks: pa.Table) -> pa.Table:
            return _build_shard(shard_chunks, bloom, shards)

        for shard_range in _assign_shards_to_passes(shards):
            start = shard_range.start * _NUM_HASH_POSITIONS // shards
            end = shard_range.stop * _NUM_HASH_POSITIONS // shards
            yield (
                chunks.filter((F.col("last") >= start) & (F.col("first") <= end))
                .filter(F.col("shard").between(shard_range[0], shard_range[-1]))
                .select("shard", "ngrams")
                .groupBy("shard")
                .applyInArrow(build_filter, "shard long, index binary")
                .withColumn("shards", F.lit(shards))
            )

    # Materialize the model in the caller's scratch scope so it outlives the intermediate counts.
    run_in_caller_context = copy_context().run
    with staging_conf(spark), small_row_groups(spark), temporary_scratch():
        ngram_counts = materialize_parts(
            spark, map(count_ngrams, range(_NUM_PASSES)), "ngram_counts"
        )
        filters = run_in_caller_context(
            materialize_parts, spark, build_filters(ngram_counts), "ngram_filters"
        )
        token_counts = ngram_counts.select(F.inline(F.arrays_zip("token", "count")))
        vocabulary = run_in_caller_context(materialize, token_counts, "vocabulary")
    num_tokens, vocab_size = vocabulary.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    shards = filters.agg(F.max("shards")).first()[0] or 1
    return NgramModel(
        vocabulary,
        filters,
        shards,
        Smoothing(order, weight, bloom, num_tokens, vocab_size),
    )


def score_documents(
    docs: DataFrame,
    model: NgramModel,
    *,
    broadcast_bytes: int = FILTER_BROADCAST_BYTES,
    broadcast_tokens: int = 1_000_000,
) -> DataFrame:
    """Add the model's log10 probability of each full text as ``score``, and its ``perplexity``.

    Also adds ``n_tokens``; ``n_known``, the number of those seen in training; and ``base_score``,
    the log10 probability under exact add-one token counts, a baseline unaffected by quantisation.
    A null or empty text is scored as a single end token.

    If the filters total more than ``broadcast_bytes``, they are probed in several passes, a subset
    per pass. A subset that still exceeds the limit is looked up through a shuffle, as are the counts
    of all but at most ``broadcast_tokens`` frequent tokens. Neither limit changes the result.
    """
    spark = docs.sparkSession
    corpus = select_texts(docs)

    def compute_scores() -> DataFrame:
        frequent = spark.sparkContext.broadcast(
            _collect_frequent_tokens(model, broadcast_tokens)
        )
        score = partial(_score_batch, smoothing=model.smoothing, frequent=frequent)
        if _total_filter_bytes(model.filters) <= broadcast_bytes:
            parts = _score_single_pass(corpus, model, score)
        else:
            parts = _score_multi_pass(corpus, model, score, broadcast_bytes)
        partial_scores = materialize_parts(spark, parts, "model_scores").dropDuplicates(
            [*IDENTITY_COLUMNS]
        )
        return _add_rare_token_scores(partial_scores, model)

    with staging_conf(spark), small_row_groups(spark):
        scores = materialize_and_clean_up(spark, compute_scores, "lm_scores")
    return annotate(
        docs,
        scores,
        **{
            name: F.col(name) for name in ("n_tokens", "n_known", "base_score", "score")
        },
        perplexity=F.pow(10.0, -F.col("score") / F.col("n_tokens")),
    )


def _assign_shards_to_passes(shards: int) -> list[range]:
    """Return a contiguous shard range for each pass, omitting empty passes."""
    bounds = sorted(
        {shards * pass_index // _NUM_PASSES for pass_index in range(_NUM_PASSES + 1)}
    )
    return [range(start, end) for start, end in pairwise(bounds)]


def _hash_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the offsets of the texts within it."""
    lowercased = pc.ascii_lower(batch["text"]).cast(pa.string())
    return word_hashes(pc.binary_join_element_wise(lowercased, _END_TOKEN, " "))


def _ngram_keys(tokens: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-gram ending at each token, one row per order from 2; 0 where there is none."""
    keys = np.empty((order - 1, len(tokens)), np.uint64)
    prefix_keys = tokens
    for context_len, order_keys in enumerate(keys, 1):
        np.add(arrays.mix64(prefix_keys[:-1]), tokens[1:], out=order_keys[1:])
        order_keys[
            arrays.concat_ranges(
                offsets[:-1], np.minimum(np.diff(offsets), context_len)
            )
        ] = 0
        prefix_keys = order_keys
    return keys


def _to_count_records(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    records = np.empty(len(keys), _KEY_COUNT_DTYPE)
    records["key"], records["count"] = keys, counts
    return records


def _sum_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, sort_indices = hashes.sort(records["key"].copy())
    starts = np.flatnonzero(arrays.run_starts(keys))
    return keys[starts], np.add.reduceat(
        records["count"][sort_indices], starts, dtype=np.int64
    )


def _pack(sorted_keys: np.ndarray, *values: np.ndarray) -> bytes:
    return arrays.pack(np.diff(sorted_keys, prepend=np.uint64(0)), *values)


def _unpack(packed: pa.Scalar) -> list[np.ndarray]:
    deltas, *values = arrays.unpack(packed.as_py())
    return [np.cumsum(deltas), *values]


def _nonempty_hash_ranges(count: int, *keys: np.ndarray) -> np.ndarray:
    """Return the indices of the hash ranges, out of ``count``, that contain at least one key."""
    is_occupied = np.zeros(count, bool)
    for key_array in keys:
        is_occupied[arrays.hash_range_index(key_array, count)] = True
    return np.flatnonzero(is_occupied)


def _partition_ngram_counts(
    batches: Iterator[pa.RecordBatch], order: int, buckets: int, turn: int
) -> Iterator[pa.RecordBatch]:
    """Count each batch's n-grams for pass ``turn`` and partition the counts into hash buckets.

    Most higher-order n-grams occur once per batch, so they are shuffled in ``once`` without a count.
    """
    select_pass_keys = partial(
        hashes.within, count=_NUM_PASSES, numbers=range(turn, turn + 1)
    )
    for batch in split_batches(batches):
        unigrams, offsets = _hash_tokens(batch)
        token_counts = _to_count_records(
            *np.unique(select_pass_keys(unigrams), return_counts=True)
        )
        keys, counts = np.unique(
            select_pass_keys(_ngram_keys(unigrams, offsets, order)), return_counts=True
        )
        counts[keys == 0] = 0
        repeated = _to_count_records(
            np.extract(counts > 1, keys), np.extract(counts > 1, counts)
        )
        singletons = np.extract(counts == 1, keys)
        if len(
            bucket_ids := _nonempty_hash_ranges(
                buckets, token_counts["key"], repeated["key"], singletons
            )
        ):
            get_offsets = partial(hashes.offsets, count=buckets, numbers=bucket_ids)
            yield pa.record_batch(
                {
                    "bucket": bucket_ids,
                    "tokens": hashes.to_binary_rows(
                        token_counts, get_offsets(token_counts["key"])
                    ),
                    "repeated": hashes.to_binary_rows(
                        repeated, get_offsets(repeated["key"])
                    ),
                    "once": hashes.to_binary_rows(singletons, get_offsets(singletons)),
                }
            )


def _count_bucket(
    bucket: pa.Table, bloom: LogFrequencyBloom, keys_per_chunk: int
) -> pa.Table:
    """Aggregate a bucket and pack its levels into chunks, each with its exact unigram counts.

    Each chunk also records the hash positions of its ``first`` and ``last`` keys.
    """
    tokens, repeated = (
        hashes.from_binary_rows(bucket[name], _KEY_COUNT_DTYPE)
        for name in ("tokens", "repeated")
    )
    token_keys, token_counts = _sum_by_key(tokens)
    repeated_keys, repeated_counts = _sum_by_key(repeated)
    singletons = hashes.from_binary_rows(bucket["once"], np.uint64)
    keys, counts = np.unique(
        np.concatenate([token_keys, repeated_keys, singletons]), return_counts=True
    )
    token_indices = np.searchsorted(keys, token_keys)
    counts[token_indices] += token_counts - 1
    counts[np.searchsorted(keys, repeated_keys)] += repeated_counts - 1

    def build_chunk(start: int) -> dict:
        key_slice = slice(start, start + keys_per_chunk)
        token_slice = slice(
            *np.searchsorted(token_indices, [key_slice.start, key_slice.stop])
        )
        levels = bloom.levels(counts[key_slice])
        first, last = arrays.hash_range_index(
            keys[key_slice][[0, -1]], _NUM_HASH_POSITIONS
        )
        ngram_fields = {
            "insertions": int(levels.sum()),
            "ngrams": _pack(keys[key_slice], levels),
        }
        vocab_fields = {
            "token": token_keys[token_slice].view(np.int64),
            "count": token_counts[token_slice],
        }
        return {"first": first, "last": last} | ngram_fields | vocab_fields

    return pa.Table.from_pylist(
        [*map(build_chunk, range(0, len(keys), keys_per_chunk))]
    )


def _build_shard(chunks: pa.Table, bloom: LogFrequencyBloom, shards: int) -> pa.Table:
    keys, levels = map(np.concatenate, zip(*map(_unpack, chunks["ngrams"])))
    in_shard = arrays.hash_range_index(keys, shards) == chunks["shard"][0].as_py()
    return pa.table(
        {
            "shard": chunks["shard"][:1],
            "index": [bloom.build(keys[in_shard], levels[in_shard])],
        }
    )


def _total_filter_bytes(filters: DataFrame) -> int:
    return filters.agg(F.sum(F.length("index"))).first()[0] or 0


@contextmanager
def _broadcast_filters(filters: DataFrame) -> Iterator[Broadcast]:
    """Broadcast the filters keyed by shard, and destroy the broadcast on exit.

    Results that depend on the broadcast must be materialized inside the ``with`` block.
    """
    rows = filters["shard", "index"].toLocalIterator()
    filters_bc = filters.sparkSession.sparkContext.broadcast(
        {row[0]: bytes(row[1]) for row in rows}
    )
    try:
        yield filters_bc
    finally:
        filters_bc.destroy()


def _score_single_pass(
    corpus: DataFrame, model: NgramModel, score: Callable
) -> Iterator[DataFrame]:
    """Broadcast all filters and yield the scores as a single DataFrame."""
    smoothing, shards = model.smoothing, model.shards

    def probe_and_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split_batches(batches):
            batch = _Batch.of(rows)
            keys, ranks = hashes.rank(np.concatenate(batch.keys(smoothing.order)))
            shard_levels = [
                _probe(filters_bc.value.get(shard), keys[key_slice], smoothing.bloom)
                for shard, key_slice in arrays.split_by_hash_range(keys, shards)
            ]
            levels = np.concatenate(shard_levels).take(ranks)
            yield pa.record_batch(
                {name: rows[name] for name in IDENTITY_COLUMNS} | score(batch, levels)
            )

    with _broadcast_filters(model.filters) as filters_bc:
        yield corpus.mapInArrow(probe_and_score, _SCORES_SCHEMA)


def _score_multi_pass(
    corpus: DataFrame, model: NgramModel, score: Callable, broadcast_bytes: int
) -> Iterator[DataFrame]:
    """Score batches of texts, looking up their n-gram levels one shard range at a time.

    The batches are then cogrouped with their levels, also in several passes, each of which yields
    part of the scores.
    """
    smoothing, shards = model.smoothing, model.shards
    schema = "doc_id array<long>, text_hash array<long>, n_tokens long, tokens binary"
    hashed_df = corpus.mapInArrow(_hash_batches, schema)
    hashed_df = materialize(
        hashed_df.withColumn("batch", F.monotonically_increasing_id()), "batches"
    )
    num_ngrams = smoothing.order * (hashed_df.agg(F.sum("n_tokens")).first()[0] or 1)
    num_salts = math.ceil(num_ngrams / (shards * _NGRAMS_PER_LANE))

    def lookup_levels() -> Iterator[DataFrame]:
        for shard_range in _assign_shards_to_passes(shards):
            filters = model.filters.filter(
                F.col("shard").between(shard_range[0], shard_range[-1])
            )
            make_probes = partial(
                _generate_probes, order=smoothing.order, shards=shards, due=shard_range
            )
            if _total_filter_bytes(filters) <= broadcast_bytes:
                with _broadcast_filters(filters) as filters_bc:
                    yield _lookup_levels_by_broadcast(
                        hashed_df, make_probes, filters_bc, smoothing.bloom
                    )
            else:
                yield _lookup_levels_by_shuffle(
                    hashed_df, make_probes, filters, smoothing.bloom, num_salts
                )

    def score_cogroup(batch_row: pa.Table, shard_levels: pa.Table) -> pa.Table:
        batch = _Batch(*_unpack(batch_row["tokens"][0]))
        _, ranks = hashes.rank(np.concatenate(batch.keys(smoothing.order)))
        levels = hashes.from_binary_rows(
            shard_levels.sort_by("shard")["levels"], np.uint8
        ).take(ranks)
        identity = {name: pc.list_flatten(batch_row[name]) for name in IDENTITY_COLUMNS}
        return pa.table(identity | score(batch, levels))

    levels_df = materialize_parts(corpus.sparkSession, lookup_levels(), "ngram_levels")
    for pass_index in range(_NUM_PASSES):
        in_pass = F.pmod(F.xxhash64("batch"), F.lit(_NUM_PASSES)) == pass_index
        batch_groups, level_groups = (
            df.filter(in_pass).groupBy("batch") for df in (hashed_df, levels_df)
        )
        yield batch_groups.cogroup(level_groups).applyInArrow(
            score_cogroup, _SCORES_SCHEMA
        )


def _generate_probes(
    batches: Iterator[pa.RecordBatch], order: int, shards: int, due: range
) -> Iterator[pa.RecordBatch]:
    """Yield each packed batch's sorted distinct n-gram keys, one row per matching shard in ``due``."""
    for rows in batches:
        for batch_id, tokens in zip(rows["batch"].to_pylist(), rows["tokens"]):
            keys_by_order = _Batch(*_unpack(tokens)).keys(order)
            keys = np.concatenate(
                [hashes.within(order_keys, shards, due) for order_keys in keys_by_order]
            )
            keys.sort()
            keys = keys.compress(arrays.run_starts(keys))
            if len(shard_ids := _nonempty_hash_ranges(shards, keys)):
                ngrams = hashes.to_binary_rows(
                    keys, hashes.offsets(keys, shards, shard_ids)
                )
                batch_ids = np.full(len(shard_ids), batch_id)
                yield pa.record_batch(
                    {"batch": batch_ids, "shard": shard_ids, "ngrams": ngrams}
                )


def _probe(
    index: bytes | None, keys: np.ndarray, bloom: LogFrequencyBloom
) -> np.ndarray:
    return bloom.probe(index, keys) if index else np.zeros(len(keys), np.uint8)


def _probe_batches(
    index: bytes | None, probes: pa.Table, bloom: LogFrequencyBloom
) -> pa.Table:
    """Probe one filter for many batches at once and return each batch's n-gram levels."""
    keys = hashes.from_binary_rows(probes["ngrams"], np.uint64)
    offsets = arrays.sizes_to_offsets(
        pc.binary_length(probes["ngrams"]).to_numpy() // keys.itemsize
    )
    levels = hashes.to_binary_rows(_probe(index, keys, bloom), offsets)
    return probes.select(["batch", "shard"]).append_column("levels", levels)


def _lookup_levels_by_broadcast(
    hashed_df: DataFrame,
    make_probes: Callable,
    filters_bc: Broadcast,
    bloom: LogFrequencyBloom,
) -> DataFrame:
    """Look up n-gram levels map-side, probing each broadcast filter for several batches at once."""

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_batches = make_probes(batches)
        while group := list(islice(probe_batches, _BATCHES_PER_GROUP)):
            probes = pa.Table.from_batches(group)
            shard_ids = probes["shard"].to_numpy()
            for shard in np.unique(shard_ids).tolist():
                rows = [probes.slice(i, 1) for i in np.flatnonzero(shard_ids == shard)]
                levels = _probe_batches(
                    filters_bc.value.get(shard), pa.concat_tables(rows), bloom
                )
                yield from levels.combine_chunks().to_batches()

    return hashed_df["batch", "tokens"].mapInArrow(probe_partition, _LEVELS_SCHEMA)


def _lookup_levels_by_shuffle(
    hashed_df: DataFrame,
    make_probes: Callable,
    filters: DataFrame,
    bloom: LogFrequencyBloom,
    num_salts: int,
) -> DataFrame:
    """Look up n-gram levels by cogrouping each batch's n-grams with their filters.

    Each batch emits one packed row per shard, and the levels are returned in the same key order.
    To spread the load on heavily probed shards, probes are salted (the ``lane`` column) and each
    filter is replicated once per salt.
    """

    def probe_shard(shard: pa.Table, probes: pa.Table) -> pa.Table:
        return _probe_batches(
            shard["index"][0].as_py() if shard.num_rows else None, probes, bloom
        )

    probes_df = hashed_df["batch", "tokens"].mapInArrow(
        make_probes, "batch long, shard long, ngrams binary"
    )
    probes_df = probes_df.withColumn("lane", F.pmod(F.hash("batch"), F.lit(num_salts)))
    replicated_filters = filters.select(
        "shard",
        "index",
        F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))).alias("lane"),
    )
    cogrouped = replicated_filters.groupBy("shard", "lane").cogroup(
        probes_df.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(probe_shard, _LEVELS_SCHEMA)


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse each batch of texts into one row of identity columns and packed token hashes."""
    for rows in split_batches(batches):
        batch = _Batch.of(rows)
        packed = _pack(batch.types, batch.indices, batch.offsets)
        row = {
            name: pa.ListArray.from_arrays([0, len(rows)], rows[name])
            for name in IDENTITY_COLUMNS
        }
        yield pa.record_batch(
            row | {"n_tokens": [len(batch.indices)], "tokens": [packed]}
        )


def _score_batch(
    batch: _Batch, levels: np.ndarray, smoothing: Smoothing, frequent: Broadcast
) -> dict:
    """Score texts from their n-gram levels and from the exact counts of their frequent tokens."""
    tokens = Words(pa.array(batch.indices), batch.offsets)
    indices, (unigram_levels, ngram_levels) = batch.indices.astype(np.intp), np.split(
        levels, [len(batch.types)]
    )
    levels = np.append(unigram_levels.take(indices), ngram_levels).reshape(
        smoothing.order, -1
    )
    frequent_keys, counts = frequent.value
    positions = arrays.find_sorted(frequent_keys, batch.types)
    log_counts = np.zeros(len(positions))
    log_counts[positions >= 0] = np.log10(counts[positions[positions >= 0]] + 1)
    rare_positions = np.flatnonzero((positions < 0).take(indices))
    rare_offsets = np.searchsorted(rare_positions, batch.offsets)
    return {
        "score": smoothing.log_probabilities(tokens, levels),
        "n_tokens": tokens.sizes,
        "n_frequent": tokens.sizes - np.diff(rare_offsets),
        "frequent_logs": np.bincount(tokens.rows, log_counts.take(indices)),
        "rare": pa.ListArray.from_arrays(
            rare_offsets, batch.types[indices[rare_positions]].view(np.int64)
        ),
    }


def _add_rare_token_scores(partial_scores: DataFrame, model: NgramModel) -> DataFrame:
    """Join rare tokens to their exact counts to compute ``n_known`` and ``base_score``.

    Frequent tokens are already scored, so the join has no hot keys.
    """
    rare_tokens = partial_scores.select(
        *IDENTITY_COLUMNS, F.explode("rare").alias("token")
    )
    rare_scores = (
        join_lookup(rare_tokens, model.vocabulary, "token", how="inner")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    log_count_sum = F.col("frequent_logs") + F.zeroifnull("rare_logs")
    return join_lookup(
        partial_scores, rare_scores, *IDENTITY_COLUMNS, match_nulls=True
    ).select(
        *IDENTITY_COLUMNS,
        "n_tokens",
        (F.col("n_frequent") + F.zeroifnull("rare_known")).alias("n_known"),
        (
            log_count_sum - F.col("n_tokens") * math.log10(model.smoothing.denominator)
        ).alias("base_score"),
        "score",
    )


def _collect_frequent_tokens(
    model: NgramModel, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to ``limit`` of the most frequent tokens and their counts, sorted by hash."""
    binned = model.vocabulary.withColumn("grade", F.floor(F.log2("count") * 8))
    bin_sizes = sorted(binned.groupBy("grade").count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in bin_sizes)
    excluded_bins = (
        bin_id for (bin_id, _), total in zip(bin_sizes, running_totals) if total > limit
    )
    table = (
        binned.filter(F.col("grade") > next(excluded_bins, -1)).drop("grade").toArrow()
    )
    tokens, sort_indices = hashes.sort(table["token"].to_numpy().view(np.uint64))
    return tokens, table["count"].to_numpy()[sort_indices]
