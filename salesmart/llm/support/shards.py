"""Distributed search over an index split into any number of bounded-size shards."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.llm.support.arrays import run_slices
from salesmart.llm.support.staging import broadcast_if_small
from salesmart.operators.joins import join_lookup
from salesmart.runtime.scratch import materialize

SHARD_BROADCAST_BYTES = 64 * 1024 * 1024

_MAX_BROADCAST_SHARDS = 4096

SearchFn = Callable[[bytes, pa.Table], dict]


def search_shards(
    shards: DataFrame,
    probes: DataFrame,
    search_fn: SearchFn,
    schema: str,
    *,
    probes_per_task: int,
    broadcast_bytes: int = SHARD_BROADCAST_BYTES,
) -> DataFrame:
    """Run each probe against its assigned shard and return the rows produced by ``search_fn``.

    ``shards`` is a materialized table with a ``shard`` id and a binary ``index``. ``search_fn``
    takes an index and a batch of its probes, and returns the columns of ``schema``.

    The most frequently probed shards are broadcast, up to ``broadcast_bytes`` in total, and are
    searched map-side without shuffling their probes. Probes for the remaining shards are salted
    into groups of about ``probes_per_task`` (the ``lane`` column), and a replica of the shard is
    shuffled to each group. Both paths run the same search, so the limit does not affect the result.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    sizes = shards.select("shard", F.length("index").alias("bytes"))
    shard_stats = materialize(
        probes.groupBy("shard").count().join(sizes, "shard"), "shard_demand"
    )
    top_shards = shard_stats.orderBy(F.desc("count"), "shard").take(
        _MAX_BROADCAST_SHARDS + 1
    )
    fits_budget = (
        np.cumsum([row.bytes for row in top_shards[:_MAX_BROADCAST_SHARDS]])
        <= broadcast_bytes
    )
    broadcast_ids = [row.shard for row in top_shards[: fits_budget.sum()]]
    is_broadcast = F.col("shard").isin(broadcast_ids)
    indexes = shards.where(is_broadcast).select("shard", "index").collect()
    broadcast_indexes = probes.sparkSession.sparkContext.broadcast(
        {row[0]: bytes(row[1]) for row in indexes}
    )

    def search_broadcast_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, probes_per_task):
            table = table.sort_by("shard")
            for shard_id, rows in run_slices(table["shard"].to_numpy()):
                matches = search_fn(broadcast_indexes.value[shard_id], table[rows])
                yield from pa.table(matches, schema=arrow_schema).to_batches()

    def search_salted_group(shard: pa.Table, probe_group: pa.Table) -> pa.Table:
        if not (shard.num_rows and probe_group.num_rows):
            return arrow_schema.empty_table()
        return pa.table(
            search_fn(shard["index"][0].as_py(), probe_group), schema=arrow_schema
        )

    matches = probes.where(is_broadcast).mapInArrow(search_broadcast_shards, schema)
    if len(broadcast_ids) == len(top_shards):
        return matches

    num_salts = F.ceil(F.col("count") / probes_per_task).alias("lanes")
    salt_counts = broadcast_if_small(
        shard_stats.where(~is_broadcast).select("shard", num_salts)
    )
    replicas = join_lookup(shards, salt_counts, "shard", how="inner").select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
        "index",
    )
    salted_probes = join_lookup(probes, salt_counts, "shard", how="inner").select(
        *probes.columns, F.pmod(F.xxhash64(*probes.columns), "lanes").alias("lane")
    )
    cogrouped = replicas.groupBy("shard", "lane").cogroup(
        salted_probes.groupBy("shard", "lane")
    )
    return matches.union(cogrouped.applyInArrow(search_salted_group, schema))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches until they reach ``target_rows`` rows to amortize shard deserialization."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
