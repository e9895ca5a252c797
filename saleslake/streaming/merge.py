"""Masters and order status merged file by file into stored tables.

Each micro-batch (one landed file by default) is reduced to its winning row
per key and merged with the stored table's current version; the merge rules
in :mod:`saleslake.operators.merge` are idempotent, so replaying a merged
file changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from saleslake.operators import merge as M
from saleslake.sources.tables import TableStore
from saleslake.streaming.landing import read_landing
from saleslake.streaming.versioned import VersionedTable

# target table -> (source feed, updates from feed rows, merge of current and updates)
MERGES: dict[str, tuple[str, Callable[[DataFrame], DataFrame], Callable[[DataFrame | None, DataFrame], DataFrame]]] = {
    "retailer_master": ("customers", lambda f: M.place_updates(f, "customers"),
                        lambda cur, upd: M.merge_place_master(cur, upd, "retailer_id")),
    "distributor_master": ("sellers", lambda f: M.place_updates(f, "sellers"),
                           lambda cur, upd: M.merge_place_master(cur, upd, "distributor_id")),
    "sku_master": ("products", M.sku_updates, M.merge_sku_master),
    "order_status": ("orders", M.order_updates, M.merge_order_status),
}


def merge_batch(table: VersionedTable, kind: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of landed rows into the next version of ``table``."""
    _, updates, merge = MERGES[kind]
    current = table.current(before=batch_id)
    table.commit(merge(current, updates(batch)), batch_id)


def start_merge_stream(
    spark: SparkSession,
    landing_dir: str,
    kind: str,
    store: TableStore,
    checkpoint_root: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    reader: Callable[..., DataFrame] = read_landing,
) -> StreamingQuery:
    """Keep table ``kind`` (a key of :data:`MERGES`) current from a landing folder."""
    source = MERGES[kind][0]
    table = VersionedTable(store, kind, "silver")
    stream = reader(spark, landing_dir, source, files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: merge_batch(table, kind, df, batch_id))
              .option("checkpointLocation", os.path.join(checkpoint_root, kind))
              .queryName(f"{store.database}_{kind}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
