"""The live point-in-time lookup: each customer's newest record as keyed state."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Orders of one customer are dealt to so many groups, each with its own copy of the
# customer's state: a customer with a third of all orders doesn't fill one task.
SPREAD = 8
NEWEST = "micros bigint, seq bigint, live boolean, name string"
FOUND = "seq bigint, customer_key string, name string, value string"


class _CustomerNames(StatefulProcessor):
    """Gives each order its customer's name as of the order's time.

    The stored record counts as known before any record of the micro-batch.
    Records older than it change nothing.  At equal times customers come first.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", NEWEST)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        stored = self.newest.get() if self.newest.exists() else None
        is_order = batch["live"].isna()
        records = batch[~is_order].sort_values(["micros", "seq"])
        if stored is not None:
            newer = (records["micros"] > stored[0]) | ((records["micros"] == stored[0]) & (records["seq"] > stored[1]))
            records = records[newer]
        known = [stored or (0, 0, False, None)]
        known += [(int(m), int(s), bool(live), name) for m, s, live, name in records[["micros", "seq", "live", "name"]].itertuples(index=False)]
        if len(records):
            self.newest.update(known[-1])

        orders = batch[is_order]
        met = np.searchsorted(records["micros"].to_numpy(np.int64), orders["micros"].to_numpy(np.int64), side="right")
        live = np.array([k[2] for k in known])[met]
        names = np.array([k[3] for k in known], dtype=object)[met]
        found = orders[live]
        yield pd.DataFrame({"seq": found["seq"], "customer_key": key[0], "name": names[live], "value": found["value"]})

    def close(self) -> None:
        pass


def with_customer_names(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Streaming join of keyed orders to customer versions: ``seq, customer_key, name, value``.

    Takes the columns of :func:`feedworks.operators.lookups.keyed_orders` and
    :func:`~feedworks.operators.lookups.customer_versions`.  Orders without a
    customer, or with a deleted one, give no row.  Needs Spark's RocksDB state.
    """
    time = F.unix_micros("ts").alias("micros")
    no_text, no_flag = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    asked = orders.select(
        "customer_key", F.pmod(F.xxhash64("seq"), F.lit(SPREAD)).cast("int").alias("part"), time, "seq",
        no_flag.alias("live"), no_text.alias("name"), "value",
    )
    known = versions.select(
        "customer_key", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"), time, "seq",
        "state.live", "state.name", no_text.alias("value"),
    )
    return asked.unionByName(known).groupBy("customer_key", "part").transformWithStateInPandas(
        _CustomerNames(), outputStructType=FOUND, outputMode="append", timeMode="none"
    )
