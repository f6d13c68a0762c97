"""Orders of transaction types that many customers follow over time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.lineage import cut


# Customers times orders that a task looks at together.
CELLS = 500_000


class _Orders:
    """Frequent orders found so far, as a tree: each level lists its orders' (index of the order without its last type, last type).

    The last level holds the orders to count next.
    """

    def __init__(self, types: int) -> None:
        self.types = types
        self.levels = [(np.zeros(types, dtype=np.int64), np.arange(types))]

    def followers(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(extension, customers): how many customers of the batches follow each order of the last level.

        A customer follows an order if they follow it as early as possible, so only the day on which
        each order is first complete is kept.
        """
        found = np.zeros(len(self.levels[-1][0]), dtype=np.int64)
        size = max(1, CELLS // max(len(before) for before, _ in self.levels))
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                first, end, after = self._next_days(batch.column("days").slice(at, size))
                places, complete = after.shape[1], first[None, :]
                for before, kind in self.levels:
                    complete = after.take(complete[before] + (kind * places)[:, None])
                found += np.count_nonzero(complete < end, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found)], names=["extension", "customers"])

    def _next_days(self, customers: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each customer's first place and end in a row of all their days, and ``after``.

        ``after[t, d]`` is the place after the first day from d on with type t, or the customer's end where there is none.
        """
        lengths, kinds = pc.list_value_length(customers).to_numpy(), customers.flatten()
        end = np.cumsum(lengths + 2) - 1
        first = end - lengths - 1
        days = np.arange(lengths.sum()) + 2 * np.repeat(np.arange(len(lengths)), lengths)
        after = np.full((self.types, end[-1] + 1), end[-1], dtype=np.int64)
        after[:, end] = end
        days_of_kinds = np.repeat(days, pc.list_value_length(kinds).to_numpy())
        after[kinds.flatten().to_numpy(), days_of_kinds] = days_of_kinds + 1
        return first, end, np.ascontiguousarray(np.minimum.accumulate(after[:, ::-1], axis=1)[:, ::-1])


def frequent_type_orders(transactions: DataFrame, percent: float = 25) -> DataFrame:
    """Orders of transaction types that at least ``percent`` percent of all customers follow: types, customers, share_pct.

    A customer follows an order if they have a transaction of each type in turn, on strictly later dates.
    Orders grow by one type per pass over the customers' days. An order can be frequent only if it is so without its
    first and without its last type, so only such orders are counted. Each task counts all orders for its own customers, and
    only the counts are brought together.
    """
    used = (transactions.where(F.col("ssn").isNotNull() & F.col("txn_date").isNotNull() & F.col("txn_type").isNotNull())
            .select("ssn", "txn_date", "txn_type"))
    names = sorted(r[0] for r in used.select("txn_type").distinct().collect())
    schema = "types array<string>, customers long, share_pct double"
    if not names:
        return transactions.sparkSession.createDataFrame([], schema)
    number = F.array_position(F.array(*map(F.lit, names)), F.col("txn_type")).cast("int") - 1
    by_day = used.distinct().groupBy("ssn", "txn_date").agg(F.collect_set(number).alias("kinds"))
    customers = cut(by_day.groupBy("ssn").agg(F.sort_array(F.collect_list(F.struct("txn_date", "kinds"))).alias("days"))
                    .select("days.kinds").withColumnRenamed("kinds", "days"))
    total = customers.count()
    orders, asked, frequent = _Orders(len(names)), [(name,) for name in names], []
    while asked:
        counts = (customers.mapInArrow(orders.followers, "extension long, customers long").groupBy("extension")
                  .agg(F.sum("customers").alias("customers")).where(F.col("customers") * 100 >= F.lit(percent) * total).orderBy("extension").collect())
        known = [asked[r.extension] for r in counts]
        frequent += [(list(types), r.customers, 100 * r.customers / total) for types, r in zip(known, counts)]
        frequent_ones = np.array([r.extension for r in counts], dtype=np.int64)
        orders.levels[-1] = tuple(part[frequent_ones] for part in orders.levels[-1])
        place = {types: i for i, types in enumerate(known)}
        grown = [(i, kind) for i, types in enumerate(known) for kind, name in enumerate(names) if (*types[1:], name) in place]
        orders.levels.append((np.array([i for i, _ in grown], dtype=np.int64), np.array([kind for _, kind in grown], dtype=np.int64)))
        asked = [(*known[i], names[kind]) for i, kind in grown]
    return transactions.sparkSession.createDataFrame(frequent, schema)
