"""Short closed tours for route instances of any number of stops.

A tour is built by always going to the nearest stop not yet visited. Then
single stops are moved to where they fit best until no move of one stop makes
the tour better. Instances are independent, so they spread over all tasks; a
task holds the cost matrix of one instance at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.plans.routes import matrix_rows


def weights(rows: list, nodes: list[int]) -> np.ndarray:
    """Costs between ``nodes``, a missing one dearer than any sum of present ones can make up for."""
    n = len(nodes)
    costs = np.full((n, n), np.nan)
    for at, row in enumerate(rows):
        known = np.array([np.nan if cost is None else cost for cost in row], dtype=float)
        there = np.searchsorted(nodes, len(known))
        costs[at, :there] = known[nodes[:there]]
    missing = np.isnan(costs)
    present = np.where(missing, 0, costs).astype(np.int64)
    return np.where(missing, 2 * n * (int(np.abs(present).max()) + 1), present)


def short_tour(cost: np.ndarray) -> list[int]:
    """A closed tour from node 0 over all nodes that no move of a single stop improves."""
    n = len(cost)
    tour, ahead = [0], np.ones(n, dtype=bool)
    ahead[0] = False
    for _ in range(n - 1):
        left = np.flatnonzero(ahead)
        tour.append(int(left[np.argmin(cost[tour[-1], left])]))
        ahead[tour[-1]] = False
    while n > 2:
        here, after = np.array(tour), np.roll(tour, -1)
        before = np.roll(tour, 1)
        leg = cost[here, after]
        saved = cost[before, here] + leg - cost[before, after]
        # a row for each stop taken out, a column for each leg it can go into
        change = cost[here][:, here].T + cost[here][:, after] - leg - saved[:, None]
        change[np.arange(n), np.arange(n)] = change[np.arange(n), np.arange(n) - 1] = 0
        taken, into = divmod(int(np.argmin(change)), n)
        if change[taken, into] >= 0:
            break
        stop, behind = tour[taken], tour[into]
        tour.remove(stop)
        tour.insert(tour.index(behind) + 1, stop)
    start = tour.index(0)
    return tour[start:] + tour[:start]


def _tours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        tours = []
        for nodes, rows in zip(batch.nodes, batch.costs):
            nodes = np.asarray(nodes)
            tours.append([int(nodes[i]) for i in short_tour(weights(rows, nodes))] + [0])
        yield pd.DataFrame({"instance_id": batch.instance_id, "tour": tours})


def short_tours(matrices: DataFrame) -> DataFrame:
    """``instance_id, tour, names, gaps, cost`` for every instance with a node 0 and another one.

    ``gaps`` counts the tour's legs without a cost; ``cost`` is null where
    there are any. Fewer gaps are better than a lower cost.
    """
    numbers = F.transform("costs", lambda cost: cost.try_cast("int"))
    rows = matrix_rows(matrices).dropDuplicates(["instance_id", "node"]).select("instance_id", F.struct(
        "node", "name", numbers.alias("costs")).alias("row"))
    instances = rows.groupBy("instance_id").agg(F.array_sort(F.collect_list("row")).alias("rows")).filter(
        (F.col("rows")[0]["node"] == 0) & (F.size("rows") > 1))
    found = instances.select("instance_id", F.col("rows.node").alias("nodes"), F.col("rows.costs").alias("costs")).mapInPandas(
        _tours, "instance_id bigint, tour array<int>")
    by_node = instances.select("instance_id", F.map_from_arrays("rows.node", "rows").alias("by_node"))
    legs = F.transform(F.slice("tour", 1, F.size("tour") - 1), lambda node, i: F.get(
        F.element_at("by_node", node)["costs"], F.element_at("tour", i + 2)))
    joined = found.join(by_node, "instance_id").withColumn("legs", legs)
    return joined.select(
        "instance_id", "tour", F.transform("tour", lambda node: F.element_at("by_node", node)["name"]).alias("names"),
        F.size(F.filter("legs", F.isnull)).alias("gaps"),
        F.aggregate("legs", F.lit(0).cast("bigint"), lambda total, leg: total + leg).alias("cost"))
