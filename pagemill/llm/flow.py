"""Plan byte transfers between shards as a minimum-cost flow. Uses only shard metadata, never row data."""

import math
from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from itertools import product
from typing import NamedTuple


class Transfer(NamedTuple):
    source: int
    target: int
    size: int


def min_cost_flow(
    arcs: Mapping[tuple, tuple[int, int]], source: Hashable, sink: Hashable
) -> dict[tuple, int]:
    """Compute a minimum-cost maximum flow, given (capacity, cost) for each directed arc (tail, head).

    Each phase finds the shortest augmenting paths in the residual graph and saturates all of them at
    once, so the number of phases scales with the number of distinct path costs, not the number of nodes.
    """
    residual, costs = defaultdict(dict), {}
    for (tail, head), (capacity, cost) in arcs.items():
        residual[tail][head], residual[head][tail] = capacity, 0
        costs[tail, head], costs[head, tail] = cost, -cost

    def distance_via(tail: Hashable, head: Hashable) -> tuple[int, int]:
        return distance[tail][0] + costs[tail, head], distance[tail][1] + 1

    def push_flow(node: Hashable, limit: float) -> int:
        if node == sink:
            return limit
        total_pushed = 0
        while pending_neighbors[node] and total_pushed < limit:
            head = pending_neighbors[node][-1]
            is_admissible = residual[node][head] and distance[head] == distance_via(
                node, head
            )
            pushed = (
                push_flow(head, min(limit - total_pushed, residual[node][head]))
                if is_admissible
                else 0
            )
            residual[node][head] -= pushed
            residual[head][node] += pushed
            total_pushed += pushed
            if total_pushed < limit:
                pending_neighbors[node].pop()
        return total_pushed

    while True:
        distance, frontier = {source: (0, 0)}, {source: None}
        while frontier:
            tails, frontier = frontier, {}
            for tail in tails:
                for head, residual_capacity in residual[tail].items():
                    if residual_capacity and distance_via(tail, head) < distance.get(
                        head, (math.inf,)
                    ):
                        distance[head], frontier[head] = distance_via(tail, head), None
        if sink not in distance:
            return {(tail, head): residual[head][tail] for tail, head in arcs}
        pending_neighbors = {node: list(reversed(residual[node])) for node in distance}
        push_flow(source, math.inf)


def allocate_amounts(
    supplies: Iterable[tuple], demands: Iterable[tuple]
) -> Iterator[tuple]:
    """Match (name, amount) supplies to demands in order, yielding (source, target, amount) per allocation."""
    pending_demands = deque([target, demand] for target, demand in demands if demand)
    for source, remaining in supplies:
        while remaining:
            amount = min(remaining, pending_demands[0][1])
            yield source, pending_demands[0][0], amount
            remaining -= amount
            pending_demands[0][1] -= amount
            if not pending_demands[0][1]:
                pending_demands.popleft()


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, str] | None = None,
    zone_cost: Callable[[str, str], int] = lambda origin, destination: int(
        origin != destination
    ),
) -> list[Transfer]:
    """Assign each old shard's bytes to new shards without exceeding any capacity.

    Transfers are sorted by source shard, with each shard's transfer to itself first.

    The plan minimizes the bytes moved. If `zones` maps shards to racks or regions, ties are broken by
    the lowest `zone_cost` per byte. Transfers are routed through one hub per zone, so the flow network
    grows linearly rather than quadratically with the number of shards.
    """
    total_bytes = sum(sizes.values())
    if total_bytes > sum(capacities.values()):
        raise ValueError(
            f"the new shards hold {sum(capacities.values())} bytes, and there are {total_bytes}"
        )
    shard_zones = {
        shard: (zones or {}).get(shard, "") for shard in (*sizes, *capacities)
    }
    route_costs = {
        pair: zone_cost(*pair)
        for pair in product(sorted(set(shard_zones.values())), repeat=2)
    }
    move_cost = 1 + sum(route_costs.values())

    arcs = {("source", ("old", shard)): (size, 0) for shard, size in sizes.items()}
    arcs |= {
        (("old", shard), ("new", shard)): (total_bytes, 0)
        for shard in sizes
        if shard in capacities
    }
    arcs |= {
        (("old", shard), ("from", shard_zones[shard])): (total_bytes, 0)
        for shard in sizes
    }
    arcs |= {
        (("from", src), ("to", dst)): (total_bytes, move_cost + cost)
        for (src, dst), cost in route_costs.items()
    }
    arcs |= {
        (("to", shard_zones[shard]), ("new", shard)): (total_bytes, 0)
        for shard in capacities
    }
    arcs |= {
        (("new", shard), "sink"): (capacity, 0)
        for shard, capacity in capacities.items()
    }

    outflows, inflows = defaultdict(list), defaultdict(list)
    for (tail, head), amount in min_cost_flow(arcs, "source", "sink").items():
        outflows[tail].append((head, amount))
    inflows |= {("old", shard): [(shard, size)] for shard, size in sizes.items()}
    for layer in ("old", "from", "to"):
        for node in [node for node in inflows if node[0] == layer]:
            for shard, head, amount in allocate_amounts(inflows[node], outflows[node]):
                inflows[head].append((shard, amount))
    transfers = [
        Transfer(shard, target, amount)
        for target in capacities
        for shard, amount in inflows["new", target]
    ]
    return sorted(
        transfers,
        key=lambda transfer: (transfer.source, transfer.target != transfer.source),
    )
