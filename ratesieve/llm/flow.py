"""Minimum-cost maximum flow solver for the small network used to plan the source mix."""

import heapq
from collections import defaultdict
from collections.abc import Hashable


class FlowNetwork:
    """A directed network with integer capacities and non-negative integer costs."""

    def __init__(self):
        self._nodes: dict[Hashable, int] = {}
        self._leaving: dict[int, list[int]] = defaultdict(list)
        # Arcs are stored in pairs: ``a ^ 1`` is the reverse of ``a``, and its residual capacity
        # (``_room``) equals the flow on ``a``.
        self._head: list[int] = []
        self._room: list[int] = []
        self._cost: list[int] = []

    def add_arc(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> int:
        """Add an arc and return its index."""
        tail_id = self._node(tail)
        head_id = self._node(head)
        arc = len(self._head)
        self._leaving[tail_id].append(arc)
        self._leaving[head_id].append(arc + 1)
        self._head += [head_id, tail_id]
        self._room += [capacity, 0]
        self._cost += [cost, -cost]
        return arc

    def flow(self, arc: int) -> int:
        """Return the flow on an arc."""
        return self._room[arc ^ 1]

    def solve(self, source: Hashable, sink: Hashable) -> None:
        """Compute the minimum-cost maximum flow using successive shortest paths."""
        source_id = self._node(source)
        sink_id = self._node(sink)
        potential = [0] * len(self._nodes)
        while sink_id in (pred_arcs := self._shortest_ways(source_id, potential)):
            self._saturate(source_id, sink_id, pred_arcs)

    def _node(self, name: Hashable) -> int:
        return self._nodes.setdefault(name, len(self._nodes))

    def _shortest_ways(
        self, source_id: int, potential: list[int]
    ) -> dict[int, list[int]]:
        """Return each node's predecessor arcs on the minimum-cost paths with the fewest hops.

        ``potential`` keeps reduced costs non-negative for Dijkstra's algorithm and is updated in
        place.
        """
        distances = {source_id: (0, 0)}
        pred_arcs = {}
        queue = [((0, 0), source_id)]
        while queue:
            distance, node = heapq.heappop(queue)
            if distance > distances[node]:
                continue
            for arc in filter(self._room.__getitem__, self._leaving[node]):
                head = self._head[arc]
                reduced_cost = self._cost[arc] + potential[node] - potential[head]
                new_distance = (distance[0] + reduced_cost, distance[1] + 1)
                if head not in distances or new_distance < distances[head]:
                    distances[head], pred_arcs[head] = new_distance, [arc]
                    heapq.heappush(queue, (new_distance, head))
                elif new_distance == distances[head]:
                    pred_arcs[head].append(arc)
        for node, (path_cost, _) in distances.items():
            potential[node] += path_cost
        return pred_arcs

    def _saturate(
        self, source_id: int, sink_id: int, pred_arcs: dict[int, list[int]]
    ) -> None:
        """Push a blocking flow along ``pred_arcs``, searching backwards from the sink."""
        path: list[int] = []
        while pred_arcs[sink_id]:
            node = self._head[path[-1] ^ 1] if path else sink_id
            if node == source_id:
                bottleneck = min(self._room[arc] for arc in path)
                for arc in path:
                    self._room[arc] -= bottleneck
                    self._room[arc ^ 1] += bottleneck
                path = []
            elif not pred_arcs[node]:
                pred_arcs[self._head[path.pop()]].pop()
            elif self._room[pred_arcs[node][-1]]:
                path.append(pred_arcs[node][-1])
            else:
                pred_arcs[node].pop()
