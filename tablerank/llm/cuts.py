"""Minimum cuts of sparse graphs whose nodes are to be split into two classes."""

from __future__ import annotations

from collections import deque

Edge = tuple[int, int, int]


def best_labels(gains: list[int], edges: list[Edge]) -> list[bool]:
    """The labels that win most: a true one brings its node's gain, an edge between different labels costs its weight.

    A node whose gain outweighs all its edges has the sign of the gain in some
    best labelling, so it is settled first and its edges become gains of its
    neighbours.  A maximum flow decides the rest.
    """
    gains = list(gains)
    near: list[list[tuple[int, int]]] = [[] for _ in gains]
    for a, b, weight in edges:
        near[a].append((b, weight))
        near[b].append((a, weight))
    ties = [sum(w for _, w in n) for n in near]
    labels: list[bool | None] = [None] * len(gains)
    waiting = deque(range(len(gains)))
    while waiting:
        node = waiting.popleft()
        if labels[node] is not None or abs(gains[node]) < ties[node]:
            continue
        labels[node] = gains[node] > 0
        for other, weight in near[node]:
            if labels[other] is None:
                gains[other] += weight if labels[node] else -weight
                ties[other] -= weight
                waiting.append(other)
    open_nodes = [i for i, label in enumerate(labels) if label is None]
    if open_nodes:
        place = {node: i for i, node in enumerate(open_nodes)}
        inner = [(place[a], place[b], w) for a, b, w in edges if a in place and b in place]
        chosen = _source_side([gains[i] for i in open_nodes], inner)
        for node, i in place.items():
            labels[node] = i in chosen
    return [bool(label) for label in labels]


def _source_side(gains: list[int], edges: list[Edge]) -> set[int]:
    """The nodes that a maximum flow leaves connected with the source.

    The source feeds nodes with a positive gain and the others drain into the sink.
    """
    source, sink = len(gains), len(gains) + 1
    arcs: list[list[int]] = [[] for _ in range(sink + 1)]
    heads: list[int] = []
    room: list[int] = []

    def connect(a: int, b: int, forward: int, backward: int) -> None:
        arcs[a].append(len(heads))
        arcs[b].append(len(heads) + 1)
        heads.extend((b, a))
        room.extend((forward, backward))

    for node, gain in enumerate(gains):
        connect(*((source, node) if gain > 0 else (node, sink)), abs(gain), 0)
    for a, b, weight in edges:
        connect(a, b, weight, weight)

    while True:
        depth = {source: 0}
        waiting = deque([source])
        while waiting:
            node = waiting.popleft()
            for arc in arcs[node]:
                if room[arc] and heads[arc] not in depth:
                    depth[heads[arc]] = depth[node] + 1
                    waiting.append(heads[arc])
        if sink not in depth:
            return set(depth) - {source}
        tried = [0] * len(arcs)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                amount = min(room[arc] for arc in path)
                for arc in path:
                    room[arc] -= amount
                    room[arc ^ 1] += amount
                full = next(i for i, arc in enumerate(path) if not room[arc])
                node = heads[path[full] ^ 1]
                del path[full:]
            elif tried[node] < len(arcs[node]):
                arc = arcs[node][tried[node]]
                if room[arc] and depth.get(heads[arc]) == depth[node] + 1:
                    path.append(arc)
                    node = heads[arc]
                else:
                    tried[node] += 1
            elif path:
                node = heads[path.pop() ^ 1]
                tried[node] += 1
            else:
                break
