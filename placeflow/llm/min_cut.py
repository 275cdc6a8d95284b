"""Two-label minimum cuts of small sparse graphs."""

from __future__ import annotations

from collections import deque


def minimum_cut(costs: list[int], edges: dict[tuple[int, int], int]) -> list[bool]:
    """The cheapest labelling of nodes as True or False.

    ``costs[i]`` is what labelling node i False costs more than True (negative: less);
    an edge (i, j) costs its capacity if the labels of i and j differ. Of equally cheap
    labellings, the one with the most nodes labelled True is returned.

    Nodes whose own cost outweighs all their edges are decided first, and their edges
    become costs of their neighbours. Only what is left needs augmenting paths.
    """
    excess = list(costs)
    links: list[dict[int, int]] = [{} for _ in costs]
    for (i, j), capacity in edges.items():
        if i != j and capacity > 0:
            links[i][j] = links[i].get(j, 0) + capacity
            links[j][i] = links[j].get(i, 0) + capacity
    labels: list[bool | None] = [None] * len(costs)
    waiting = deque(range(len(costs)))
    while waiting:
        i = waiting.popleft()
        if labels[i] is not None:
            continue
        around = sum(links[i].values())
        if -around <= excess[i] < around:
            continue
        labels[i] = excess[i] >= around
        for j, capacity in links[i].items():
            excess[j] += capacity if labels[i] else -capacity
            del links[j][i]
            waiting.append(j)
        links[i] = {}
    open_nodes = [i for i, label in enumerate(labels) if label is None]
    if open_nodes:
        _push_flow(open_nodes, excess, links)
        # False: whatever can still send flow to a node that wants to be False.
        false = deque(i for i in open_nodes if excess[i] < 0)
        for i in false:
            labels[i] = False
        while false:
            j = false.popleft()
            for i in links[j]:
                if labels[i] is None and links[i][j] > 0:
                    labels[i] = False
                    false.append(i)
    return [label is not False for label in labels]


def _push_flow(nodes: list[int], excess: list[int], links: list[dict[int, int]]) -> None:
    """Send as much excess as possible to nodes that lack some, along shortest paths.
    ``excess`` and the capacities in ``links`` become what is left of them."""
    while True:
        # Distance of each node to the nearest one that still lacks flow.
        distance = {i: 0 for i in nodes if excess[i] < 0}
        queue = deque(distance)
        while queue:
            j = queue.popleft()
            for i in links[j]:
                if i not in distance and links[i][j] > 0:
                    distance[i] = distance[j] + 1
                    queue.append(i)
        givers = [i for i in nodes if excess[i] > 0 and i in distance]
        if not givers:
            return
        untried = {i: list(links[i]) for i in distance}
        for start in givers:
            path = [start]
            while path and excess[start] > 0:
                i = path[-1]
                if excess[i] < 0:
                    steps = list(zip(path, path[1:]))
                    sent = min(excess[start], -excess[i], *(links[a][b] for a, b in steps))
                    for a, b in steps:
                        links[a][b] -= sent
                        links[b][a] += sent
                    excess[start] -= sent
                    excess[i] += sent
                    path = [start]
                    continue
                while untried[i]:
                    j = untried[i][-1]
                    if links[i][j] > 0 and distance.get(j) == distance[i] - 1:
                        path.append(j)
                        break
                    untried[i].pop()
                else:
                    path.pop()
                    if path:
                        untried[path[-1]].pop()
