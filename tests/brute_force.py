"""Pure Python reference implementations for graphs small enough to search exhaustively."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cached_property
from itertools import combinations

SHAPES_BY_DEGREE_SEQUENCE = {
    (1, 1, 2): "open_wedge",
    (2, 2, 2): "triangle",
    (1, 1, 2, 2): "path",
    (1, 1, 1, 3): "star",
    (2, 2, 2, 2): "square",
    (1, 2, 2, 3): "paw",
    (2, 2, 3, 3): "diamond",
    (3, 3, 3, 3): "clique",
}


def sorted_tuple(*ids) -> tuple:
    return tuple(sorted(ids))


def drop_null_rows(rows) -> list[tuple]:
    return [row for row in rows if None not in row]


class ReferenceGraph:
    """Simple undirected graph built from edge rows, ignoring nulls, self-loops and duplicates."""

    def __init__(self, rows):
        self.copies = Counter(
            sorted_tuple(a, b) for a, b in drop_null_rows(rows) if a != b
        )
        self.edges = set(self.copies)
        self.neighbors = {}
        for a, b in self.edges:
            self.neighbors.setdefault(a, set()).add(b)
            self.neighbors.setdefault(b, set()).add(a)

    def around(self, vertex) -> set:
        return self.neighbors.get(vertex, set())

    def degree(self, vertex) -> int:
        return len(self.around(vertex))

    def common(self, u, v) -> set:
        return self.around(u) & self.around(v)

    @cached_property
    def triangles(self) -> set[tuple]:
        return {sorted_tuple(a, b, c) for a, b in self.edges for c in self.common(a, b)}

    @cached_property
    def triangles_at(self) -> Counter:
        return Counter(vertex for triangle in self.triangles for vertex in triangle)

    @cached_property
    def four_cycles(self) -> list[tuple]:
        return [
            (a, b, c, d)
            for a, neighbors in self.neighbors.items()
            for b, d in combinations(sorted(x for x in neighbors if x > a), 2)
            for c in self.common(b, d)
            if c > a
        ]

    @cached_property
    def quadrilaterals(self) -> set[tuple]:
        return {sorted_tuple(*cycle) for cycle in self.four_cycles}

    def paths(self, n_vertices: int) -> list[tuple]:
        """Return all simple paths with ``n_vertices`` vertices, in both directions."""
        paths = [(vertex,) for vertex in self.neighbors]
        for _ in range(n_vertices - 1):
            paths = [
                (*path, x)
                for path in paths
                for x in self.around(path[-1])
                if x not in path
            ]
        return paths

    @cached_property
    def components(self) -> list[set]:
        components, unvisited = [], set(self.neighbors)
        while unvisited:
            component, frontier = set(), {unvisited.pop()}
            while frontier:
                component |= frontier
                frontier = set().union(*map(self.around, frontier)) - component
            components.append(component)
            unvisited -= component
        return components

    @cached_property
    def pairs(self) -> list[tuple]:
        """All vertex pairs within the same connected component."""
        return [
            pair
            for members in self.components
            for pair in combinations(sorted(members), 2)
        ]

    def shapes(self, size: int):
        """Yield (shape, vertex degrees) for each connected induced subgraph of the given size."""
        for component in self.components:
            for members in combinations(component, size):
                degrees = {
                    x: len(self.around(x).intersection(members)) for x in members
                }
                if shape := SHAPES_BY_DEGREE_SEQUENCE.get(
                    sorted_tuple(*degrees.values())
                ):
                    yield shape, degrees

    def maximal_cliques(self) -> set[tuple]:
        maximal, cliques = set(), self.triangles
        while cliques:
            extensions = {c: set.intersection(*map(self.around, c)) for c in cliques}
            maximal |= {c for c in cliques if not extensions[c]}
            cliques = {sorted_tuple(*c, x) for c in cliques for x in extensions[c]}
        return maximal

    def peeled(self, predicate) -> ReferenceGraph:
        """Return the subgraph after repeatedly removing edges failing ``predicate(graph, a, b)``."""
        graph = self
        while len(retained := [e for e in graph.edges if predicate(graph, *e)]) < len(
            graph.edges
        ):
            graph = ReferenceGraph(retained)
        return graph

    def k_core(self, k: int) -> ReferenceGraph:
        return self.peeled(
            lambda graph, a, b: min(graph.degree(a), graph.degree(b)) >= k
        )

    def k_truss(self, k: int) -> ReferenceGraph:
        return self.peeled(lambda graph, a, b: len(graph.common(a, b)) >= k - 2)

    def n_paths3(self, u, v) -> int:
        return sum(len(self.common(x, v) - {u}) for x in self.around(u) - {v})


class ReferenceMultigraph:
    """Multigraph that keeps duplicate edges and self-loops, counting each adjacency list entry."""

    def __init__(self, rows):
        self.lists = defaultdict(list)
        for a, b in drop_null_rows(rows):
            self.lists[a].append(b)
            self.lists[b].append(a)
        self.wedges = [
            (u, v, center)
            for center, neighbors in sorted(self.lists.items())
            for u, v in combinations(sorted(neighbors), 2)
        ]
        self.centers = defaultdict(list)
        for u, v, center in self.wedges:
            self.centers[u, v].append(center)
        self.closed_wedges = [
            (u, v, c) for u, v, c in self.wedges if v in self.lists[u]
        ]
        self.wedge_pairs = [
            (*endpoints, *center_pair)
            for endpoints, centers in self.centers.items()
            for center_pair in combinations(centers, 2)
        ]
        self.triangles = Counter(sorted_tuple(*wedge) for wedge in self.closed_wedges)
        self.quadrilaterals = Counter(sorted_tuple(*pair) for pair in self.wedge_pairs)


def get_valid_changes(change_feed) -> list[tuple]:
    """Return valid changes as (changed_at, change_id, edge, op), in the order they are applied."""
    return sorted(
        (changed_at, change_id, sorted_tuple(a, b), op)
        for change_id, a, b, op, changed_at, _ in drop_null_rows(change_feed)
        if a != b and op in ("add", "remove")
    )


def get_edge_additions(change_feed) -> list[tuple]:
    return [
        (edge, ts) for ts, _, edge, op in get_valid_changes(change_feed) if op == "add"
    ]


def replay_changes(rows, change_feed) -> dict:
    """Apply the change feed and map each final edge to its latest add time (None if unchanged)."""
    edges = dict.fromkeys(ReferenceGraph(rows).edges)
    for changed_at, _, edge, op in get_valid_changes(change_feed):
        edges[edge] = changed_at
        if op == "remove":
            del edges[edge]
    return edges


def line(ids) -> str:
    return ",".join(map(str, ids))
