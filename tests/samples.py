"""Small synthetic graphs and change feeds that cover edge cases."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from itertools import combinations, pairwise, product
from random import Random

MIN_ID, MAX_ID = -(2**63), 2**63 - 1
FEED_START = datetime(2025, 3, 3, tzinfo=UTC)


def clique(vertices) -> list[tuple]:
    return list(combinations(vertices, 2))


def random_graph(rng: Random, vertices, density: float) -> list[tuple]:
    return [edge for edge in combinations(vertices, 2) if rng.random() < density]


def _build_sample_edges() -> list[tuple]:
    """Combine many small components into one edge list so a single Spark job tests them all."""
    rng = Random(7)
    unused_ids = iter(rng.sample(range(-(10**6), 10**6, 7), 2000))

    def allocate_ids(n: int) -> list[int]:
        return [next(unused_ids) for _ in range(n)]

    rows = (
        clique([MIN_ID, -1, 0, MAX_ID])
        + clique(allocate_ids(6))
        + list(pairwise(allocate_ids(6)))
    )
    for _ in range(40):
        vertices = allocate_ids(rng.randint(1, 6))
        rows += [tuple(rng.choices(vertices, k=2)) for _ in range(rng.randint(1, 14))]
    for density in (0.25, 0.4, 0.6):
        rows += random_graph(rng, allocate_ids(13), density)
    hubs, non_hubs = allocate_ids(4), allocate_ids(26)
    rows += [pair for pair in product(hubs, non_hubs) if rng.random() < 0.65]
    rows += random_graph(rng, hubs, 0.6) + random_graph(rng, non_hubs, 0.06)
    rows += product(hubs[:1], allocate_ids(5))
    rows += product(allocate_ids(2), allocate_ids(12))
    rows += [(b, a) for a, b in rng.sample(rows, 120)] + rng.sample(rows, 40)
    for a, b, c in (allocate_ids(3) for _ in range(4)):
        rows += [(a, b), (b, c), (c, a)]
    rows += [(hub, hub) for hub in hubs[:2]] + [
        (None, hubs[0]),
        (0, None),
        (None, None),
    ]
    rng.shuffle(rows)
    return rows


SAMPLE_EDGES = _build_sample_edges()


def generate_change_feed(
    seed: int, vertices, n_rows: int, minutes: int, step: int = 30
) -> list[tuple]:
    """Return events in arrival order, including late, duplicate, simultaneous and invalid ones."""
    rng = Random(seed)
    endpoints = [*vertices] * 4 + [None]
    ops = ["add"] * 14 + ["remove"] * 6 + ["ADD", "add ", "mute", None]
    event_times = [
        FEED_START + timedelta(minutes=m) for m in range(0, minutes, step)
    ] * 3 + [None]
    rows = [
        (
            change_id,
            *rng.choices(endpoints, k=2),
            rng.choice(ops),
            rng.choice(event_times),
            FEED_START + timedelta(days=9, seconds=arrival_index),
        )
        for arrival_index, change_id in enumerate(
            rng.sample(range(10 * n_rows), n_rows)
        )
    ]
    return sorted(rows + rng.sample(rows, n_rows // 10), key=lambda row: row[-1])
