"""Route-network jobs against plain Python graph algorithms on the collected edges."""

from __future__ import annotations

import heapq
from collections import defaultdict, deque

import numpy as np
import pytest

from farelake import jobs
from farelake.plans import network


@pytest.fixture(scope="module")
def clean(spark, odd):
    return jobs.cleaned(spark, odd).cache()


def edge_weights(clean):
    return {(r.src, r.dst): r.weight for r in network.route_edges(clean).collect()}


def test_reachability_is_bfs(clean):
    adj = defaultdict(set)
    for a, b in edge_weights(clean):
        adj[a].add(b)
    nodes = {n for e in edge_weights(clean) for n in e}
    want = {}
    for s in nodes:
        dist, q = {s: 0}, deque([s])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        want.update({(s, t): d for t, d in dist.items() if t != s})
    got = {(r.from_airport, r.to_airport): r.hops for r in network.airport_reachability(clean).collect()}
    assert got == want


def test_shortest_distance_is_dijkstra(clean):
    lengths = {}
    for r in clean.where("isNonStop").select("startingAirport", "destinationAirport", "totalTravelDistance").collect():
        key = (r[0], r[1])
        lengths[key] = min(lengths.get(key, r[2]), r[2])
    adj = defaultdict(list)
    for (a, b), w in lengths.items():
        adj[a].append((b, w))
    nodes = {n for e in lengths for n in e}
    want = {}
    for s in nodes:
        dist, heap = {}, [(0, s)]
        while heap:
            d, u = heapq.heappop(heap)
            if u in dist:
                continue
            dist[u] = d
            for v, w in adj[u]:
                if v not in dist:
                    heapq.heappush(heap, (d + w, v))
        want.update({(s, t): d for t, d in dist.items() if t != s})
    got = {(r.from_airport, r.to_airport): r.shortest_miles for r in network.route_shortest_distance(clean).collect()}
    assert got == want


def test_components_are_union_find(clean):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edge_weights(clean):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    want = {n: min(members) for members in groups.values() for n in members}
    got = {r.airport: r.component for r in network.airport_connected_components(clean).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(clean):
    w = edge_weights(clean)
    nodes = sorted({n for e in w for n in e})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), weight in w.items():
        m[ix[a], ix[b]] += weight
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        spread = (r[out > 0] / out[out > 0]) @ m[out > 0]
        r = 0.15 / n + 0.85 * (spread + dangling / n)
    got = {row.airport: row.pagerank for row in network.airport_pagerank(clean).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, value in got.items():
        assert abs(value - r[ix[node]]) <= 1e-4 * r[ix[node]]
