"""Communities against the Louvain method run serially."""

import collections
import os
import random

from linkrank.operators.communities import communities


def joined(edges):
    near = collections.defaultdict(lambda: collections.Counter())
    for u, v in {tuple(sorted(e)) for e in edges if e[0] != e[1]}:
        near[u][v] = near[v][u] = 1
    return near


def modularity(near, of):
    m2 = sum(map(len, near.values()))
    total = collections.Counter()
    for u in near:
        total[of[u]] += len(near[u])
    return sum(of[u] == of[v] for u in near for v in near[u]) / m2 - sum((t / m2) ** 2 for t in total.values())


def louvain(near):
    """Plain serial Louvain; gives the modularity it reaches."""
    graph, of = {u: dict(vs) for u, vs in near.items()}, {u: u for u in near}
    m2 = sum(map(len, near.values()))
    best = modularity(near, of)
    while True:
        weight = {u: sum(vs.values()) for u, vs in graph.items()}
        label, total, moving = {u: u for u in graph}, collections.Counter(weight), True
        while moving:
            moving = False
            for u in sorted(graph):
                shared = collections.Counter({label[u]: 0})
                for v, w in graph[u].items():
                    if v != u:
                        shared[label[v]] += w
                total[label[u]] -= weight[u]
                gain = {c: s - total[c] * weight[u] / m2 for c, s in shared.items()}
                to = max(gain, key=lambda c: (gain[c], c == label[u]))
                moving |= gain[to] > gain[label[u]] + 1e-9
                label[u] = to if gain[to] > gain[label[u]] + 1e-9 else label[u]
                total[label[u]] += weight[u]
        of = {u: label[c] for u, c in of.items()}
        smaller = collections.defaultdict(lambda: collections.Counter())
        for u, vs in graph.items():
            for v, w in vs.items():
                smaller[label[u]][label[v]] += w
        reached = modularity(near, of)
        if reached <= best + 1e-9:
            return best
        graph, best = smaller, reached


def check(rows, nodes, edges):
    of = {r.node_id: r.community for r in rows}
    assert len(rows) == len(of) and set(of) == set(nodes)
    members = collections.defaultdict(set)
    for v, c in of.items():
        members[c].add(v)
    near = joined(edges)
    for r in rows:
        assert r.community_size == len(members[r.community])
    for c, inside in members.items():
        assert c == min(inside, key=str.encode)
        seen, todo = {c}, [c]
        while todo:
            new = (set(near[todo.pop()]) & inside) - seen
            seen |= new
            todo += new
        assert seen == inside
    near = {u: vs for u, vs in near.items() if vs}
    return modularity(near, of), louvain(near)


def test_planted_groups(spark):
    rng = random.Random(1)
    nodes = [f"n{i}" for i in range(150)] + ["alone"]
    edges = [(f"n{i}", f"n{rng.choice([i // 15 * 15 + rng.randrange(15)] * 5 + [rng.randrange(150)])}") for i in range(150) for _ in range(5)]
    edges += [(v, u) for u, v in edges[:50]] + [(f"n{i}", "n0") for i in range(0, 150, 4)]
    frame = spark.createDataFrame([(v,) for v in nodes], "node_id string"), spark.createDataFrame(edges, "src string, dst string")
    reached, serial = check(communities(*frame).collect(), nodes, edges)
    assert reached >= 0.9 * serial > 0.3


def test_graph_without_links(spark):
    nodes = spark.createDataFrame([("a",), ("b",)], "node_id string")
    none = spark.createDataFrame([], "src string, dst string")
    assert sorted(map(tuple, communities(nodes, none).collect())) == [("a", "a", 1), ("b", "b", 1)]
