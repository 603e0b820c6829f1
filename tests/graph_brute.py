"""Plain-Python statements of the retweet-graph measures, for small edge lists.

Edges are ``(user_id, retweeted_user_id)`` pairs, repeats allowed.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np


def nodes(edges):
    return sorted({x for e in edges for x in e})


def components(edges):
    """node -> smallest node (by string order) of its undirected component."""
    parent = {n: n for n in nodes(edges)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def component_sizes(edges):
    comp = components(edges)
    users = Counter(comp.values())
    links = Counter(comp[a] for a, _ in edges)
    return {c: (users[c], links[c]) for c in users}


def _matrix(edges):
    ns = nodes(edges)
    ix = {n: i for i, n in enumerate(ns)}
    a = np.zeros((len(ns), len(ns)))
    for s, d in edges:
        if s != d:
            a[ix[s], ix[d]] += 1.0
    return ns, a


def pagerank(edges, damping=0.85):
    ns, a = _matrix(edges)
    n = len(ns)
    out = a.sum(axis=1)
    has = out > 0
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        flow = a[has].T @ (r[has] / out[has])
        r2 = (1 - damping) / n + damping * (flow + r[~has].sum() / n)
        if np.abs(r2 - r).max() < 1e-16:
            r = r2
            break
        r = r2
    return dict(zip(ns, r))


def hits(edges):
    ns, a = _matrix(edges)
    h = np.ones(len(ns))
    for _ in range(10_000):
        au = a.T @ h
        au = au / np.linalg.norm(au) if np.linalg.norm(au) > 0 else au
        h2 = a @ au
        h2 = h2 / np.linalg.norm(h2) if np.linalg.norm(h2) > 0 else h2
        if np.abs(h2 - h).max() < 1e-15:
            h = h2
            break
        h = h2
    return {n: (float(h[i]), float(au[i])) for i, n in enumerate(ns)}


def core_numbers(edges):
    """Batagelj-Zaversnik peeling on the simple undirected graph."""
    nb = defaultdict(set)
    for a, b in edges:
        if a != b:
            nb[a].add(b)
            nb[b].add(a)
    deg = {n: len(s) for n, s in nb.items()}
    core = {}
    left = set(nb)
    k = 0
    while left:
        n = min(left, key=lambda x: deg[x])
        k = max(k, deg[n])
        core[n] = k
        left.remove(n)
        for m in nb[n]:
            if m in left:
                deg[m] -= 1
    return core


def two_hop_reach(edges):
    out = defaultdict(set)
    for user, author in edges:
        if user != author:
            out[author].add(user)
    res = {}
    for a, direct in out.items():
        within = set(direct)
        for b in direct:
            within |= out.get(b, set())
        within.discard(a)
        res[a] = (len(direct), len(within))
    return res
