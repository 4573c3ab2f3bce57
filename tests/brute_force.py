"""Plain-Python versions of the graph definitions, for brute-force comparison on small inputs."""

from __future__ import annotations

import re
from collections import defaultdict


def clean_lists(rows) -> dict[int, set[int]]:
    lists: dict[int, set[int]] = {}
    for user, friends in rows:
        ids = lists.setdefault(user, set())
        for token in (friends or "").split(","):
            token = token.strip(" ")
            if re.fullmatch(r"[+-]?[0-9]+", token) and -2**63 <= int(token) < 2**63:
                if int(token) != user:
                    ids.add(int(token))
    return lists


def undirected(lists):
    nbrs = defaultdict(set)
    for u, fs in lists.items():
        for f in fs:
            nbrs[u].add(f)
            nbrs[f].add(u)
    return nbrs


def suggestions(lists, k=10):
    out = {}
    users = sorted(lists)
    listers = defaultdict(set)
    for u, fs in lists.items():
        for f in fs:
            listers[f].add(u)
    for u in users:
        counts = defaultdict(int)
        for w in lists[u]:
            for v in listers[w]:
                if v != u:
                    counts[v] += 1
        cands = [(-n, v) for v, n in counts.items()
                 if v not in lists[u] and u not in lists[v] and n > 0]
        best = sorted(cands)[:k]
        if best:
            out[u] = [(v, -n) for n, v in best]
    return out


def two_hop(lists):
    nbrs = undirected(lists)
    result = {}
    for u, ns in nbrs.items():
        reach = set(ns)
        for v in ns:
            reach |= nbrs[v]
        reach.discard(u)
        result[u] = (len(ns), len(reach), len(ns) + sum(len(nbrs[v]) for v in ns))
    return result
