"""A plain-Python, step-by-step model of the keyed walks and the walk audit.

It reads the snapshot tables with pyarrow and follows every walker one hop at
a time, exactly as the audit is defined, so the Spark plans can be checked
against an independent evaluation.  Only for small tables.
"""

from __future__ import annotations

import bisect
import collections
import hashlib
import math

import pyarrow.parquet as pq


def draw(seed, tag, a, b):
    return int(hashlib.md5(f"{seed}:{tag}:{a}:{b}".encode()).hexdigest()[:15], 16)


def _key(value, flag):
    # kept record: value ascending, NaN after numbers, NULL last; flag false first, NULL last
    if value is None:
        vk = (2, 0.0)
    elif math.isnan(value):
        vk = (1, 0.0)
    else:
        vk = (0, value)
    fk = (1, False) if flag is None else (0, flag)
    return vk + fk


def load(path):
    t = pq.read_table(path, columns=["kind", "id", "stored_value", "valuable_data", "from_id", "to_id"]).to_pylist()
    best = {}
    edges = []
    for r in t:
        if r["kind"] == "node" and r["id"] is not None:
            k = _key(r["stored_value"], r["valuable_data"])
            if r["id"] not in best or k < best[r["id"]][0]:
                best[r["id"]] = (k, r["stored_value"], bool(r["valuable_data"]) if r["valuable_data"] is not None else False)
        elif r["kind"] == "edge" and r["from_id"] is not None and r["to_id"] is not None:
            edges.append((r["from_id"], r["to_id"]))
    verts = {i: (v[1], v[2]) for i, v in best.items()}
    return verts, edges


def finite(x):
    return x is not None and not math.isnan(x) and not math.isinf(x)


class Model:
    def __init__(self, base_path, cur_path):
        self.base, _ = load(base_path)
        self.cur, self.edges = load(cur_path)
        self.adj = collections.defaultdict(list)
        for s, d in self.edges:
            self.adj[s].append(d)
        for k in self.adj:
            self.adj[k].sort()
        self.ids = sorted(self.cur)
        bs = sorted((v[0], i) for i, v in self.base.items() if finite(v[0]))
        self.bvals = [b[0] for b in bs]
        self.bids = [b[1] for b in bs]

    def matches(self, x, threshold):
        if not finite(x) or not (threshold < 1):
            return []
        lo = bisect.bisect_left(self.bvals, x - 2 * (1 - threshold) - 1e-9)
        hi = bisect.bisect_right(self.bvals, x + 2 * (1 - threshold) + 1e-9)
        return [(self.bvals[i], self.bids[i]) for i in range(lo, hi) if 1.0 - abs(self.bvals[i] - x) > threshold]

    def starts(self, walkers, seed):
        out = []
        for w in range(1, walkers + 1):
            o = self.ids[draw(seed, "origin", w, 0) % len(self.ids)]
            nb = self.adj.get(o)
            s = nb[draw(seed, "start", w, 0) % len(nb)] if nb else o
            out.append((w, o, s))
        return out

    def walk(self, start, max_steps, seed, stop=None):
        v, s = start, 0
        rows = [(s, v)]
        if stop and stop(s, v):
            return rows
        while s < max_steps and self.adj.get(v):
            nb = self.adj[v]
            v = nb[draw(seed, "hop", v, s) % len(nb)]
            s += 1
            rows.append((s, v))
            if stop and stop(s, v):
                break
        return rows

    def link(self, v, s, threshold, seed):
        if v not in self.cur:
            return None, "no_match"
        value, flag = self.cur[v]
        m = self.matches(value, threshold)
        if not m:
            return None, "no_match"
        mid = m[draw(seed, "match", v, s) % len(m)][1]
        if not flag:
            return mid, "not_flagged"
        return mid, "confirmed" if self.base[mid][1] else "unconfirmed"

    def audit(self, threshold=0.999, walkers=100, max_steps=None, seed=42):
        if max_steps is None:
            max_steps = 2 * len(self.cur)
        memo = {}

        def lk(s, v):
            if (s, v) not in memo:
                memo[(s, v)] = self.link(v, s, threshold, seed)
            return memo[(s, v)]

        per_walker = {}
        for w, o, st in self.starts(walkers, seed):
            rows = self.walk(st, max_steps, seed, stop=lambda s, v: lk(s, v)[1] == "unconfirmed")
            per_walker[w] = (o, [(s, v) + lk(s, v) for s, v in rows])
        return per_walker
