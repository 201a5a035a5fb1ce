"""Small sequential versions of the clustering methods, used as test oracles."""

from __future__ import annotations

import math

import numpy as np

R = 6371.0088


def haversine_matrix(lat, lon):
    p, l = np.radians(lat), np.radians(lon)
    a = (np.sin((p[None, :] - p[:, None]) / 2) ** 2
         + np.cos(p[:, None]) * np.cos(p[None, :]) * np.sin((l[None, :] - l[:, None]) / 2) ** 2)
    return 2 * R * np.arcsin(np.sqrt(np.minimum(1.0, a)))


def dbscan(ids, lat, lon, eps_km=0.35, min_samples=4):
    """Labels and roles per row, numbered by lowest core (id, lat, lon)."""
    n = len(ids)
    d = haversine_matrix(np.asarray(lat), np.asarray(lon))
    nb = d <= eps_km
    core = nb.sum(axis=1) >= min_samples
    comp = [-1] * n
    c = 0
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for k in np.nonzero(nb[j] & core)[0]:
                    if comp[k] < 0:
                        comp[k] = c
                        stack.append(k)
            c += 1
    keys = {}
    for i in range(n):
        if core[i]:
            key = (ids[i], lat[i], lon[i])
            keys[comp[i]] = min(keys.get(comp[i], key), key)
    order = {cid: num for num, cid in enumerate(sorted(keys, key=lambda k: keys[k]))}
    labels, roles = [], []
    for i in range(n):
        if core[i]:
            labels.append(order[comp[i]])
            roles.append("core")
        else:
            adj = [order[comp[k]] for k in np.nonzero(nb[i] & core)[0]]
            if adj:
                labels.append(min(adj))
                roles.append("border")
            else:
                labels.append(-1)
                roles.append("noise")
    return labels, roles


def ward(ids, lat, lon, threshold=0.001):
    """Sequential Ward on radians; labels numbered by lowest member (id, lat, lon)."""
    pts = np.radians(np.column_stack([lat, lon]))
    clusters = {i: ([i], 1, pts[i].copy()) for i in range(len(ids))}
    while len(clusters) > 1:
        keys = list(clusters)
        best = None
        for ai in range(len(keys)):
            a = clusters[keys[ai]]
            for bi in range(ai + 1, len(keys)):
                b = clusters[keys[bi]]
                na, nb = a[1], b[1]
                cost = math.sqrt(2 * na * nb / (na + nb)) * float(np.linalg.norm(a[2] / na - b[2] / nb))
                if best is None or cost < best[0]:
                    best = (cost, keys[ai], keys[bi])
        if best[0] >= threshold:
            break
        _, ka, kb = best
        a, b = clusters.pop(ka), clusters.pop(kb)
        clusters[ka] = (a[0] + b[0], a[1] + b[1], a[2] + b[2])
    groups = list(clusters.values())
    first = [min((ids[i], lat[i], lon[i]) for i in g[0]) for g in groups]
    order = sorted(range(len(groups)), key=lambda g: first[g])
    labels = [0] * len(ids)
    for num, g in enumerate(order):
        for i in groups[g][0]:
            labels[i] = num
    return labels


def least_inertia(points, k, starts):
    """The least sum of squared distances that k-means reaches from ``starts`` random choices of far centres."""
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            gap = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.vstack([centres, points[rng.choice(len(points), p=gap / gap.sum())]])
        for _ in range(300):
            own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            moved = np.array([points[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(k)])
            if np.array_equal(moved, centres):
                break
            centres = moved
        best = min(best, ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
    return best
