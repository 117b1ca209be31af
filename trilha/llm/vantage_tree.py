"""Exact nearest centroids with a vantage-point tree, for a batch of integer vectors at a time.

Each inner node has a centroid as its vantage point; the other centroids below it are halved by their
distance from it. A vector visits nodes in the order of the least distance that a centroid below
them can have, and stops once that exceeds the best distance found. A node that might only tie is still
visited, as the smaller of two equally near centroids counts. Distances between vectors and centroids
are exact squared integers; roundings only ever cause an extra visit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF_CENTROIDS = 2
LARGEST_COMPONENT = 1 << 27  # up to 64 squared differences of such components fit a 64-bit integer
_SLACK = 1e-9


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    away = points - centre
    return np.einsum("ij,ij->i", away, away)


@dataclass
class _Node:
    centroids: np.ndarray  # measured here: a leaf's, or the vantage point
    children: list[tuple[int, float, float]] = field(default_factory=list)  # node, nearest and farthest from the vantage point


class VantageTree:
    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.nodes: list[_Node] = []
        self._build(np.arange(len(centroids)))

    def _build(self, members: np.ndarray) -> int:
        number = len(self.nodes)
        if len(members) <= LEAF_CENTROIDS:
            self.nodes.append(_Node(members))
            return number
        # a point at the edge of the set splits it best: the farthest from its first member
        edge = int(np.argmax(squared_distances(self.centroids[members], self.centroids[members[0]])))
        node = _Node(members[edge : edge + 1])
        self.nodes.append(node)
        rest = np.delete(members, edge)
        away = np.sqrt(squared_distances(self.centroids[rest], self.centroids[members[edge]]).astype(float))
        order = np.argsort(away, kind="stable")
        for half in np.array_split(order, 2):
            if len(half):
                node.children.append((self._build(rest[half]), float(away[half].min()), float(away[half].max())))
        return number

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point: its nearest centroid, the smallest of several, and the squared distance."""
        best = np.full(len(points), np.iinfo(np.int64).max)
        which = np.full(len(points), len(self.centroids))
        least = np.full((len(points), len(self.nodes)), np.inf)  # distance below a waiting node; inf: not waiting
        least[:, 0] = 0
        going = np.arange(len(points))
        while len(going):
            node = np.argmin(least[going], axis=1)
            bound = least[going, node]
            on = bound <= np.sqrt(best[going].astype(float)) * (1 + _SLACK)
            going, node, bound = going[on & np.isfinite(bound)], node[on & np.isfinite(bound)], bound[on & np.isfinite(bound)]
            for number in np.unique(node):
                here = node == number
                rows, least_here = going[here], bound[here]
                least[rows, number] = np.inf
                for centroid in self.nodes[number].centroids:
                    distance = squared_distances(points[rows], self.centroids[centroid])
                    nearer = (distance < best[rows]) | ((distance == best[rows]) & (centroid < which[rows]))
                    best[rows[nearer]], which[rows[nearer]] = distance[nearer], centroid
                for child, near, far in self.nodes[number].children:
                    away = np.sqrt(distance.astype(float))
                    gap = np.maximum(near - away, away - far) - _SLACK * (away + far)
                    least[rows, child] = np.maximum(gap, least_here)
        return which, best
