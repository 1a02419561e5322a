"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014) for inner product search."""

import heapq
from collections.abc import Iterator

import numpy as np

_LLOYD_STEPS = 10


class KMeansTree:
    """Recursively partitions a sample of vectors with k-means until each leaf holds at most ``leaf_size``.

    Node 0 is the root, and a node's children have consecutive ids. Leaves also have their own depth-first
    numbering, so leaves with nearby ids are close together in vector space.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int, seed: int):
        rng = np.random.default_rng(seed)
        self._scale = np.abs(sample).max()
        centroids = [np.zeros(sample.shape[1])]
        radii = [0.0]
        self._children: dict[int, range] = {}
        self._leaf_numbers: dict[int, int] = {}
        stack = [(0, sample / self._scale)]
        while stack:
            node, vectors = stack.pop()
            clusters = _k_means(
                vectors, min(branching, -(-len(vectors) // leaf_size)), rng
            )
            if len(clusters) == 1:
                self._leaf_numbers[node] = len(self._leaf_numbers)
                continue
            self._children[node] = range(len(centroids), len(centroids) + len(clusters))
            centroids += [cluster.mean(axis=0) for cluster in clusters]
            # The expected maximum of n normal samples is about sqrt(2 ln n) standard deviations above the mean.
            radii += [
                np.sqrt(2 * np.log(len(cluster)) * cluster.var(axis=0).mean())
                for cluster in clusters
            ]
            stack += zip(self._children[node], clusters, strict=True)
        self._centres = np.array(centroids)
        self._reaches = np.array(radii)

    @property
    def leaves(self) -> int:
        """The number of leaves."""
        return len(self._leaf_numbers)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        vectors = vectors / self._scale
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self._children.get(node):
                nearest = _nearest_centroid(
                    vectors[rows], self._centres[children.start : children.stop]
                )
                stack += [
                    (children[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
            else:
                leaves[rows] = self._leaf_numbers[node]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield leaves in best-bin-first order, using a priority queue of unexplored branches.

        A branch's score is the dot product of the normalized query and its centroid, plus its estimated radius.
        """
        direction = query / np.abs(query).max()
        direction /= np.linalg.norm(direction)
        # The tree is small, so one matrix product over all nodes is cheaper than a call per expanded branch.
        priorities = (-(self._centres @ direction + self._reaches)).tolist()
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self._children.get(node):
                for child in children:
                    heapq.heappush(queue, (priorities[child], child))
            else:
                yield self._leaf_numbers[node]


def _k_means(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the non-empty clusters after k-means++ seeding and Lloyd iterations. Equal vectors are never split."""
    seeds, distances = [], np.ones(len(vectors))
    while len(seeds) < num_clusters and distances.any():
        seeds.append(vectors[rng.choice(len(vectors), p=distances / distances.sum())])
        seed_distances = np.square(vectors - seeds[-1]).sum(axis=1)
        distances = (
            seed_distances if len(seeds) == 1 else np.minimum(distances, seed_distances)
        )
    centroids, clusters = np.array(seeds), [vectors]
    for _ in range(_LLOYD_STEPS if len(seeds) > 1 else 0):
        labels = _nearest_centroid(vectors, centroids)
        clusters = [vectors[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - np.square(centroids).sum(axis=1) / 2).argmax(axis=1)
