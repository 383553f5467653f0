"""A hierarchical navigable small world (HNSW) index over the unit vectors of one shard.

Follows Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs" (2018). Inserts and queries are batched so that every
step of the beam search is vectorized.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starcart.llm.arrays import positions_within_runs

_BATCH_SIZE = 256
# Each beam entry is packed into an int64 that sorts by distance: the distance bits, the node id,
# and a low bit that is set once the node is expanded. An empty entry is node -1, marked expanded.
_EMPTY_ENTRY = np.int64(2**63 - 1)


def _encode_entries(nodes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    return ((2 - cosines).view(np.int32).astype(np.int64) << 32) | (nodes << 1)


def _decode_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


class HnswGraph(NamedTuple):
    """Float32 vectors and per-layer adjacency lists, bottom layer first and padded with -1.

    Vectors are inserted in random order, so each layer simply holds a prefix of the nodes.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    def cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each query's cosine similarities to its row of ``nodes``, or -2 for padding."""
        dot_products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes >= 0, dot_products, np.float32(-2))

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ):
        """Beam search one layer and return the ``beam_width`` nearest nodes found, in order."""
        expansions_per_step = min(max(beam_width // 16, 1), 16)
        active = np.arange(len(queries))
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        beams[:, :1] = _encode_entries(
            entry_points, self.cosines(queries, entry_points)
        )
        visited = np.zeros((len(queries), len(links) + 1), np.uint8)
        visited[active[:, None], entry_points] = visited[:, -1] = 1

        while len(active):
            current = beams[active]
            is_unexpanded = (current & 1) == 0
            ranks = is_unexpanded.cumsum(axis=1)
            rows, columns = np.nonzero(is_unexpanded & (ranks <= expansions_per_step))
            current[rows, columns] |= 1
            neighbours = links[_decode_nodes(current[rows, columns])]
            rank = ranks[rows, columns, None]

            # Deduplicate new nodes reached by several expansions of one query: the last write wins.
            flat_indices = active[rows, None] * visited.shape[1] + neighbours
            marks = visited.take(flat_indices)
            visited.put(flat_indices, np.where(marks, marks, rank))
            is_new = (marks == 0) & (visited.take(flat_indices) == rank)

            candidates = np.full(
                (len(active), expansions_per_step, links.shape[1]), _EMPTY_ENTRY
            )
            entries = _encode_entries(
                neighbours, self.cosines(queries[active[rows]], neighbours)
            )
            candidates[rows, rank[:, 0] - 1] = np.where(is_new, entries, _EMPTY_ENTRY)
            beams[active] = np.sort(
                np.hstack([current, candidates.reshape(len(active), -1)])
            )[:, :beam_width]
            active = active[~(beams[active] & 1).all(axis=1)]
        return _decode_nodes(beams)

    def descend(
        self, queries: np.ndarray, beam_width: int, num_beam_layers: int = 1
    ) -> list[np.ndarray]:
        """Search top-down and return the nearest nodes found per layer, bottom layer first.

        The lowest ``num_beam_layers`` layers use the full beam; the rest are searched greedily.
        """
        results = [np.zeros((len(queries), 1), np.int32)]
        for level in reversed(range(len(self.layers))):
            width = beam_width if level < num_beam_layers else 1
            results.insert(
                0, self._walk(self.layers[level], queries, results[0][:, :1], width)
            )
        return results[:-1]

    def within(
        self, queries: np.ndarray, thresholds: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and node indices whose similarity meets the node's threshold.

        A query is retried with double the beam width if at least half of its beam meets the lowest
        threshold. The number of matches is therefore unbounded, and nearer non-matching nodes
        cannot displace a farther match. The search is exact once the beam is as wide as the graph.
        """
        batch_size = max(_BATCH_SIZE * 64 // max(beam_width, 64), 1)
        min_threshold = thresholds.min()
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            if beam_width >= len(self.vectors):
                rows, nodes = np.nonzero(batch @ self.vectors.T >= thresholds)
                yield start + rows, nodes
                continue
            nodes = self.descend(batch, beam_width)[0]
            cosines = self.cosines(batch, nodes)
            is_match = cosines >= thresholds[nodes]
            retry_rows = np.flatnonzero(
                2 * (cosines >= min_threshold).sum(axis=1) >= beam_width
            )
            is_match[retry_rows] = False
            yield start + np.nonzero(is_match)[0], nodes[is_match]
            for rows, nodes in self.within(
                batch[retry_rows], thresholds, 2 * beam_width
            ):
                yield start + retry_rows[rows], nodes


def _select_diverse_neighbours(
    graph: HnswGraph, nodes: np.ndarray, candidates: np.ndarray, limit: int
) -> np.ndarray:
    """Select each node's nearest candidates, pruning any that is closer to a selected neighbour."""
    cosines = graph.cosines(graph.vectors[nodes], candidates)
    order = np.argsort(-cosines, axis=1)[:, : 3 * limit]
    candidates, cosines = (
        np.take_along_axis(values, order, 1) for values in (candidates, cosines)
    )
    vectors = graph.vectors[candidates]
    dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]

    is_selected = candidates >= 0
    for rank in range(candidates.shape[1]):
        is_selected[:, rank + 1 :] &= ~(
            is_selected[:, rank, None] & dominates[:, rank, rank + 1 :]
        )
    positions = is_selected.cumsum(axis=1) - 1
    rows, columns = np.nonzero(is_selected & (positions < limit))
    selected = np.full((len(nodes), limit), -1, np.int32)
    selected[rows, positions[rows, columns]] = candidates[rows, columns]
    return selected


def _connect_new_nodes(
    graph: HnswGraph,
    links: np.ndarray,
    new_nodes: np.ndarray,
    search_results: np.ndarray,
    degree: int,
):
    """Link new nodes to search results and earlier nodes in the batch, then add reverse links."""
    earlier_nodes = np.where(new_nodes < new_nodes[:, None], new_nodes, -1)
    nearest = np.argsort(
        np.where(
            earlier_nodes >= 0,
            -graph.vectors[new_nodes] @ graph.vectors[new_nodes].T,
            2,
        )
    )
    candidates = np.hstack(
        [search_results, np.take_along_axis(earlier_nodes, nearest[:, :degree], 1)]
    )
    links[new_nodes, :degree] = selected = _select_diverse_neighbours(
        graph, new_nodes, candidates, degree
    )

    rows, columns = np.nonzero(selected >= 0)
    order = np.argsort(selected[rows, columns], kind="stable")
    targets, target_rows = np.unique(
        selected[rows, columns][order], return_inverse=True
    )
    positions = (links[targets] >= 0).sum(axis=1)[target_rows] + positions_within_runs(
        target_rows
    )
    max_degree = links.shape[1]
    extended = np.full(
        (len(targets), max(positions.max(initial=0), max_degree) + 1), -1, np.int32
    )
    extended[:, :max_degree], extended[target_rows, positions] = (
        links[targets],
        new_nodes[rows[order]],
    )
    overflows = extended[:, max_degree] >= 0
    extended[overflows, :max_degree] = _select_diverse_neighbours(
        graph, targets[overflows], extended[overflows], max_degree
    )
    links[targets] = extended[:, :max_degree]


def build_graph(
    vectors: np.ndarray, merge_at: float, degree: int = 16, beam_width: int = 48
) -> tuple[HnswGraph, np.ndarray, np.ndarray]:
    """Index unit vectors and return the graph, each node's source row, and each row's node.

    A vector whose cosine similarity to a node is at least ``merge_at`` is merged into that node.
    Otherwise near-duplicates would link only to each other and trap any search that reaches them.
    """
    layer_sizes = [len(vectors)]
    while layer_sizes[-1] >= 2 * degree:
        layer_sizes.append(layer_sizes[-1] // degree)
    layers = [np.full((size, degree), -1, np.int32) for size in layer_sizes]
    layers[0] = np.tile(layers[0], 2)
    graph = HnswGraph(np.zeros_like(vectors), layers)

    pending = np.random.default_rng(0).permutation(len(vectors))
    node_to_row = [pending[0]]
    row_to_node = np.zeros(len(vectors), np.int32)
    pending = pending[1:]
    graph.vectors[0] = vectors[node_to_row[0]]
    while len(pending):
        batch, pending = np.split(
            pending, [min((len(vectors) - len(pending)) // 2 + 1, _BATCH_SIZE)]
        )
        num_beam_layers = sum(len(node_to_row) < size for size in layer_sizes)
        search_results = graph.descend(vectors[batch], beam_width, num_beam_layers)
        row_to_node[batch] = search_results[0][:, 0]
        is_new = (
            graph.cosines(vectors[batch], search_results[0][:, :1])[:, 0] < merge_at
        )

        is_duplicate = np.tril(vectors[batch] @ vectors[batch].T >= merge_at, -1)
        merge_targets = np.arange(len(batch))
        for row in np.flatnonzero(is_new & is_duplicate.any(axis=1)):
            if (is_duplicate[row] & is_new).any():
                merge_targets[row], is_new[row] = (
                    is_duplicate[row] & is_new
                ).argmax(), False

        new_nodes = len(node_to_row) + np.arange(is_new.sum(), dtype=np.int32)
        node_to_row.extend(batch[is_new])
        row_to_node[batch[is_new]], graph.vectors[new_nodes] = (
            new_nodes,
            vectors[batch[is_new]],
        )
        row_to_node[batch] = row_to_node[batch[merge_targets]]
        for links, nearest in zip(layers[:num_beam_layers], search_results):
            _connect_new_nodes(
                graph,
                links,
                new_nodes[new_nodes < len(links)],
                nearest[is_new][new_nodes < len(links)],
                degree,
            )

    trimmed_graph = HnswGraph(
        graph.vectors[: len(node_to_row)],
        [links[: len(node_to_row)] for links in layers],
    )
    return trimmed_graph, np.array(node_to_row), row_to_node
