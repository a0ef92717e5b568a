"""Train random forests and boosted trees on blocks of binned rows, following MLlib's rules, in one Spark job per level.

Each cached row holds one byte per feature plus its target. Bootstrap weights and node assignments are recomputed on
every pass, so the cache doesn't grow with the number of trees. Tasks return histograms, from which splits are chosen.

A tree is an array of ``NODE`` with the root at index 1 and the children of node i at 2i and 2i + 1. A node with zero
gain is a leaf and routes all its rows to its left child.
"""

import contextlib
import functools
import math
import operator
import sys
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame

from barloom.models.blocks import build_array_blocks, cached, sigmoid, total

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
MAX_DEPTH = 12
NODE = np.dtype(
    [
        ("input", "i4"),
        ("cut", "u1"),
        *((name, "f8") for name in ("threshold", "gain", "count", "total")),
    ]
)

# Maximum number of histogram cells per task in one pass. Larger forests are trained one group of trees at a time.
MAX_CELLS = 2**23

_SKETCH_POINTS = 4_096

# Up to this many nodes, a mask per node is faster than a lookup per row.
_FEW_NODES = 16

# Two features share a single bincount if their joint histogram has at most this many cells.
_MAX_JOINT_CELLS = 2**14

# Boosting re-caches the row margins at a fixed interval of trees. Capping the interval count keeps the lineage short.
_MIN_STRETCH_TREES = 10
_MAX_STRETCHES = 20


def fit_random_forest(
    examples: DataFrame,
    n_rows: int,
    n_trees: int,
    depth: int,
    min_leaf_rows: int,
    seed: int,
) -> list[np.ndarray]:
    """Fit trees on Poisson bootstrap samples of all rows, with sqrt(n_features) candidate features per node."""
    edges, binned = _bin_features(examples, n_rows)
    n_candidates = math.ceil(math.sqrt(len(edges)))
    rng = np.random.default_rng(seed)
    forest = []
    group_size = max(MAX_CELLS // (2**depth * n_candidates * BINS), 1)
    with cached(binned) as blocks:
        for start in range(0, n_trees, group_size):
            group = {
                tree_id: _init_tree(depth)
                for tree_id in range(start, min(start + group_size, n_trees))
            }
            for level in range(depth):
                active_trees = {
                    tree_id: tree
                    for tree_id, tree in group.items()
                    if _is_splittable(tree, level).any()
                }
                if not active_trees:
                    break
                candidates = {
                    tree_id: rng.random((len(edges), 2**level)).argsort(axis=0)[
                        :n_candidates
                    ]
                    for tree_id in active_trees
                }
                for tree_id, splits in _find_forest_splits(
                    blocks,
                    active_trees,
                    candidates,
                    level,
                    n_trees,
                    min_leaf_rows,
                    seed,
                ):
                    _apply_splits(group[tree_id], level, splits, edges)
            forest += (_prune_tree(tree, depth) for tree in group.values())
    return forest


def fit_boosted_trees(
    examples: DataFrame,
    n_rows: int,
    weights: Sequence[float],
    depth: int,
    min_leaf_rows: int,
) -> list[np.ndarray]:
    """Fit one tree per weight: the first to labels of -1 and 1, the rest to the negative gradient of the log loss."""
    edges, blocks = _bin_features(examples, n_rows)
    cache_interval = max(_MIN_STRETCH_TREES, math.ceil(len(weights) / _MAX_STRETCHES))
    trees, pending = [], []
    with contextlib.ExitStack() as caches:
        blocks, stale_blocks = (
            caches.enter_context(cached(blocks.map(lambda block: (*block, 0.0)))),
            None,
        )
        for weight in weights:
            if len(pending) == cache_interval:
                updated_blocks = blocks.map(
                    functools.partial(_update_margins, tuple(pending), depth)
                )
                blocks, stale_blocks, pending = (
                    caches.enter_context(cached(updated_blocks)),
                    blocks,
                    [],
                )
            tree = _init_tree(depth)
            for level in range(depth):
                build_histograms = functools.partial(
                    _residual_histograms, tuple(pending), depth, tree, level, not trees
                )
                candidates = np.arange(len(edges))[:, None].repeat(2**level, axis=1)
                _apply_splits(
                    tree,
                    level,
                    _find_best_splits(
                        total(blocks, build_histograms), candidates, min_leaf_rows
                    ),
                    edges,
                )
            if stale_blocks is not None:
                stale_blocks.unpersist()
                stale_blocks = None
            leaves = tree[_level_slice(depth)]
            trees.append(tree)
            pending.append(
                (tree, weight * leaves["total"] / np.maximum(leaves["count"], 1))
            )
    return trees


def _bin_features(examples: DataFrame, n_rows: int) -> tuple[np.ndarray, RDD]:
    """Bin features using a quantile sketch of all rows. Return the upper bin edges and the (bins, target) blocks."""
    quantiles, _ = total(
        build_array_blocks(examples, n_rows, _build_quantile_sketch),
        lambda *sketch: sketch,
        _merge_sketches,
    )
    edges = np.full((len(quantiles), BINS), np.inf)
    for feature_edges, feature_quantiles in zip(edges, quantiles, strict=True):
        values = np.unique(feature_quantiles)
        bin_maxima = (
            values
            if len(values) <= BINS
            else feature_quantiles.reshape(BINS, -1)[:, -1]
        )
        # If the maximum value fills entire bins, place the last edge just below it.
        lower_indices = np.unique(
            np.minimum(np.searchsorted(values, bin_maxima[:-1]), len(values) - 2)
        )
        feature_edges[: len(lower_indices)] = (
            values[lower_indices] / 2 + values[lower_indices + 1] / 2
        )

    def bin_block(values: np.ndarray, target: np.ndarray) -> tuple:
        bins = np.zeros(values.shape, np.uint8)
        for feature_bins, feature_values, feature_edges in zip(
            bins, values, edges, strict=True
        ):
            for edge in feature_edges[:-1]:
                feature_bins += feature_values > edge
        return bins, target

    return edges, build_array_blocks(examples, n_rows, bin_block)


def _evenly_spaced_ranks(n_rows: int) -> np.ndarray:
    return (np.arange(_SKETCH_POINTS) + 0.5) * n_rows / _SKETCH_POINTS


def _build_quantile_sketch(
    values: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return evenly spaced quantiles of each feature and the number of rows they summarise."""
    return np.sort(values)[:, _evenly_spaced_ranks(len(target)).astype(int)], len(
        target
    )


def _merge_sketches(*sketches: tuple[np.ndarray, int]) -> tuple[np.ndarray, int]:
    quantiles = np.hstack([quantiles for quantiles, _ in sketches])
    sizes = [size for _, size in sketches]
    weights = np.repeat(sizes, _SKETCH_POINTS) / _SKETCH_POINTS
    merged = []
    for feature_quantiles in quantiles:
        order = feature_quantiles.argsort(kind="stable")
        merged.append(
            feature_quantiles[
                order[
                    np.searchsorted(
                        weights[order].cumsum(), _evenly_spaced_ranks(sum(sizes))
                    )
                ]
            ]
        )
    return np.stack(merged), sum(sizes)


def _init_tree(depth: int) -> np.ndarray:
    tree = np.zeros(2 ** (depth + 1), NODE)
    tree["cut"] = BINS - 1
    return tree


def _level_slice(level: int) -> slice:
    return slice(2**level, 2 ** (level + 1))


def _is_splittable(tree: np.ndarray, level: int) -> np.ndarray:
    """Return a mask of the nodes at ``level`` that can be split: the root, or children of a split node."""
    return (
        (tree["gain"][_level_slice(level - 1)] > 0).repeat(2)
        if level
        else np.ones(1, bool)
    )


def _prune_tree(tree: np.ndarray, depth: int) -> np.ndarray:
    """Prune ``tree`` in place by merging sibling leaves that predict the same class, as MLlib does."""
    for level in reversed(range(depth)):
        nodes = tree[_level_slice(level)]
        children = tree[_level_slice(level + 1)].reshape(-1, 2)
        predicts_up = 2 * children["total"] > children["count"]
        is_redundant = ~children["gain"].any(axis=1) & (
            predicts_up[:, 0] == predicts_up[:, 1]
        )
        nodes["gain"][is_redundant], nodes["cut"][is_redundant] = 0, BINS - 1
    return tree


def _select_by_node(node_ids: np.ndarray, options: Iterable[np.ndarray]) -> np.ndarray:
    """Select each row's value from the array in ``options`` that corresponds to its node."""
    return functools.reduce(
        operator.or_,
        ((node_ids == node_id) * option for node_id, option in enumerate(options)),
    )


def _bins_by_node(
    bins: np.ndarray, node_ids: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return each row's bin for the feature assigned to its node."""
    if len(features) <= _FEW_NODES:
        return _select_by_node(node_ids, (bins[feature] for feature in features))
    return bins.take(
        (features.astype(np.intp) * len(node_ids)).take(node_ids)
        + np.arange(len(node_ids))
    )


def _route_to_nodes(bins: np.ndarray, tree: np.ndarray, depth: int) -> np.ndarray:
    """Return each row's zero-based node index within level ``depth``."""
    node_ids = np.zeros(bins.shape[1], np.uint16)
    for level in range(depth):
        features, cuts = (
            tree["input"][_level_slice(level)],
            tree["cut"][_level_slice(level)],
        )
        if len(features) <= _FEW_NODES:
            goes_right = _select_by_node(
                node_ids,
                (
                    bins[feature] > cut
                    for feature, cut in zip(features, cuts, strict=True)
                ),
            )
        else:
            goes_right = _bins_by_node(bins, node_ids, features) > cuts.take(node_ids)
        node_ids = 2 * node_ids + goes_right
    return node_ids


def _weighted_histograms(
    group: np.ndarray, n_groups: int, columns: Sequence[np.ndarray], weights: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a histogram for each binned column, summing the row ``weights`` by group and bin."""
    offsets, size = group * BINS, n_groups * BINS
    n_joint = len(columns) // 2 * 2 if size * BINS <= _MAX_JOINT_CELLS else 0
    for first, second in zip(columns[:n_joint:2], columns[1:n_joint:2], strict=True):
        joint = np.bincount(
            (offsets + first) * BINS + second, weights, size * BINS
        ).reshape(n_groups, BINS, BINS)
        yield from (
            np.einsum(subscripts, joint).ravel()
            for subscripts in ("gab->ga", "gab->gb")
        )
    for bins in columns[n_joint:]:
        yield np.bincount(offsets + bins, weights, size)


def _find_forest_splits(
    blocks: RDD,
    trees: Mapping[int, np.ndarray],
    candidates: Mapping[int, np.ndarray],
    level: int,
    n_trees: int,
    min_leaf_rows: int,
    seed: int,
) -> list[tuple[int, tuple]]:
    """Run ``_find_best_splits`` for one level of each tree. Histograms are reduced and evaluated on the executors."""
    partial_trees = {tree_id: tree[: 2**level] for tree_id, tree in trees.items()}

    def build_histograms(
        partition: Iterator[tuple],
    ) -> Iterator[tuple[int, np.ndarray]]:
        counts = {
            tree_id: np.zeros((len(candidates[tree_id]), 2 * 2**level * BINS))
            for tree_id in partial_trees
        }
        for bins, target in partition:
            # Each tree reads its bootstrap weights at its own offset into the block's draws, identical on every pass.
            rng = np.random.default_rng([seed, zlib.crc32(bins), zlib.crc32(target)])
            draw_offsets = rng.choice(len(target) + n_trees, n_trees, replace=False)
            draws = rng.poisson(size=2 * len(target) + n_trees).astype(float)
            class_offsets = target.astype(np.int32) * 2**level
            for tree_id, tree in partial_trees.items():
                node_ids, weights = (
                    _route_to_nodes(bins, tree, level),
                    draws[draw_offsets[tree_id] :][: len(target)],
                )
                columns = [
                    _bins_by_node(bins, node_ids, features)
                    for features in candidates[tree_id]
                ]
                histograms = _weighted_histograms(
                    class_offsets + node_ids, 2 * 2**level, columns, weights
                )
                for cells, histogram in zip(counts[tree_id], histograms, strict=True):
                    cells += histogram
        while counts:
            tree_id, cells = counts.popitem()
            yield tree_id, cells.astype(np.min_scalar_type(int(cells.max())))

    def select_splits(tree_id: int, cells: np.ndarray) -> tuple[int, tuple]:
        n_down, n_up = cells.astype(float).reshape(-1, 2, 2**level, BINS).swapaxes(0, 1)
        return tree_id, _find_best_splits(
            np.stack([n_down + n_up, n_up]), candidates[tree_id], min_leaf_rows
        )

    n_partitions = min(len(partial_trees), blocks.getNumPartitions())
    histograms_rdd = blocks.mapPartitions(build_histograms).reduceByKey(
        functools.partial(np.add, dtype=float), n_partitions
    )
    return histograms_rdd.map(lambda entry: select_splits(*entry)).collect()


def _update_margins(
    pending: Sequence[tuple[np.ndarray, np.ndarray]], depth: int, block: tuple
) -> tuple:
    """Add the predictions of the ``pending`` (tree, leaf values) pairs to a block's margins."""
    bins, target, margin = block
    for tree, leaf_values in pending:
        margin = margin + leaf_values.take(_route_to_nodes(bins, tree, depth))
    return bins, target, margin


def _residual_histograms(
    pending: Sequence[tuple],
    depth: int,
    tree: np.ndarray,
    level: int,
    is_first: bool,
    *block: np.ndarray,
) -> np.ndarray:
    """Return a block's row counts and residual sums by feature, node and bin."""
    bins, target, margin = _update_margins(pending, depth, block)
    residual = 2.0 * target - 1 if is_first else 4 * (target - sigmoid(2 * margin))
    offsets = _route_to_nodes(bins, tree, level).astype(np.intp) * BINS
    size = 2**level * BINS
    histograms = np.empty((2, len(bins), size))
    for feature, feature_bins in enumerate(bins):
        cell_indices = offsets + feature_bins
        histograms[:, feature] = np.bincount(cell_indices, minlength=size), np.bincount(
            cell_indices, residual, size
        )
    return histograms.reshape(2, len(bins), -1, BINS)


def _find_best_splits(
    histograms: np.ndarray, candidates: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, ...]:
    """Return each node's best split by variance reduction: feature, cut, gain, and each child's count and total.

    ``histograms`` holds counts and totals by candidate feature, node and bin. A cut at the last bin means no split.
    """
    left = histograms.swapaxes(1, 2).cumsum(axis=-1)
    right = left[..., -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (
            left[0]
            * right[0]
            * ((left[1] / left[0] - right[1] / right[0]) / (left[0] + right[0])) ** 2
        )
    is_valid = (np.minimum(left[0], right[0]) >= min_leaf_rows) & (
        gain > np.finfo(float).eps
    )
    gain = np.where(is_valid, gain, 0).reshape(len(gain), -1)
    (best_index, cut), best_gain, nodes = (
        np.divmod(gain.argmax(axis=1), BINS),
        gain.max(axis=1),
        np.arange(len(gain)),
    )
    cut[best_gain == 0] = BINS - 1
    return (
        candidates[best_index, nodes],
        cut,
        best_gain,
        left[:, nodes, best_index, cut],
        right[:, nodes, best_index, cut],
    )


def _apply_splits(
    tree: np.ndarray, level: int, splits: tuple[np.ndarray, ...], edges: np.ndarray
) -> None:
    """Write ``_find_best_splits`` results to a level's splittable nodes and set the children's counts and totals."""
    (features, cuts, gains, left, right), can_split = splits, _is_splittable(
        tree, level
    )
    nodes = tree[_level_slice(level)]
    children = tree[_level_slice(level + 1)]
    nodes["input"], nodes["cut"], nodes["gain"] = (
        features,
        np.where(can_split, cuts, BINS - 1),
        gains * can_split,
    )
    nodes["threshold"] = edges[features, nodes["cut"]]
    nodes["count"], nodes["total"] = left + right
    children["count"][::2], children["total"][::2] = np.where(
        can_split, left, left + right
    )
    children["count"][1::2], children["total"][1::2] = right * can_split
