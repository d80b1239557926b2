"""Best-fit-decreasing bin packing for items that fit in a single task's memory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

# The binary search for the minimum capacity has a relative tolerance of 1 / _CAPACITY_PRECISION.
_CAPACITY_PRECISION = 100_000


def best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return the zero-based bin index of each item. `sizes` must be in descending order.

    Each item goes in the bin with the least remaining capacity that fits it, with ties broken by
    lowest index. An oversized item gets its own bin. Open bins are stored in an AVL tree keyed by
    remaining capacity, so each placement takes logarithmic time.
    """
    tree, num_bins, assignments = None, 0, []
    for size in sizes:
        tree, best_key = _pop_best_fit(tree, size)
        remaining_capacity, bin_index = best_key or (capacity, num_bins)
        num_bins += best_key is None
        assignments.append(bin_index)
        if remaining_capacity - size >= sizes[-1]:
            tree = _insert(tree, (remaining_capacity - size, bin_index))
    return assignments


def best_fit_into(sizes: Sequence[int], count: int) -> list[int]:
    """Pack into at most `count` bins with `best_fit`, binary searching for the minimum capacity."""
    if len(sizes) <= count:
        return list(range(len(sizes)))
    remaining_size, num_oversized = sum(sizes), 0
    while sizes[num_oversized] * (count - num_oversized) > remaining_size:
        remaining_size -= sizes[num_oversized]
        num_oversized += 1

    def is_feasible(capacity: int) -> bool:
        return max(best_fit(sizes, capacity)) < count

    low = (remaining_size - 1) // (count - num_oversized)
    step = max(sizes[-1], 1)
    while not is_feasible(low + step):
        low, step = low + step, step * 8
    high = low + step
    while high - low > max(high // _CAPACITY_PRECISION, 1):
        mid = (low + high) // 2
        low, high = (low, mid) if is_feasible(mid) else (mid, high)
    return best_fit(sizes, high)


@dataclass
class _Node:
    """An AVL tree node for an open bin, keyed by (remaining capacity, bin index)."""

    key: tuple[int, int]
    left: _Node | None = None
    right: _Node | None = None
    height: int = 1


def _insert(node: _Node | None, key: tuple[int, int]) -> _Node:
    if node is None:
        return _Node(key)
    if key < node.key:
        node.left = _insert(node.left, key)
    else:
        node.right = _insert(node.right, key)
    return _rebalance(node)


def _pop_best_fit(
    node: _Node | None, size: int
) -> tuple[_Node | None, tuple[int, int] | None]:
    """Remove the smallest key that fits `size`. Return the new root and that key, if any."""
    if node is None:
        return None, None
    if node.key[0] < size:
        node.right, best_key = _pop_best_fit(node.right, size)
        return _rebalance(node), best_key
    node.left, best_key = _pop_best_fit(node.left, size)
    if best_key is None:
        best_key = node.key
        if node.right is None:
            return node.left, best_key
        node.right, node.key = _pop_best_fit(node.right, size)
    return _rebalance(node), best_key


def _rebalance(node: _Node) -> _Node:
    balance = _balance_factor(node)
    if balance > 1:
        if _balance_factor(node.right) < 0:
            node.right = _rotate_right(node.right)
        return _rotate_left(node)
    if balance < -1:
        if _balance_factor(node.left) > 0:
            node.left = _rotate_left(node.left)
        return _rotate_right(node)
    return _update_height(node)


def _rotate_left(node: _Node) -> _Node:
    new_root, node.right = node.right, node.right.left
    new_root.left = _update_height(node)
    return _update_height(new_root)


def _rotate_right(node: _Node) -> _Node:
    new_root, node.left = node.left, node.left.right
    new_root.right = _update_height(node)
    return _update_height(new_root)


def _update_height(node: _Node) -> _Node:
    node.height = 1 + max(_height(node.left), _height(node.right))
    return node


def _balance_factor(node: _Node) -> int:
    return _height(node.right) - _height(node.left)


def _height(node: _Node | None) -> int:
    return node.height if node else 0
