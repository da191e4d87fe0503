"""Links found inside a task, thinned to those that hold its groups together."""

from __future__ import annotations

import numpy as np


def group_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` members the smallest member it reaches over the pairs ``left[i], right[i]``."""
    root = np.arange(n)
    while True:
        a, b = root[left], root[right]
        if (a == b).all():
            return root
        low = np.minimum(a, b)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        while (root != root[root]).any():
            root = root[root]
