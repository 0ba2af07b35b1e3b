"""Connected components of a graph small enough for one task."""

from __future__ import annotations

import numpy as np


def local_components(left: np.ndarray, right: np.ndarray, nodes: int) -> np.ndarray:
    """Smallest node reachable from each of the nodes 0 .. ``nodes`` - 1."""
    label = np.arange(nodes)
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (label != label[label]).any():
            label = label[label]
