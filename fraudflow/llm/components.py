"""Connected components of large link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from fraudflow.llm.stage import staged
from fraudflow.operators import components


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node that has links to others; each round is a table in the shared folder."""
    return components.connected(links, lambda rows: staged(rows, "links"))


def forest(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least of ``size`` numbered nodes that each is connected to by the given pairs."""
    root = np.arange(size)
    while len(left):
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        open_pairs = low != high
        left, right, low, high = left[open_pairs], right[open_pairs], low[open_pairs], high[open_pairs]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root
