"""Linear algebra helper for solving ridge regression."""

from __future__ import annotations

import numpy as np


def ridge_inverse(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Return the inverse of ``gram + penalty * I`` for a symmetric Gram matrix.

    Uses eigendecomposition because OpenBLAS's threaded LU can deadlock in a process that has forked, which
    includes any process that starts Spark.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / (np.maximum(eigenvalues, 0) + penalty) @ eigenvectors.T
