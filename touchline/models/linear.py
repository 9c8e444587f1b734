"""Sparse linear solver that runs within a task. The module is pickled by value, so executors need only numpy."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOLERANCE = 1e-15


def solve_gmres(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for ``x`` using GMRES (Saad and Schultz, 1986).

    Unlike a Neumann series, it needs at most one iteration per unknown, and usually converges in a few dozen.
    """
    if not (rhs_norm := np.linalg.norm(rhs)):
        return rhs
    basis = rhs[None] / rhs_norm
    hessenberg = np.zeros((1, 0))
    cofactors = np.ones(1)
    while True:
        vector = matvec(basis[-1])
        column = np.zeros(len(basis))
        # Run Gram-Schmidt twice to restore the orthogonality lost to rounding errors.
        for _ in range(2):
            projection = basis @ vector
            vector = vector - projection @ basis
            column = column + projection
        hessenberg = np.column_stack([hessenberg, column])
        vector_norm = np.linalg.norm(vector)
        # vector_norm / abs(cofactors @ column) is the relative residual of the solution in the current basis.
        if vector_norm <= _TOLERANCE * abs(cofactors @ column) or len(basis) == len(
            rhs
        ):
            return np.linalg.solve(hessenberg, rhs_norm * np.eye(len(basis))[0]) @ basis
        cofactors = np.append(cofactors, -(cofactors @ column) / vector_norm)
        hessenberg = np.vstack([hessenberg, vector_norm * np.eye(len(basis))[-1]])
        basis = np.vstack([basis, vector / vector_norm])
