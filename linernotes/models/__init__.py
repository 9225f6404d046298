"""Models that predict missing catalogue values: statuses, release types, scores and tags."""

# The largest ``maxIter`` MLlib accepts, so that only the convergence tolerance stops training.
UNTIL_CONVERGED = 2**31 - 1
