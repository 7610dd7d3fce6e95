"""Linear support vector machines for sparse feature matrices."""

from dataclasses import dataclass

import numpy as np

from tarry.llm.words import ranks_within_groups

_MAX_PASSES = 40
_TOLERANCE = 0.05


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix: entry counts per row, with columns and values in row order."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.lengths)

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def take(self, indices: np.ndarray) -> "SparseRows":
        lengths = self.lengths[indices]
        entries = np.repeat(self.starts[indices], lengths) + ranks_within_groups(
            lengths
        )
        return SparseRows(lengths, self.columns[entries], self.values[entries])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        sums = np.zeros(len(self))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            weights[self.columns] * self.values, self.starts[non_empty]
        )
        return sums


def fit_svm(
    rows: SparseRows, labels: np.ndarray, n_features: int, cost: float = 4.0
) -> np.ndarray:
    """Fit a linear SVM on +1/-1 `labels` and return its weights. Rows labelled 0 are ignored.

    Uses dual coordinate descent on the squared hinge loss (Hsieh et al., 2008). Stops when the
    largest optimality violation is below the tolerance, or after a fixed number of passes.
    """
    weights = np.zeros(n_features, np.float32)
    duals = np.zeros(len(rows))
    starts = rows.starts
    ridge, rng = 0.5 / cost, np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        max_violation = 0.0
        for row in rng.permutation(np.flatnonzero(labels)):
            entries = slice(starts[row], starts[row] + rows.lengths[row])
            columns = rows.columns[entries]
            values = rows.values[entries]
            label = int(labels[row])
            gradient = label * float(weights[columns] @ values) - 1 + ridge * duals[row]
            if gradient < 0 or duals[row] > 0:
                step = float(max(-gradient / (values @ values + ridge), -duals[row]))
                duals[row] += step
                weights[columns] += label * step * values
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights
