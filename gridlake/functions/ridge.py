"""Ridge regression of one series on its features, with a naive forecast to fall back on.

Only numpy and pandas are needed, so the module can be sent along with a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

PENALTY = 30.0  # ridge penalty, for labels of unit spread
FOLD_DAYS = 14
FOLDS = 6
LEAST_ROWS = 240  # training rows that a fold's model needs
WEIGHTS = np.linspace(0, 1, 11)


def solve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients that are drawn to the naive forecast (the last column) and to zero elsewhere."""
    prior = np.zeros(x.shape[1])
    prior[-1] = 1.0
    return prior + np.linalg.solve(x.T @ x + PENALTY * np.eye(x.shape[1]), x.T @ (y - x @ prior))


def blend_weight(x: np.ndarray, y: np.ndarray, naive: np.ndarray, age: np.ndarray, lowest: float) -> float:
    """The model's share in the forecast, chosen on the last folds of the training days.

    Each fold is predicted from the days before it.  The share with the smallest
    error in its worst fold, relative to the naive forecast's, wins; without a fold to judge by, the naive forecast does."""
    fold, ratios = age // FOLD_DAYS, []
    for k in range(FOLDS):
        seen, judged = fold > k, (fold == k) & ~np.isnan(naive)
        if seen.sum() < LEAST_ROWS or not judged.any():
            continue
        model = np.maximum(x[judged] @ solve(x[seen], y[seen]), lowest)
        errors = [np.abs(y[judged] - w * model - (1 - w) * naive[judged]).mean() for w in WEIGHTS]
        ratios.append(np.array(errors) / max(errors[0], 1e-9))
    return float(WEIGHTS[np.max(ratios, axis=0).argmin()]) if ratios else 0.0


def fit(rows: pd.DataFrame, lowest: float) -> pd.DataFrame:
    """One model row from a series' training rows: features, naive forecast, label and age in days."""
    rows = rows.sort_values(["age", "naive", "label"], ascending=[False, True, True])
    y, naive = rows["label"].to_numpy(float), rows["naive"].to_numpy(float)
    x = np.column_stack([np.stack(rows["features"].to_numpy()).astype(float), naive])
    known = ~np.isnan(x)
    means = np.where(known, x, 0.0).sum(axis=0) / np.maximum(known.sum(axis=0), 1)
    if not known[:, -1].any():
        means[-1] = y.mean()
    x = np.where(known, x, means)
    spread = max(float(y.std()), 1e-3 * float(np.abs(y).max())) or 1.0
    x[:, -1] /= spread
    coefficients = solve(x, y / spread) * spread
    coefficients[-1] /= spread
    weight = blend_weight(x, y / spread, naive / spread, rows["age"].to_numpy(), lowest / spread)
    return pd.DataFrame({"model": rows["model"].iloc[:1].to_numpy(), "scope": rows["scope"].iloc[:1].to_numpy(),
                         "rows_used": [len(rows)], "oldest": [int(rows["age"].max())],
                         "coefficients": [coefficients], "means": [means], "weight": [weight]})
