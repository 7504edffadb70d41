"""Brute-force reference implementations of the library's Spark computations."""

from fractions import Fraction
from pathlib import Path

import numpy as np
import pandas as pd


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{table_name}.parquet"))


def auc(target, score) -> float:
    """Compute ROC AUC by comparing the scores of every event/non-event pair."""
    target = np.asarray(target)
    score = np.asarray(score)
    return float(
        (np.sign(score[target == 1][:, None] - score[target == 0]) + 1).mean() / 2
    )


def ks(target, score) -> float:
    target, score = np.asarray(target), np.asarray(score)
    return max(
        abs(
            (score[target == 1] >= cutoff).mean()
            - (score[target == 0] >= cutoff).mean()
        )
        for cutoff in set(score)
    )


def average_precision(target, score) -> float:
    target, score = np.asarray(target), np.asarray(score)
    return float(
        np.mean([target[score >= cutoff].mean() for cutoff in score[target == 1]])
    )


def logit(predictors: pd.DataFrame, target) -> pd.DataFrame:
    """Fit a logistic regression by Newton's method and return beta, std_error and wald for each term."""
    design = predictors.assign(const=1.0)
    scales = design.abs().max().to_numpy(float)
    x = design.to_numpy(float) / scales
    beta = np.zeros(design.shape[1])
    for _ in range(60):
        p = np.exp(-np.logaddexp(0, -x @ beta))
        covariance = np.linalg.inv((x.T * p * (1 - p)) @ x)
        beta += covariance @ x.T @ (np.asarray(target) - p)
    terms = pd.DataFrame(
        {"beta": beta / scales, "std_error": np.sqrt(np.diag(covariance)) / scales},
        design.columns,
    )
    return terms.assign(wald=(terms.beta / terms.std_error) ** 2)


def predict(terms: pd.DataFrame, predictors: pd.DataFrame) -> np.ndarray:
    return 1 / (
        1
        + np.exp(
            -predictors.assign(const=1.0)[terms.index].to_numpy(float)
            @ terms.beta.to_numpy()
        )
    )


def tree_cuts(values, target, max_bins: int) -> list[float]:
    """Choose split points greedily, recomputing the exact total Gini impurity for every distinct value."""
    values, target = np.asarray(values), np.asarray(target)

    def compute_impurity(splits: list[float]) -> Fraction:
        bin_indices = np.searchsorted(sorted(splits), values)
        counts = zip(
            np.bincount(bin_indices).tolist(),
            np.bincount(bin_indices, target).astype(int).tolist(),
            strict=True,
        )
        return sum(
            Fraction(n_events * (n_rows - n_events), n_rows)
            for n_rows, n_events in counts
            if n_rows
        )

    splits: list[float] = []
    while len(splits) < max_bins - 1:
        min_impurity, split = min(
            (compute_impurity([*splits, split]), split)
            for split in set(values.tolist())
        )
        if min_impurity == compute_impurity(splits):
            break
        splits.append(split)
    return sorted(splits)


def preselection(
    features: pd.DataFrame, target: pd.Series, min_variance: float = 0
) -> dict[str, str]:
    """Map each upper-cased feature name to ``"kept"`` or the reason it was dropped."""
    features = features.rename(columns=str.upper)
    null_pct = {
        name: round(Fraction(100 * int(n), len(features)), 2)
        for name, n in features.isna().sum().items()
    }
    categorical_cols = set(features.select_dtypes("object"))
    preprocessed = {}
    for name in sorted(
        features, key=lambda name: (name in categorical_cols, -null_pct[name], name)
    ):
        if null_pct[name] <= 70 and name in categorical_cols:
            by_category = target.groupby(
                features[name].fillna(features[name].mode()[0])
            )
            weight = 1 / (1 + np.exp((20 - by_category.transform("size")) / 10))
            preprocessed[name] = (
                weight * by_category.transform("mean") + (1 - weight) * target.mean()
            )
        elif null_pct[name] <= 70:
            values = features[name]
            preprocessed[name] = values.fillna(
                np.clip(values.mean(), values.min(), values.max())
            )
    matrix = pd.DataFrame(preprocessed)
    decisions = dict.fromkeys(features, "nulls") | dict.fromkeys(matrix, "variance")
    matrix = matrix.loc[:, matrix.var() >= min_variance]
    correlated_mask = np.triu(matrix.corr().abs() > 0.5, k=1).any(axis=0)
    return decisions | {
        name: "correlated" if is_correlated else "kept"
        for name, is_correlated in zip(matrix, correlated_mask, strict=True)
    }
