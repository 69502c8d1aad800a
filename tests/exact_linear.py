"""Reference linear models, solved to machine precision on a dense matrix without Spark."""

from __future__ import annotations

import numpy as np
import pandas as pd

from crashlens.accidents import ALL_FEATURES, FeatureSet


def accidents(
    data_dir: str, table_name: str = "accidents", labelled: bool = True
) -> pd.DataFrame:
    df = pd.read_parquet(f"{data_dir}/{table_name}.parquet").sort_values("row_id")
    df["label"] = (df.humrat_teuna <= 2).astype(int)
    return df[df.humrat_teuna.notna()] if labelled else df


def _to_categories(codes: pd.Series) -> pd.Series:
    return codes.map(lambda code: "__MISSING__" if pd.isna(code) else str(int(code)))


def _mask_non_finite(values: pd.Series) -> pd.Series:
    return values.where(np.isfinite(values))


class ReferenceLinearModel:
    def __init__(
        self,
        train: pd.DataFrame,
        features: FeatureSet = ALL_FEATURES,
        hinge: bool = False,
        balanced: bool = True,
        penalty: float = 1,
    ) -> None:
        self.train = train
        self.features = features
        self.hinge = hinge
        self.design = self.encode(train)
        self.sign = 2.0 * train.label.to_numpy() - 1
        class_counts = train.label.map(train.label.value_counts()).to_numpy()
        self.row_weight = (
            len(train) / (2 * class_counts) if balanced else np.ones(len(train))
        )
        self.penalty = penalty * np.append(
            np.ones(self.design.shape[1] - 1), float(hinge)
        )

        x = self.design.to_numpy()
        self.solution = np.zeros(self.design.shape[1])
        for _ in range(30):
            _, slope, curvature = self._loss(self.solution)
            gradient = (
                x.T @ (self.row_weight * self.sign * slope)
                + self.penalty * self.solution
            )
            if np.abs(gradient).max() < 1e-8:
                return
            hessian = (x.T * (self.row_weight * curvature)) @ x + np.diag(self.penalty)
            self.solution -= np.linalg.pinv(hessian, hermitian=True) @ gradient
        raise AssertionError("Newton's method did not converge")

    def encode(self, df: pd.DataFrame) -> pd.DataFrame:
        """Build the design matrix, with one column per ``(feature, category)`` term."""
        terms = {}
        for name in self.features.categorical:
            counts, categories = _to_categories(
                self.train[name]
            ).value_counts(), _to_categories(df[name])
            terms |= {
                (name, category): categories == category
                for category in counts.index[counts >= 40]
            }
            if (counts < 40).any():
                terms[name, "__RARE__"] = categories.isin(counts.index[counts < 40])
        for name in self.features.numeric:
            median = _mask_non_finite(self.train[name]).median()
            imputed = _mask_non_finite(self.train[name]).fillna(median)
            std = imputed.std(ddof=0) or 1
            terms[name, ""] = (
                _mask_non_finite(df[name]).fillna(median) - imputed.mean()
            ) / std
        return pd.DataFrame({**terms, ("intercept", ""): 1}).astype(float)

    def objective(self, coefficients: np.ndarray) -> float:
        return (
            self.penalty @ coefficients**2 / 2
            + self.row_weight @ self._loss(coefficients)[0]
        )

    def margins(self, df: pd.DataFrame) -> np.ndarray:
        return self.encode(df).to_numpy() @ self.solution

    def _loss(
        self, coefficients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        signed_margin = self.sign * (self.design.to_numpy() @ coefficients)
        if self.hinge:
            slack = np.maximum(1 - signed_margin, 0)
            return slack**2, -2 * slack, 2.0 * (slack > 0)
        error_prob = 1 / (1 + np.exp(signed_margin))
        return (
            np.logaddexp(0, -signed_margin),
            -error_prob,
            error_prob * (1 - error_prob),
        )
