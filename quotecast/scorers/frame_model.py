"""A linear close model with a scikit-learn style ``predict(frame)``."""

from __future__ import annotations

import numpy as np
import pandas as pd


class LinearFrameModel:
    """close ~ intercept + w_open*open + w_high*high + w_low*low + w_volume*volume."""

    def __init__(self, intercept: float, w_open: float, w_high: float, w_low: float, w_volume: float):
        self.intercept = float(intercept)
        self.weights = {"open": float(w_open), "high": float(w_high), "low": float(w_low), "volume": float(w_volume)}

    def predict(self, frame: pd.DataFrame) -> np.ndarray:
        x = np.full(len(frame), self.intercept, dtype="float64")
        for name, w in self.weights.items():
            x = x + w * frame[name].to_numpy(dtype="float64")
        return x
