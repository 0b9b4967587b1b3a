"""A rule-based scorecard to serve before labelled data is available. Also an example `Estimator`."""

import numpy as np
import pandas as pd


class AccountDrainScorecard:
    """Scores a transfer on an eight-point scale for signs of account draining."""

    def predict_proba(self, features: pd.DataFrame) -> np.ndarray:
        """Return legitimate and fraud probabilities, where the latter is the fraction of points scored."""
        points = (
            2 * features["type_enc"].isin([1, 2])
            + 2 * (features["newbalanceorig"] <= 0.01)
            + 2 * features["amount_ratio"].between(0.99, 1, inclusive="right")
            + (features["amount"] > 100)
        )
        fraud_probability = points.to_numpy() / 8
        return np.column_stack([1 - fraud_probability, fraud_probability])
