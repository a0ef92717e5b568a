"""NumPy reference implementations used to verify the model code."""

import numpy as np


def scorecard(target, probability) -> dict:
    """Compute the eight classification metrics, using pairwise comparison for ROC AUC."""
    is_up, probability = np.asarray(target) == 1, np.asarray(probability)
    predicted_up = probability > 0.5
    negatives = probability[~is_up]
    precision = is_up[predicted_up].mean() if predicted_up.any() else 0
    recall = predicted_up[is_up].mean() if is_up.any() else 0
    auc_terms = [
        (p > negatives).mean() + (p == negatives).mean() / 2
        for p in probability[is_up]
        if len(negatives)
    ]
    return {
        "n_samples": len(is_up),
        "accuracy": (is_up == predicted_up).mean(),
        "precision_up": precision,
        "recall_up": recall,
        "f1": (
            2 * precision * recall / (precision + recall) if precision + recall else 0
        ),
        "roc_auc": np.mean(auc_terms) if auc_terms else None,
        "pct_predicted_up": predicted_up.mean(),
        "pct_actual_up": is_up.mean(),
    }


def log_loss(target, probability) -> float:
    return -np.mean(
        np.log(
            np.where(np.asarray(target) == 1, probability, 1 - np.asarray(probability))
        )
    )


def logistic(
    features, target, is_training, c=1.0, l1_ratio=0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an elastic-net logistic regression on standardised features by coordinate descent.

    Return the coefficients and predicted probabilities.
    """
    features, target, is_training = (
        np.asarray(values) for values in (features, target, is_training)
    )
    std = features[is_training].std(axis=0)
    scaled = (features - features[is_training].mean(axis=0)) / np.where(
        std < 1e-12, 1, std
    )
    design_matrix = np.column_stack([np.ones(len(scaled)), scaled])
    columns = np.ascontiguousarray(design_matrix[is_training].T)
    labels = target[is_training]
    weights = np.zeros(len(columns))
    margin = np.zeros(len(labels))
    for _ in range(10_000):
        previous_weights = weights.copy()
        for index, feature in enumerate(columns):
            l1, l2 = (l1_ratio / c, (1 - l1_ratio) / c) if index else (0, 0)
            probability = _sigmoid(margin)
            curvature = (feature**2 * probability * (1 - probability)).sum()
            linear_term = (
                curvature * weights[index] - (feature * (probability - labels)).sum()
            )
            proposed_weight = (
                np.sign(linear_term) * max(abs(linear_term) - l1, 0) / (curvature + l2)
            )
            step = np.clip(proposed_weight - weights[index], -0.1, 0.1)
            weights[index] += step
            margin += step * feature
        if np.abs(weights - previous_weights).max() < 1e-9:
            return weights[1:], _sigmoid(design_matrix @ weights)
    raise AssertionError("coordinate descent did not converge")


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
