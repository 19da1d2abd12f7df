"""Bounded training samples and logistic calibration for the text classifiers."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import ship_by_value

ship_by_value(__name__)

SHARES = 64


def sample_by_label(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``doc_id, label, text`` of at most ``per_label`` documents for each label.

    The sample follows a hash of doc_id, so it is the same in every run. Its ids are few
    enough to be sent to every task, and the texts are not shuffled.
    """
    draw = F.xxhash64("doc_id")
    chosen = labels.select("doc_id", "label").where("doc_id is not null and label is not null")
    # First the best of each share of a label's rows, so that a frequent label is no single task.
    for share in ([F.pmod(draw, F.lit(SHARES))], []):
        order = Window.partitionBy("label", *share).orderBy(draw, "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).drop("place")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")


def fit_logistic(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0, prior: list[float] | None = None
) -> np.ndarray:
    """Weights of a logistic model, the last one for the constant; Newton's method.

    ``ridge`` draws the weights towards ``prior``, or towards 0 without one.
    """
    x = np.column_stack([x, np.ones(len(x))])
    centre = np.append(np.zeros(x.shape[1] - 1) if prior is None else prior, 0.0)
    w = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + penalty @ (w - centre)
        curve = (x.T * (weight * p * (1 - p) + 1e-9)) @ x + penalty
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of ``x``."""
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def label_weights(y: np.ndarray, shares: dict[int, float]) -> np.ndarray:
    """Weights that give each label of a sample the share it has among all labelled rows."""
    found = {k: max(1, int((y == k).sum())) for k in (0, 1)}
    return np.where(y == 1, shares.get(1, 0.5) / found[1], shares.get(0, 0.5) / found[0]) * len(y)


def label_shares(labels: DataFrame) -> dict[int, float]:
    """Share of the labels 0 and 1 among the labelled rows."""
    counts = {r["label"]: r["count"] for r in labels.where("label is not null").groupBy("label").count().collect()}
    return {k: n / sum(counts.values()) for k, n in counts.items()}
