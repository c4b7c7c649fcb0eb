"""Fit a softmax classification head to convergence on frozen, pooled encoder embeddings.

The objective is the mean cross-entropy plus ``weight_decay / 2`` times the squared weights; the
bias is not regularized. It is convex and has few parameters, so Newton's method converges in
under ten passes over the data, where a first-order solver takes a hundred.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from spanlab import defaults
from spanlab.execution import create_local_df, materialize
from spanlab.functions import ragged
from spanlab.functions.probabilities import class_values, cross_entropy
from spanlab.operators.heads import linear_logits
from spanlab.schemas import N_CLASSES
from spanlab.sources.weights import Heads
from spanlab.training.passes import cached_samples, log_softmax

# A fit has converged when the next step's predicted decrease in the objective is below this.
TOLERANCE = 1e-11
MAX_PASSES = 100


def fit_softmax_head(
    samples: DataFrame, width: int, weight_decay: float = defaults.WEIGHT_DECAY
) -> Heads:
    """Fit a single head on all rows of ``pooled`` and ``label`` and return it as fold 0."""
    return fit_fold_heads(
        samples.withColumn("kfold", lit(-1)), width, [0], weight_decay
    )


def fit_fold_heads(
    samples: DataFrame,
    width: int,
    folds: Sequence[int],
    weight_decay: float = defaults.WEIGHT_DECAY,
) -> Heads:
    """Fit one head per fold on ``pooled`` and ``label``, holding out rows with that ``kfold``."""
    decay = np.tile(np.append(np.full(width, weight_decay), 0), N_CLASSES)
    solvers = {fold: _NewtonSolver(decay) for fold in folds}
    n_sums = 2 + len(decay) + len(decay) ** 2
    with cached_samples(samples.select("pooled", "label", "kfold")) as cached:
        for _ in range(MAX_PASSES):
            trials = {
                fold: solver.trial
                for fold, solver in solvers.items()
                if not solver.converged
            }
            if not trials:
                break
            for fold, sums in zip(
                trials, cached.sum(_compute_newton_sums, trials, (len(trials), n_sums))
            ):
                solvers[fold].advance(sums)
        else:
            raise RuntimeError(
                f"the class layer did not converge in {MAX_PASSES} scans"
            )
    layers = np.array(
        [solver.trial.reshape(N_CLASSES, width + 1) for solver in solvers.values()]
    )
    return Heads(list(folds), layers[:, :, :-1], layers[:, :, -1])


def cross_validate_heads(
    samples: DataFrame,
    width: int,
    n_folds: int = defaults.N_FOLDS,
    weight_decay: float = defaults.WEIGHT_DECAY,
) -> DataFrame:
    """Return ``kfold, n_train, n_valid, log_loss``; the loss is null if training lacked a class."""
    samples = materialize(
        samples.filter("kfold >= 0").select("pooled", "label", "kfold")
    )
    heads = fit_fold_heads(samples, width, range(n_folds), weight_decay)
    held_out_df = linear_logits(samples, "pooled", heads).filter("fold = kfold")
    loss = cross_entropy(class_values("logits"), "label")
    counts = np.zeros((n_folds, N_CLASSES), dtype=np.int64)
    losses = np.zeros(n_folds)
    for fold, label, n_rows, total_loss in (
        held_out_df.groupBy("kfold", "label").agg(count("*"), F.sum(loss)).collect()
    ):
        counts[fold, label] = n_rows
        losses[fold] += total_loss

    fold_metrics = []
    for fold, valid_counts in enumerate(counts):
        train_counts = counts.sum(axis=0) - valid_counts
        mean_loss = (
            losses[fold] / valid_counts.sum()
            if valid_counts.any() and train_counts.all()
            else None
        )
        fold_metrics.append((fold, train_counts.sum(), valid_counts.sum(), mean_loss))
    schema = "kfold int, n_train bigint, n_valid bigint, log_loss double"
    return create_local_df(samples.sparkSession, fold_metrics, schema)


class _NewtonSolver:
    """Newton solver for one head. A step that increases the objective is halved and retried."""

    def __init__(self, decay: np.ndarray):
        self.decay = decay
        self.trial = self._accepted = np.zeros(len(decay))
        self._objective = np.inf
        self.converged = False

    def advance(self, sums: np.ndarray) -> None:
        n_params = len(self.decay)
        (loss,), gradient, hessian = np.split(
            sums[1:] / max(sums[0], 1), [1, 1 + n_params]
        )
        objective = loss + self.decay @ np.square(self.trial) / 2
        if objective > self._objective + TOLERANCE:
            self.trial = (self.trial + self._accepted) / 2
            return
        gradient = gradient + self.decay * self.trial
        hessian = hessian.reshape(n_params, n_params) + np.diag(self.decay)
        # Softmax is invariant to a constant shift of all biases, so the Hessian is singular.
        step = np.linalg.lstsq(hessian, gradient, rcond=1e-13)[0]
        self._accepted, self._objective = self.trial, objective
        self.trial = self.trial - step
        self.converged = gradient @ step < TOLERANCE


def _compute_newton_sums(
    batch: pa.RecordBatch, trials: dict[int, np.ndarray]
) -> np.ndarray:
    """Return each fold's training row count and summed loss, gradient and Hessian."""
    width = len(next(iter(trials.values()))) // N_CLASSES - 1
    inputs = np.column_stack(
        [ragged.read_matrix(batch["pooled"], width), np.ones(len(batch))]
    )
    targets = np.eye(N_CLASSES)[batch["label"].to_numpy()]
    sums = []
    for fold, parameters in trials.items():
        train_mask = batch["kfold"].to_numpy() != fold
        x, y = inputs[train_mask], targets[train_mask]
        log_p = log_softmax(x @ parameters.reshape(N_CLASSES, -1).T)
        p = np.exp(log_p)
        classes = range(N_CLASSES)
        hessian = np.block(
            [
                [(x.T * (p[:, a] * ((a == b) - p[:, b]))) @ x for b in classes]
                for a in classes
            ]
        )
        gradient = (p - y).T @ x
        totals = [len(x), -(y * log_p).sum()]
        sums.append(np.concatenate([totals, gradient.ravel(), hessian.ravel()]))
    return np.array(sums)
