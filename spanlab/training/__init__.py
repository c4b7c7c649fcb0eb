"""Train, persist and apply the fold models.

All folds are trained together: a single scan of the samples computes the gradient and validation
loss of every fold. MLlib estimators would scan once per fold and step, and cannot report a
validation loss or expose a checkpoint between steps, which early stopping requires.
"""
