"""Evaluation of detectors against ground-truth labels.

Samples have a label ``y_true``, a prediction ``y_pred`` and a ``score``. Results are grouped by ``model`` unless other
grouping columns are given; samples from a single detector need a constant grouping column.
"""
