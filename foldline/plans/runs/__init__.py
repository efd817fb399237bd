"""Classifier training log analysis: training history, metrics and early stopping."""
