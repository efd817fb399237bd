"""Trainable models: gradient-boosted trees with validation and tuning, forecasters and neural network heads."""
