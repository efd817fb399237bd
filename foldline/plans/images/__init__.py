"""Chest and playing card images: indexing, preprocessing, augmentation and classifiers."""
