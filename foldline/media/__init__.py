"""Preprocess tables of audio and image files. Chained steps run in a single pass to avoid shuffling pixel data."""
