"""Bird recordings: manifests, spectrograms and species classifiers."""
