"""Wellbeing questionnaires: feature engineering, cross-validation folds and a stacked depression classifier."""
