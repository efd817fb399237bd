"""Field plots: exploratory analysis, feature engineering and fertilizer recommendations."""
