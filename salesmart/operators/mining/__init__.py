"""Operators for feature engineering, model fitting, evaluation and market basket analysis."""
