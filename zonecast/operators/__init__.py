"""DataFrame transformations for feature engineering, scoring, tuning and analysis."""
