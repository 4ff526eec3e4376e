"""The factor model, the boosted-tree ranker, its prediction intervals and a general-purpose regressor."""
