"""Class rebalancing for the train split, where late orders are the minority. Other splits are never resampled."""
