"""Fitting, evaluating, saving and explaining the scorers that predict a direct contact."""
