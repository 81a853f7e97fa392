"""Gradient-boosted regression trees (Friedman, 2001), built from histograms aggregated across blocks.

Each tree is fitted to the residuals of all preceding trees. MLlib's implementation does the same,
but it lacks Huber loss and cannot share data passes between the models in a grid search.
"""

__all__ = []
