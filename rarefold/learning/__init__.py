"""Classifiers and hyperparameter tuning.

Random forests, boosted trees and single logistic models use MLlib. A grid search in MLlib would
need thousands of fits, so this package shares passes over the data across candidates and folds.
"""
