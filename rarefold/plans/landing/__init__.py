"""Booster landing prediction: labels, features and model selection across four classifier types."""
