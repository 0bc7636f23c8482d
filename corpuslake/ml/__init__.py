"""Distributed model training, tuning and explainability."""
