"""Stroke and churn classifiers: training data, pipelines, hyperparameter grids and jobs."""
