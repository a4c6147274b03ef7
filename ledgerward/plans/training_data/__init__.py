"""Splits, samples and feature vectors of the patient tables, for modelling outside the built-in jobs."""
