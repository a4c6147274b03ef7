"""Stroke reports built from the patient register and the demographic and health datasets."""
