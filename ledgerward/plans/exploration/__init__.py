"""Exploratory data analysis (EDA) of the stroke data: tables for charts and a combined report."""
