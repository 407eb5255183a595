"""Prediction evaluation, and cross-validation of models and feature processing."""
