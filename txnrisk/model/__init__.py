"""Fraud model training, persistence, serving and evaluation."""
