"""Preprocessing, classifiers, validation and the model registry, built on MLlib."""
