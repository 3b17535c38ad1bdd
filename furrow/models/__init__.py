"""Yield models: scoring with a saved forest, training with MLlib, and model interpretation."""
