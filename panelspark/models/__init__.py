"""Spark ML training, persistence and scoring for the forest and sequence models."""
