"""Spark ML models trained on the snapshot history. Each model is saved, then reloaded for scoring."""
