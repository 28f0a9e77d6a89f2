"""Prediction and pattern detection models trained on the feeds."""
