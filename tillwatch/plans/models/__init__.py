"""Prediction and segmentation models trained on historical sales and payments."""
