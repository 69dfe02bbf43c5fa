"""Forecasting, segmentation and anomaly detection models trained on bars and fills."""
