"""Fraud, anomaly, segmentation and volume forecast models fitted to valid transactions."""
