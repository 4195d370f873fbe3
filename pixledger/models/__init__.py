"""Lightweight models trained on upload and release records."""
