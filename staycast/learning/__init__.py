"""Cross-validated tree models on MLlib: settings, training, storage and prediction."""
