"""Models trained on the flight table for prediction, forecasting, clustering and anomaly detection."""
