"""Training, evaluating, saving and applying the forecasting models."""
