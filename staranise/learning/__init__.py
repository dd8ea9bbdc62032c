"""Models trained on warehouse data: prediction, segmentation, recommendation and forecasting."""
