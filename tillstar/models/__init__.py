"""Models trained on the sales history: forecasting, recommendations, risk scoring and segmentation."""
