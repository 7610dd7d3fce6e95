"""Models trained on pings: segmentation, return visits, forecasting and outlier detection."""
