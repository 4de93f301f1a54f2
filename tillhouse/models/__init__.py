"""Models for segmentation, forecasting, prediction and recommendation."""
