"""Models trained on sales data: store segmentation, churn prediction and category forecasting."""
