"""Models trained on the sales facts: repurchase, customer segmentation, recommendations and demand forecasting."""
