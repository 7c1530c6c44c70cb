"""The five standard reports, and the views and functions that expose them in SQL."""
