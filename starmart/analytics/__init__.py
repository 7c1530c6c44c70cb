"""Analytics for customers, sales, products, inventory, the clickstream and the employee hierarchy."""
