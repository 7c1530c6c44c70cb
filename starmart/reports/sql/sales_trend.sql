SELECT * FROM ${customer_trends}
