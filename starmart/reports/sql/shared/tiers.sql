-- Each discount tier with the values that it covers, the lower bound included.
SELECT *
FROM (VALUES ('BRONZE', -100000000000000000000, 5000),
             ('SILVER', 5000, 20000),
             ('GOLD', 20000, 50000),
             ('PLATINUM', 50000, 100000000000000000000)) AS bounds (tier, low, high)
