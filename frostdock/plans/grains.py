"""Grouping keys for the monthly labour tables, shared by both warehouse systems."""

MONTH_KEY = ("year", "month")
PLANT_MONTH_KEY = ("plant_id", *MONTH_KEY)
WORKER_MONTH_KEY = ("plant_id", "user_name", *MONTH_KEY)
CUSTOMER_MONTH_KEY = ("plant_id", "customer_id", *MONTH_KEY)
CUSTOMER_WORKER_MONTH_KEY = ("plant_id", "customer_id", "user_name", *MONTH_KEY)
