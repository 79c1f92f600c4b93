"""Business reports and predictive models.

Sales are gross: the fact table includes lines from cancelled, returned and unpaid orders. Reports that need no
product detail use `order_sales`, the fact table rolled up to one row per order, so order counts are row counts.
"""
