"""Statistical models of the results: forecasting, risk scoring, clustering and imputation of missing years.

Rows are aggregated in Spark. Only coefficients and other fixed-size summaries are collected to the driver.
"""
