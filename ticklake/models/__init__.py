"""Models trained on the facts. Fitting runs in Spark; only coefficients and centroids are collected to the driver."""
