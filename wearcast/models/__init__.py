"""Model training. Every pass over the data is a Spark job; only the fitted parameters are collected to the driver."""
