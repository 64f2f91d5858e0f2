"""Estimators and fitted models. Fitting is Spark aggregation; only model-sized
state (coefficients, means, covariance matrices) is handled on the driver."""
