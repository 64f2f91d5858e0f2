"""ferrule: Spark-native cleaning, feature engineering, model fitting and scoring.

The package turns raw station sheets, tabular census rows, face images, colour
tiles and short user comments into features, fitted models and predictions.
Every pass over the data is a Spark DataFrame job; only model-sized state
(coefficients, class means, covariance matrices) is handled on the driver.

Layout:
  sources    table readers with explicit schemas, CSV/token-file sinks
  functions  Column -> Column expressions (parsing, text, pixels, numerics)
  operators  DataFrame -> DataFrame building blocks (merge, reshape, splits, stats)
  models     estimators whose fitting needs more than one aggregate
  plans      whole jobs, each a function of (spark, data_dir)
  streaming  Structured Streaming forms of the ingest and scoring jobs
"""

__version__ = "0.1.0"
