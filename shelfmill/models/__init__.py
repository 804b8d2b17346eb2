"""Models trained on the Silver tables. Spark aggregates line items into the inputs for each fit."""
