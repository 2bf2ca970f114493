"""Training, calibration, scoring and explanation of win models.

Functions in this package take rows with a ``model_name`` and process all models in a single pass over the data.
"""
