"""Predict and explain which sales deals will be won, on Apache Spark."""

from funnelcast.settings import DEFAULTS, Settings, load_settings

__all__ = ["DEFAULTS", "Settings", "load_settings"]
