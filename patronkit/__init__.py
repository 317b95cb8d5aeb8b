"""Build, validate and deliver ticket shop customer profiles to a CRM with Spark."""

__version__ = "0.1.0"
