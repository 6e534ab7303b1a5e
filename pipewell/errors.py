"""Exceptions that report invalid input data to its provider."""


class SchemaError(ValueError):
    """A table or file is missing a required column or has ambiguous column names."""


class UnconvertibleValueError(ValueError):
    """A value cannot be cast to its target type and the job is configured to fail fast."""
