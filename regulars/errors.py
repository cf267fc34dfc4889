"""Exceptions that jobs raise for expected failures."""


class InputError(ValueError):
    """An input is missing or does not match its declared schema."""


class DataCheckError(RuntimeError):
    """The data violates a constraint that a job depends on or guarantees."""
