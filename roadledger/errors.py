"""Custom exceptions raised by jobs."""


class RoadledgerError(Exception):
    """Base class of this package's errors."""


class SchemaError(RoadledgerError, ValueError):
    """A table or schema is missing a required column or has unexpected columns."""


class BadInputError(RoadledgerError):
    """A strict run encountered invalid input that would otherwise have been quarantined."""


class LoadError(RoadledgerError):
    """A database load or read failed; a failed load leaves its table unchanged."""


class StepError(RoadledgerError):
    """A step of a scheduled run failed."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"Step '{step}' failed: {cause}")
        self.step = step
