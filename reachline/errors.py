"""Exceptions raised when a job's preconditions are not met."""


class ReachlineError(Exception):
    """Base class for all Reachline exceptions."""


class ConfigurationError(ReachlineError):
    """A required setting or credential is missing."""


class MissingInputError(ReachlineError):
    """A required input does not exist."""


class InvalidInputError(ReachlineError):
    """An input exists but is invalid, for example because a required column is missing."""


class DamagedInputError(InvalidInputError):
    """An input is partially deleted, truncated or incompletely written. It must never be treated as a missing input."""


class NotTrainableError(ReachlineError):
    """The training set is empty or contains only one class."""


class IncompatibleModelError(ReachlineError):
    """A saved model's features do not match those built by this version of the library."""
