"""Exceptions raised by jobs."""


class FormularyError(Exception):
    """Base class for all errors explicitly raised by this package."""


class MissingInputError(FormularyError):
    """A required file, table or column does not exist."""


class EmptyTableError(FormularyError):
    """A table that must contain rows is empty."""


class UnrecognizedOutputError(FormularyError):
    """An output path contains something other than the output of a previous run."""


class VerificationError(FormularyError):
    """The data read back does not match the data written."""


class StageFailedError(FormularyError):
    """A refresh stage failed on every attempt; downstream stages did not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage
