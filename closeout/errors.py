"""Base exception for expected job failures."""


class CloseoutError(Exception):
    """Raised when a job rejects its input or aborts. The message is a user-facing explanation."""
