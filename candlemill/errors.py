"""Errors that callers are expected to handle."""


class ConstraintError(ValueError):
    """Rows violate a constraint of the target table. Nothing has been written."""


class InvalidRangeError(ValueError):
    """The requested number of history days is outside the allowed range."""


class UnknownInstrumentError(LookupError):
    """A requested code is not in the instrument table."""


class ProviderOutageError(ConnectionError):
    """Raised by a provider that is temporarily unavailable. Fails the entire fetch, not just one call."""

    # Tasks get a pickled-by-value copy of this class, so they detect an outage by this flag instead of by type.
    fails_every_call = True


class RetriesExhaustedError(RuntimeError):
    """A collector run failed on every allowed attempt and will not be retried."""
