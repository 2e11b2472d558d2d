"""Custom exceptions raised by the library."""


class FlockmartError(Exception):
    """Base class for all flockmart exceptions."""


class SchemaError(FlockmartError):
    """A table is missing a declared column, or a batch has a column not in the target table."""


class MissingTableError(FlockmartError):
    """A table was read before anything was written to it."""


class ConcurrentWriteError(FlockmartError):
    """Another writer modified a table before the current write was committed."""


class KeyViolationError(FlockmartError):
    """A batch was rejected because it contains null or duplicate keys."""

    def __init__(self, keys: list[str], null_key_rows: int, repeated_keys: int):
        super().__init__(
            f"key ({', '.join(keys)}) is not filled and unique: "
            f"{null_key_rows} rows have a null key and {repeated_keys} keys are repeated"
        )
        self.null_key_rows = null_key_rows
        self.repeated_keys = repeated_keys


class RepeatedKeyError(FlockmartError):
    """A merge was rejected because the target table contains duplicate keys."""

    def __init__(self, table: str, keys: list[str], repeated_keys: int):
        super().__init__(
            f"{table} holds {repeated_keys} keys ({', '.join(keys)}) more than once"
        )


class RuleViolationError(FlockmartError):
    """A load was rejected because source rows violate its column validation rules."""


class LoadError(FlockmartError):
    """A load failed on one table. Earlier tables are committed and later ones are unchanged."""

    def __init__(self, table: str, cause: Exception):
        super().__init__(f"the load stopped at {table}: {cause}")
        self.table = table
