"""Exceptions raised by the jobs."""


class InputError(ValueError):
    """The input data is invalid, so retrying with the same data will not help."""


class EmptyInputError(InputError):
    """The input contains no rows."""


class MissingColumnsError(InputError):
    """Required columns are missing."""

    def __init__(self, columns: list[str]):
        super().__init__(f"required columns are absent: {', '.join(columns)}")
        self.columns = columns


class DuplicateHeaderError(InputError):
    """Multiple headers normalize to the same column name."""

    def __init__(self, names: list[str]):
        super().__init__(
            f"several headers give the column name: {', '.join(map(repr, names))}"
        )
        self.names = names


class MalformedFeedError(InputError):
    """A delivery has a line with more cells than its header, or files with different headers."""


class ColumnTypeError(InputError):
    """An incoming column's type does not match the target table's schema."""


class QualityGateError(InputError):
    """A load's quality score is below the required threshold."""

    def __init__(self, counters: dict, min_score: float):
        super().__init__(
            f"quality score {counters['quality_score']:.2f} is below {min_score:g}: {counters}"
        )
        self.counters = counters


class TooManyValuesError(InputError):
    """Cardinality is too high to turn the values into columns, partitions or model features."""
