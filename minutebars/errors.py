"""Errors raised by the jobs."""


class VerificationError(RuntimeError):
    """Raised when written or registered data does not match the expected result."""


def verify_row_count(dataset_name: str, expected: int, actual: int) -> None:
    """Raise ``VerificationError`` if the actual row count differs from the expected count."""
    if expected != actual:
        raise VerificationError(
            f"{dataset_name} holds {actual} rows, expected {expected}"
        )
