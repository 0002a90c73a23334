"""Pack several string columns into one to reduce row size in a sort or shuffle.

Each string column adds its own offset and padding to a row. These vary between rows, so for short,
low-cardinality values they take more space after compression than the values themselves.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATOR, _ESCAPE = "\x1f", "\x1b"
_NULL_MARKER = f"{_ESCAPE}n"
_ESCAPE_SEQUENCES = {_ESCAPE: f"{_ESCAPE}e", _SEPARATOR: f"{_ESCAPE}s"}


def pack_texts(columns: Sequence[str]) -> Column:
    """Encode columns as one string that `unpack_texts` decodes losslessly, including nulls."""
    parts = []
    for expr in columns:
        for char, escaped in _ESCAPE_SEQUENCES.items():
            expr = f"replace({expr}, '{char}', '{escaped}')"
        parts.append(f"coalesce({expr}, '{_NULL_MARKER}')")
    return F.expr(f"concat_ws('{_SEPARATOR}', {', '.join(parts)})")


def unpack_texts(packed_column: str, columns: Sequence[str]) -> dict[str, Column]:
    """Decode the output of `pack_texts` into the original columns, keyed by name."""
    unpacked = {}
    for position, name in enumerate(columns, start=1):
        prefix = f"substring_index({packed_column}, '{_SEPARATOR}', {position})"
        expr = (
            f"nullif(substring_index({prefix}, '{_SEPARATOR}', -1), '{_NULL_MARKER}')"
        )
        for char, escaped in reversed(_ESCAPE_SEQUENCES.items()):
            expr = f"replace({expr}, '{escaped}', '{char}')"
        unpacked[name] = F.expr(expr)
    return unpacked
