"""Test that the compact row encoding merges and loads use for shuffles and storage is lossless."""

from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tests.support import collect_rows
from wagemart.functions.packed_texts import pack_texts, unpack_texts


def test_pack_texts_round_trip_preserves_bytes(spark):
    # Synthetic edge cases, including the delimiter, escape sequences and invalid UTF-8.
    edge_cases = [
        None,
        b"",
        b"\x1f",
        b"\x1b",
        b"\x1bn",
        b"\x1bs",
        b"\x1bes",
        b"\xf0",
        "é;中".encode(),
    ]
    rows = [*product(edge_cases, repeat=3)]
    columns = ["a", "b", "c"]
    binary_df = spark.createDataFrame(rows, "a binary, b binary, c binary")
    string_df = binary_df.select(*[F.col(name).cast("string") for name in columns])
    packed_df = string_df.select(pack_texts(columns).alias("packed"))
    unpacked_cols = [
        column.cast("binary") for column in unpack_texts("packed", columns).values()
    ]
    assert collect_rows(packed_df.select(*unpacked_cols)) == rows
