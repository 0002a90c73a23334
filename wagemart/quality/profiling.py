"""Profile text columns before modelling them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.functions.text import strip


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: nulls, blanks, padding, exact cardinality, mode and max length.

    All columns are profiled in a single scan. Values are compared after stripping whitespace, and
    ties for the most frequent value are broken by ascending code point order.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.unpivot([], string_cols, "column_name", "raw").withColumn(
        "value", strip("raw")
    )
    value_stats = unpivoted.groupBy("column_name", "value").agg(
        F.expr("count(*) AS occurrences"),
        F.expr("count_if(octet_length(raw) > octet_length(value)) AS padded"),
        F.expr("max(length(raw)) AS longest"),
    )
    # Add placeholders so that every column gets an output row, even if the input is empty.
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(string_cols)).alias("column_name"),
        F.col("id").alias("occurrences"),
    )
    return (
        value_stats.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(value IS NULL, occurrences, 0)) AS null_rows"),
            F.expr("sum(if(value = '', occurrences, 0)) AS blank_rows"),
            F.expr("sum(if(value <> '', padded, 0)) AS padded_rows"),
            F.expr("count(value) AS distinct_values"),
            F.expr(
                "min(if(value IS NULL, NULL, struct(-occurrences, value))).value AS top_value"
            ),
            F.expr("max(if(value IS NULL, 0, occurrences)) AS top_rows"),
            F.expr("bigint(max(longest)) AS max_length"),
        )
    )
