"""Select the data file in each download folder.

Downloads also contain drafts, backups, notes and question lists. These functions take a file
listing with `file_id`, `folder`, `file_name`, and either `size_bytes` or the full `file_text`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_CSV = "no_csv"


def is_csv() -> Column:
    return F.col("file_name").endswith(".csv")


def choose_files(files_df: DataFrame, hint: str) -> DataFrame:
    """Return one row per folder with its `candidates` count, the selected file and `chosen_by`.

    Candidates are non-hidden CSV files. The first whose lowercased name contains `hint` is
    selected ('hint'), falling back to the largest ('size'). A folder with no candidates is
    reported as 'no_csv', with null file columns.
    """
    if "size_bytes" not in files_df.columns:
        files_df = files_df.withColumn(
            "size_bytes", F.octet_length("file_text").cast("bigint")
        )
    is_candidate = is_csv() & ~F.col("file_name").startswith(".")
    matches_hint = F.lower("file_name").contains(hint)
    sort_key = F.struct(
        F.when(matches_hint, "hint").otherwise("size").alias("chosen_by"),
        F.when(matches_hint, 0).otherwise(-F.col("size_bytes")).alias("shortfall"),
        "file_name",
        "file_id",
        "size_bytes",
    )
    return (
        files_df.groupBy("folder")
        .agg(
            F.count_if(is_candidate).alias("candidates"),
            F.min(F.when(is_candidate, sort_key)).alias("choice"),
        )
        .selectExpr(
            "folder",
            "candidates",
            f"nvl(choice.chosen_by, '{NO_CSV}') AS chosen_by",
            "choice.file_id",
            "choice.file_name",
            "choice.size_bytes",
        )
    )
