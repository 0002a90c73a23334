from pyspark.sql import functions as F

from tests.support import FAIL_ON_BROADCAST_CONF, collect_rows, create_isolated_session
from wagemart.llm.skew import SaltedGroups
from wagemart.llm.staging import stage_table


def test_rows_exploded_from_a_small_table_are_not_broadcast(spark):
    staged_df = stage_table(
        create_isolated_session(spark, FAIL_ON_BROADCAST_CONF).range(50), "ids"
    )
    exploded_df = staged_df.selectExpr(
        "id AS doc_id", "explode(sequence(1, 20)) AS cell"
    )
    groups = SaltedGroups(exploded_df, ["cell"])
    result = groups.join_back(groups.summarise(population=F.count("*")))
    assert sorted(collect_rows(result)) == [
        (cell, i, 50) for cell in range(1, 21) for i in range(50)
    ]
