import random
import re
from collections import defaultdict

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    expected_texts_by_id,
    frame,
    get_executed_plan,
    generate_text,
)
from wagemart.llm.line_dedup import LineIndex, dedup_lines, hash_lines

FOOTER = "This footer is on Every page."


def brute_force_dedup_lines(texts):
    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for key in map(normalize, text.split("\n")):
            if len(key) >= 20:
                doc_ids_by_line[key].add(doc_id)

    def should_keep(doc_id, line):
        return len(doc_ids_by_line[normalize(line)]) < 3 or doc_id == max(
            doc_ids_by_line[normalize(line)]
        )

    for doc_id, text in texts.items():
        lines = text.split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_dedup_matches_brute_force(spark):
    rng = random.Random(1)
    edge_cases = [FOOTER, f"\t{FOOTER.upper()} \r", "\xa0" + FOOTER]
    edge_cases += ["", "é" * 19, "é" * 20, "É" * 20]
    line_pool = edge_cases * 3 + [generate_text(seed, 6) for seed in range(120)]
    rows = [
        (i, "\n".join(rng.choices(line_pool, k=rng.randint(1, 6)))) for i in range(100)
    ]
    rows += [(doc_id, "twice in each of two documents\n" * 2) for doc_id in (200, 201)]
    rows += EDGE_CASE_ROWS

    result = dedup_lines(frame(spark, rows), batches=5).drop("original")
    assert sorted(result.collect()) == list(
        brute_force_dedup_lines(expected_texts_by_id(rows))
    )


def test_index_compacts_runs_and_stores_known_common_line_once(spark, tmp_path):
    def create_batch(batch_id):
        doc_ids = range(100 - 3 * batch_id, 103 - 3 * batch_id)
        return hash_lines(
            frame(spark, {i: f"{FOOTER}\n{generate_text(i, 8)}" for i in doc_ids})
        )

    index = LineIndex(spark, str(tmp_path), compact_every=2)
    for batch_id in (0, 1, 2, 2):
        index.add(f"day {batch_id}", create_batch(batch_id))

    reopened = LineIndex(spark, str(tmp_path))
    assert reopened.levels.levels() == [1, 0]
    assert reopened.levels.unused_paths() == []
    assert [run.count() for run in reopened.levels.runs()] == [7, 3]
    common_lines = reopened.common_among(create_batch(2).select("line_hash").distinct())
    assert (
        get_executed_plan(common_lines).count("Exchange")
        <= 2
        == get_executed_plan(common_lines).count("Bucketed: true")
    )
    assert [row.keeper for row in common_lines.collect()] == [102]


def test_empty_table(spark):
    assert dedup_lines(frame(spark, [])).collect() == []
