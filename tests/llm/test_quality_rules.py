import re
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    frame,
    generate_overlapping_rows,
    get_executed_plan,
    generate_text,
    split_words,
)
from wagemart.llm.quality_rules import apply_quality_rules


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    dup_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    failed = len(words) < 20 or 100 * len(dup_positions) > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(dup_positions),
        failed,
    )


def test_base_metrics_match_brute_force(spark):
    rows = generate_overlapping_rows(3, 80, 25) + EDGE_CASE_ROWS
    rows += [(-9, "a " * 8), (-8, "a " * 9), (-7, "#<|\n\n#<|")]
    result = apply_quality_rules(frame(spark, rows)).collect()
    assert Counter(row[:7] for row in result) == Counter(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    )
    assert not any(row.kept for row in result if row.base_failed)


def test_removes_failing_lines_and_rejects_heavily_filtered_documents(spark):
    body = f"{generate_text(1, 40)}.\n\n{generate_text(2, 40)}"
    noise_by_rule = {
        "navigation": "Home | Products | About us | Contact",
        "boilerplate": "Copyright Example Ltd. All Rights Reserved.",
        "punctuation": "buy!!! now### cheap$$$.",
    }
    rows = [(i, f"{line}\n{body}") for i, line in enumerate(noise_by_rule.values())]
    long_menu = generate_text(3, 99).replace(" ", " | ")
    rows += [(3, f"a fragment\n{body}"), (4, body), (5, f"{long_menu}\n{body}")]

    result = sorted(apply_quality_rules(frame(spark, rows)).collect())
    assert [row.text for row in result] == [body] * 6
    expected_violations = [[rule] for rule in noise_by_rule] + [
        ["punctuation"],
        [],
        ["navigation"],
    ]
    assert [row.broken_rules for row in result] == expected_violations
    assert [row.kept for row in result] == [True] * 5 + [False]
    assert not result[5].base_failed


def test_plan_has_no_python_udf_or_shuffle(spark):
    result = apply_quality_rules(frame(spark, [(1, "text")]))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))


def test_empty_table(spark):
    assert apply_quality_rules(frame(spark, [])).collect() == []
