"""Integration tests for the corpus jobs and pipeline."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, TOKENIZER_DIR, frame, generate_text
from wagemart.llm import jobs
from wagemart.llm.__main__ import main
from wagemart.llm.documents import read_table
from wagemart.llm.staging import stage_table
from wagemart.llm.statements import read_statement
from wagemart.llm.tokenizer import DEFAULT_TOKENIZER

FOOTER = "Follow us for more stories like this."
BENCHMARK_ITEM = generate_text(77, 30)


@pytest.mark.parametrize("job", [jobs.line_dedup, jobs.substring_dedup])
def test_job_matches_reference_sql(spark, sample_folder, job):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_folder}/documents.parquet").create_view("documents")
    expected = conn.sql(read_statement(job.__name__))
    result = job(spark, sample_folder)
    assert result.columns == expected.columns
    assert sorted(result.collect()) == sorted(expected.fetchall())


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(
    spark, sample_folder
):
    labels = read_table(spark, sample_folder, "labels")
    held_out = jobs.toxicity_scores(spark, sample_folder).where("held_out")
    rows = held_out.join(labels, "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.8
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.02


def test_quality_verdicts_agree_with_labels(spark, sample_folder):
    labels = read_table(spark, sample_folder, "labels")
    verdicts = jobs.quality_verdicts(spark, sample_folder)
    labeled_verdicts = verdicts.where("NOT base_failed").join(labels, "doc_id")
    assert (
        np.mean([row.kept == row.quality for row in labeled_verdicts.collect()]) >= 0.98
    )


def test_cli_writes_job_output(spark, corpus_folder, tmp_path):
    main(["quality_verdicts", corpus_folder, str(tmp_path / "result")])
    assert pq.read_table(tmp_path / "result")["kept"].to_pylist() == [True] * 32


@pytest.fixture(scope="module")
def corpus_folder(tmp_path_factory):
    texts = {i: generate_text(i, 150) for i in range(30)}
    # Synthetic toxic examples.
    texts.update({i: f"{texts[i]} you stupid idiot, worthless scum" for i in range(5)})
    texts.update({i: f"{texts[i]}\n{FOOTER}" for i in (4, 5, 6, 7)})
    texts.update(
        {
            30: texts[10].replace(" ", "  "),
            31: f"{generate_text(31, 50)} {BENCHMARK_ITEM.upper()}",
        }
    )

    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": {"doc_id": list(texts), "text": list(texts.values())},
        "labels": {"doc_id": range(20), "toxic": [int(i < 5) for i in range(20)]},
        "benchmark": {"item_id": [1, None], "text": [BENCHMARK_ITEM, None]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def test_stages_drop_expected_documents_and_preserve_schema(spark, corpus_folder):
    docs = frame(
        spark, read_table(spark, corpus_folder, "documents").collect() + EDGE_CASE_ROWS
    )
    input_dtypes, dropped_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        input_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        docs = stage_table(stage(spark, docs, corpus_folder), name)
        dropped_ids.append(
            input_ids - {row.doc_id for row in docs.select("doc_id").collect()}
        )
        if name == "line_dedup":
            assert [
                row.doc_id for row in docs.where(docs.text.contains(FOOTER)).collect()
            ] == [7]
            assert docs.where(
                "NOT n_chars <=> length(text) OR score != 'extra'"
            ).isEmpty()
    assert dropped_ids == [{0, 1, 2, 3, 4}, {None}, {-5, -4, 30}, {31}, set()]


def test_run_packs_cleaned_texts(spark, corpus_folder):
    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, corpus_folder).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    decode = Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_TOKENIZER)).decode
    expected = {
        i: generate_text(i, 150) + f"\n{FOOTER}" * (i == 7) for i in range(5, 30)
    }
    assert {
        doc_id: decode(tokens[:-1]) for doc_id, tokens in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_table(spark, corpus_folder, name, stage):
    assert stage(spark, frame(spark, []), corpus_folder).collect() == []
