from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from series_lake.execution import materialize_as_table, get_checkpoint_dir
from series_lake.llm.batches import small_batches
from series_lake.llm.queries import DOCUMENTS_SCHEMA
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)

COLUMNS = [field.split()[0] for field in DOCUMENTS_SCHEMA.split(",")]


def test_each_stage_consumes_previous_stage_output(spark):
    boilerplate = prose(100, 36)
    long_line = prose(101, 3000, 3000)
    rows = [(i, prose(i, 120), "en", "ab"[i % 2]) for i in range(30)]
    rows += [(30, "too short"), (31, " | ".join(split_words(prose(31, 100))))]
    rows += [
        (32, f"{prose(32, 60)}\n{boilerplate}"),
        (33, f"{boilerplate}\n{prose(33, 60)}"),
        (34, rows[0][1]),
    ]
    rows += [(35, long_line), (36, f"{long_line} more")]

    docs, stage_outputs = documents(spark, rows), []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_as_table(stage(spark, docs, ""), name)
        stage_outputs.append(docs.collect())
    filtered, trimmed, deduplicated, mixed, packed = stage_outputs

    assert {row.doc_id for row in filtered} == set(range(37)) - {30, 31}
    assert {row.doc_id: row.text for row in set(trimmed) - set(filtered)} == {
        33: prose(33, 60)
    }
    assert {row.doc_id for row in filtered} - {row.doc_id for row in trimmed} == {34}
    assert [row.doc_id for row in set(trimmed) - set(deduplicated)] == [36]
    n_words = [
        sum(len(split_words(row.text)) for row in output)
        for output in (deduplicated, mixed)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], abs=2)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        list(row.asDict()) == COLUMNS and row.n_chars == len(row.text)
        for output in stage_outputs[:-1]
        for row in output
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, stage):
    result = stage(
        spark, with_conflicting_columns(documents(spark, make_edge_case_rows())), ""
    )
    assert name == "best_fit_packing" or result.columns == COLUMNS
    assert {None, 5, 8, 9} <= {row.doc_id for row in result.collect()}


@pytest.mark.parametrize(
    "name", ["quality_rules", "simhash_near_dedup", "best_fit_packing"]
)
def test_stage_limits_arrow_batch_size_and_restores_session_conf(spark, name):
    def reject_large_batches(batches):
        for batch in batches:
            if batch.nbytes > 4 << 20:
                raise ValueError(f"A batch of {batch.nbytes} bytes")
            yield batch.drop_columns("padding")

    docs = documents(spark, [(i, prose(i, 60)) for i in range(100)]).coalesce(1)
    padded_df = docs.selectExpr("*", "repeat('x', 100000) AS padding")
    original_conf = spark.conf.getAll
    dict(corpus_pipeline.STAGES)[name](
        spark, padded_df.mapInArrow(reject_large_batches, DOCUMENTS_SCHEMA), ""
    )
    assert spark.conf.getAll == original_conf


def test_small_batches_preserves_configured_batch_limit(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxBytesPerBatch", "1000")
    original_conf = spark.conf.getAll
    with small_batches(spark):
        assert spark.conf.getAll == original_conf
    assert spark.conf.getAll == original_conf


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    started_stages = []
    failing_predicates = ["assert_true(doc_id < 4) IS NULL"]

    def first_stage(spark, docs, data_dir):
        started_stages.append("first")
        return materialize_as_table(docs.filter("doc_id > 0"), "kept")

    def second_stage(spark, docs, data_dir):
        started_stages.append("second")
        return materialize_as_table(docs, "kept").filter(
            failing_predicates.pop() if failing_predicates else "doc_id > 1"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    documents(spark, [(i, "text") for i in range(5)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    argv = [str(tmp_path), str(tmp_path / "out")]
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)

    assert started_stages == ["first", "second", "second"]
    assert capsys.readouterr().out == "first: 4 rows\nsecond: 3 rows\n"
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before


def test_run_on_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
