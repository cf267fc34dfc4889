"""Tests that rescoring reuses results and avoids unnecessary computation, using synthetic data."""

from threading import Barrier
from unittest import mock

from regulars.ingest.upserts import UpsertTable
from regulars.plans.retention import jobs
from regulars.sources.outputs import Output
from tests.helpers import NO_BROADCASTS, configured


def test_rescore_runs_upsert_and_fit_concurrently_and_reuses_analysis(
    spark, monkeypatch
):
    barrier = Barrier(2, timeout=20)
    mock_models = mock.Mock()
    mock_models.ensure.side_effect = lambda *_: barrier.wait()
    monkeypatch.setattr(jobs, "order_upsert", lambda *_: barrier.wait())
    monkeypatch.setattr(jobs, "SavedModels", mock_models)
    monkeypatch.setattr(jobs, "Output", mock.Mock())
    jobs.saved_model_rescore(spark, "data", "output")
    assert (
        mock_models.load.return_value.score.call_args.args[0]
        is mock_models.ensure.call_args.args[0]
    )


def test_merging_changes_into_snapshot_avoids_sort_merge_join(spark, tmp_path, capsys):
    table = UpsertTable(Output(spark, str(tmp_path / "table")), "id")
    table.start_from(spark.range(3))
    changes_df = spark.range(2, 4).selectExpr(
        "id", "id AS source_line", "'inserted' AS change"
    )
    table.apply(changes_df, {"drop": 3})
    with configured(spark, NO_BROADCASTS):
        merged_df = table.read().select("id", "change")
        merged_df.explain()
        assert dict(merged_df.collect()) == {
            0: "kept",
            1: "kept",
            2: "updated",
            3: "inserted",
        }
    assert "SortMergeJoin" not in capsys.readouterr().out
