"""Test streaming jobs with restarts, duplicates and late-arriving data."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from larder.plans import streams, streams_sql
from larder.runtime import create_small_df
from larder.sources.changes import UpsertTable
from larder.sources.schemas import SCHEMAS
from larder.sources.tables import read_table
from larder.streaming import jobs
from larder.streaming.sources import read_folder_stream
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "name, stop_after_writing",
    [
        ("stream_recipe_ratings", True),
        ("stream_product_prices", False),
        ("stream_user_profiles", False),
        ("stream_meal_plans", True),
        ("stream_daily_model_metrics", True),
    ],
)
def test_restart_causes_no_data_loss_or_duplicates(
    spark, small_data, results, monkeypatch, name, stop_after_writing
):
    job = getattr(streams, name)
    original_upsert = UpsertTable.upsert

    def fail_on_second_batch(table, batch_df, batch_id):
        if batch_id != 1 or stop_after_writing:
            original_upsert(table, batch_df, batch_id)
        if batch_id == 1 and table.name != "live_unserved_requests":
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(UpsertTable, "upsert", fail_on_second_batch)
        job(spark, small_data, results.folder)
    result_df = job(spark, small_data, results.folder)
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), small_data)


def test_appended_scores_recover_from_failure_between_write_and_commit(
    spark, small_data, results
):
    streams.stream_recipe_scoring(spark, small_data, results.folder)
    commits_dir = Path(results.folder, "progress", "live_recipe_scores", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()
    result_df = streams.stream_recipe_scoring(spark, small_data, results.folder)
    assert last_commit.exists()
    assert_matches_sql(result_df, streams_sql.STREAM_RECIPE_SCORING, small_data)


def test_user_profiles_handle_late_and_duplicate_saves_across_runs(
    spark, results, tmp_path
):
    input_dir = str(tmp_path / "inbox")

    def ingest_saves(*saves):
        rows = [
            (save_id, 1, datetime(2024, month, 1), budget, None, None, None, None, None)
            for save_id, month, budget in saves
        ]
        create_small_df(spark, rows, SCHEMAS["user_profiles"]).write.mode(
            "append"
        ).parquet(input_dir)
        stream = jobs.user_profiles(
            read_folder_stream(spark, "user_profiles", input_dir, 100), results
        )
        return stream.catch_up().select("save_id", "save_count", "max_budget").collect()

    assert ingest_saves((1, 6, 5.0), (1, 6, 5.0)) == [(1, 1, 5.0)]
    assert ingest_saves((1, 6, 5.0), (2, 3, 9.0)) == [(1, 2, 5.0)]
    assert ingest_saves((3, 6, None)) == [(3, 3, 50.0)]


def test_multi_file_table_is_replayed_in_place(spark, small_data, results, tmp_path):
    input_dir = str(tmp_path / "reviews")
    read_table(spark, small_data, "raw_interactions").repartition(6).write.parquet(
        input_dir
    )
    ratings_df = streams.stream_recipe_ratings(
        spark, {"raw_interactions": input_dir}, results.folder
    )
    assert not results.has("replay/raw_interactions")
    assert (
        len(list(Path(results.folder, "live_recipe_ratings").glob("batch_id=*"))) == 3
    )
    assert_matches_sql(ratings_df, streams_sql.STREAM_RECIPE_RATINGS, small_data)


def test_frozen_scale_persists_across_restarts(spark, small_data, results):
    streams.stream_recipe_scoring(spark, small_data, results.folder)
    rerun_df = streams.stream_recipe_scoring(
        spark, small_data, results.folder, frozen_on="2000-01-01"
    )
    assert len(list(results.versions(streams.FROZEN_SCALE))) == 1
    assert len(rerun_df.inputFiles()) > 1
    assert_matches_sql(rerun_df, streams_sql.STREAM_RECIPE_SCORING, small_data)
