"""Test the outputs, idempotency and failure recovery of the batch sentiment jobs."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from starsift import FREQUENCY, PRESENCE, TableStore, load_model, save_model, train
from starsift.jobs import models
from starsift.jobs.frequency import run_frequency_job
from starsift.jobs.landing import load_report, load_staged_files, run_landing_job
from starsift.jobs.presence import STAGES, PresenceJob, run_presence_job
from starsift.plans import batch_jobs_sql, classifiers_sql, loading_sql, words_sql
from starsift.plans.inputs import get_review_paths
from starsift.sources.store import MissingTableError, Replace
from starsift.sources.tables import MissingColumnError, read_table, table_path
from tests import awkward
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    stop_at_commit,
    write_parquet_file,
)

# Synthetic test data.
REVIEWS_WITHOUT_IDS = [(0, "bad"), (4, "good"), (4, "good"), (2, "so so")]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_presence_job_persists_every_stage_and_is_idempotent(
    spark, awkward_folder, output
):
    for _ in range(2):
        run_presence_job(spark, *get_review_paths(awkward_folder), output)
    store = TableStore(spark, output)
    priors_sql = f"""
        SELECT * EXCLUDE profile FROM ({classifiers_sql.CLASS_PRIORS}) WHERE profile = 'presence'"""
    scores_sql = (
        f"SELECT * EXCLUDE predicted_score FROM ({classifiers_sql.PRESENCE_SCORES})"
    )
    for df, query in (
        (store.read("priors"), priors_sql),
        (store.read("class_word_totals"), classifiers_sql.CLASS_WORD_TOTALS),
        (store.read("vocabulary_size"), classifiers_sql.VOCABULARY_SIZE),
        (
            store.read("word_likelihoods").drop("word_count"),
            classifiers_sql.WORD_LIKELIHOODS,
        ),
        (store.read("scores"), scores_sql),
        (store.read("predictions"), batch_jobs_sql.PRESENCE_PREDICTED_LABELS),
        (spark.table("train_words"), words_sql.WORD_OCCURRENCES),
        (spark.table("train_bag_of_words"), words_sql.BAG_OF_WORDS),
    ):
        assert_matches_sql(df, awkward_folder, query)
    assert spark.table("test_reviews").columns == ["review_id", "review_text", "score"]


@pytest.mark.parametrize("finished", range(len(STAGES)))
def test_interrupted_job_resumes_from_failed_stage(
    spark, awkward_folder, output, finished
):
    paths = (*get_review_paths(awkward_folder), output)
    with stop_at_commit(finished + 1), pytest.raises(Stopped):
        PresenceJob(spark, *paths).run()
    resumed_job = PresenceJob(spark, *paths)
    assert resumed_job.run(resume=True) == list(STAGES[finished:])
    assert_matches_sql(
        resumed_job.predictions(),
        awkward_folder,
        batch_jobs_sql.PRESENCE_PREDICTED_LABELS,
    )


def test_resume_rebuilds_stale_stages_when_inputs_or_profile_change(
    spark, tmp_path, output
):
    train_path = write_parquet_file(
        tmp_path / "train.parquet", [(1, 0, "bad"), (2, 4, "good")]
    )
    test_path = write_parquet_file(tmp_path / "test.parquet", [(7, 0, "bad")])

    def resume_job(profile=PRESENCE):
        job = PresenceJob(spark, train_path, test_path, output, profile)
        return job.run(resume=True), [tuple(row) for row in job.predictions().collect()]

    assert resume_job() == (list(STAGES), [(7, 0, 0)])
    assert resume_job() == ([], [(7, 0, 0)])
    write_parquet_file(Path(test_path), [(8, 0, "very good")])
    assert resume_job() == (["scores", "predictions"], [(8, 0, 4)])
    write_parquet_file(Path(train_path), [(1, 0, "very good"), (2, 4, "bad")])
    assert resume_job() == (list(STAGES), [(8, 0, 0)])
    assert resume_job(replace(PRESENCE, unseen_probability=1.0)) == (
        list(STAGES),
        [(8, 0, 4)],
    )


@pytest.mark.parametrize("job", [run_presence_job, run_frequency_job])
def test_job_requires_only_label_and_text_columns(spark, tmp_path, output, job):
    path = write_parquet_file(
        tmp_path / "reviews.parquet", REVIEWS_WITHOUT_IDS, "label bigint, text string"
    )
    assert_same_rows(job(spark, path, path, output), [(3, 100.0)])
    unlabelled_path = write_parquet_file(
        tmp_path / "other.parquet", REVIEWS_WITHOUT_IDS, "stars int, text string"
    )
    with pytest.raises(MissingColumnError, match="label"):
        job(spark, path, unlabelled_path, output)


def test_frequency_job_is_idempotent(spark, awkward_folder, output):
    for _ in range(2):
        run_frequency_job(spark, *get_review_paths(awkward_folder), output)
    store = TableStore(spark, output)
    assert store.read("landing_test").dtypes == [("data", "variant")]
    assert store.read("landing_test").count() == len(awkward.tables()["review_test"])
    assert_matches_sql(
        store.read("combined"), awkward_folder, loading_sql.COMBINED_REVIEWS
    )


def test_landing_job_quarantines_invalid_records_with_reason(
    spark, awkward_folder, output
):
    for _ in range(2):
        predictions_df = run_landing_job(
            spark, table_path(awkward_folder, "review_landing"), output
        )
    assert_matches_sql(
        predictions_df, awkward_folder, batch_jobs_sql.RECORD_PREDICTIONS
    )
    store = TableStore(spark, output)
    store.require(*models.MODEL_TABLES)
    rejected_sql = f"""
        SELECT DISTINCT record_id, data, status FROM ({loading_sql.EXTRACTED_RECORDS})
        JOIN review_landing USING (record_id) WHERE status != 'ok'"""
    quarantine_df = store.read("quarantine").select("record_id", "data", "status")
    assert_matches_sql(quarantine_df, awkward_folder, rejected_sql)


def test_interrupted_load_skips_committed_files_on_retry(spark, awkward_folder, output):
    staged_df = read_table(spark, awkward_folder, "review_landing")
    with stop_at_commit(2), pytest.raises(Stopped):
        load_staged_files(TableStore(spark, output), staged_df, files_per_commit=2)
    store = TableStore(spark, output)
    assert store.read("loaded_files").count() == 2
    assert load_staged_files(store, staged_df) == 4
    assert load_staged_files(store, staged_df) == 0
    assert_matches_sql(load_report(store), awkward_folder, loading_sql.LOADED_FILES)
    assert_same_rows(store.read("landing"), set(awkward.tables()["review_landing"]))


def test_model_round_trip_preserves_profile_and_scores(spark, store):
    reviews_df = create_df(spark, awkward.tables()["review_train"], "review_train")
    profile = replace(
        FREQUENCY, stopwords=("it's",), unseen_probability=1e-3, word_pairs=True
    )
    trained_model = train(reviews_df, profile, by=["venue_id"])
    save_model(trained_model, store)
    loaded_model = load_model(TableStore(spark, store.root.path))
    assert (loaded_model.profile, loaded_model.by) == (profile, ("venue_id",))
    assert_same_rows(
        loaded_model.predict(reviews_df), trained_model.predict(reviews_df)
    )


def test_scoring_requires_only_text_and_overwrites_output(spark, tmp_path, output):
    model_path = str(tmp_path / "model")
    train_path = write_parquet_file(
        tmp_path / "train.parquet", REVIEWS_WITHOUT_IDS, "label int, text string"
    )
    models.train_model(spark, train_path, model_path)
    for text, expected_label in (("good", 4), ("bad", 0)):
        path = write_parquet_file(
            tmp_path / f"{text}.parquet", [(text,)], "text string"
        )
        scored_df = models.score_reviews(spark, model_path, path, output)
        assert_same_rows(
            scored_df.select("review_id", "predicted_score"), [(1, expected_label)]
        )


def test_load_model_error_names_missing_table(spark, store):
    store.commit(*(Replace(table, spark.range(1)) for table in models.MODEL_TABLES[:2]))
    with pytest.raises(MissingTableError, match="vocabulary_size"):
        load_model(store)


def test_load_model_rejects_copy_without_data_files(spark, store, tmp_path):
    store.commit(*(Replace(table, spark.range(1)) for table in models.MODEL_TABLES))
    shutil.copytree(f"{store.root.path}/_commits", tmp_path / "copy" / "_commits")
    with pytest.raises(MissingTableError, match="lost its files"):
        load_model(TableStore(spark, str(tmp_path / "copy")))
