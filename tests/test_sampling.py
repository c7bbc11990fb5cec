"""Tests for folds, samples, ranks and quantiles: exact sizes, randomness, and order and partition independence."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, row_number

from staycast.operators import ranking
from staycast.operators.sampling import spend_training_sets, survival_training_sets
from staycast.plans import labels_sql, sampling
from staycast.plans.labels import survival_rows
from staycast.session import session_settings
from staycast.sources.tables import create_small_df
from tests.helpers import collect_by_key, current_version_dir, run_sql, spearman

KEY_COLUMNS = ["acc_id", "week"]


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def to_sorted_records(pdf, columns):
    return sorted(pdf[columns].itertuples(index=False, name=None))


def assert_matches_labeled_rows(pdf, sql, input_dir, *value_cols):
    """Assert that ``pdf`` exactly matches the labeled rows from ``sql`` on the key and value columns."""
    assert to_sorted_records(pdf, [*KEY_COLUMNS, *value_cols]) == to_sorted_records(
        run_sql(sql, input_dir).to_pandas(), [*KEY_COLUMNS, *value_cols]
    )


def assert_balanced_folds(folds):
    sizes = np.bincount(folds, minlength=5)
    assert len(sizes) == 5 and np.ptp(sizes) <= 1


def read_output_rows(output_dir):
    return pd.read_parquet(current_version_dir(output_dir) / "rows")


def test_kfold_sizes_are_balanced(spark, folder):
    pdf = sampling.kfold(spark, folder).toPandas()
    assert_matches_labeled_rows(pdf, labels_sql.SPEND_LABELS, folder)
    assert_balanced_folds(pdf.fold)


def test_folds_depend_on_seed_and_are_uncorrelated_with_keys(spark, sample_dir):
    first_pdf, second_pdf = (
        sampling.kfold(spark, sample_dir, seed).orderBy(KEY_COLUMNS).toPandas()
        for seed in (42, 43)
    )
    assert (first_pdf.fold == second_pdf.fold).mean() == pytest.approx(0.2, abs=0.05)
    assert (
        abs(spearman(first_pdf, "fold", "acc_id")) < 0.1
        and abs(spearman(first_pdf, "fold", "week")) < 0.1
    )
    fold_diff_freqs = (first_pdf.fold.diff().dropna() % 5).value_counts(normalize=True)
    assert fold_diff_freqs.tolist() == pytest.approx([0.2] * 5, abs=0.05)


def test_stratified_folds_are_balanced_within_each_class(spark, folder):
    pdf = sampling.stratified_kfold(spark, folder).toPandas()
    assert_matches_labeled_rows(pdf, labels_sql.SURVIVAL_LABELS, folder, "bucket")
    for _, bucket_pdf in pdf.groupby("bucket"):
        assert_balanced_folds(bucket_pdf.fold)


def test_account_kfold_assigns_each_account_to_one_fold(spark, folder):
    pdf = sampling.account_kfold(spark, folder).toPandas()
    assert_matches_labeled_rows(pdf, labels_sql.SURVIVAL_LABELS, folder)
    assert (pdf.groupby("acc_id").fold.nunique() == 1).all()
    assert_balanced_folds(pdf.groupby("acc_id").fold.first())


def test_undersampling_reduces_each_class_to_minority_class_size(
    spark, folder, tmp_path
):
    pdf = sampling.balanced_undersample(spark, folder, str(tmp_path)).toPandas()
    assert_matches_labeled_rows(pdf, labels_sql.SURVIVAL_LABELS, folder, "bucket")
    minority_size = pdf.bucket.value_counts().min()
    assert (
        set(pdf.sample_size)
        == set(pdf.groupby("bucket").in_sample.sum())
        == {minority_size}
    )
    assert to_sorted_records(
        read_output_rows(tmp_path / "balanced_sample"), KEY_COLUMNS
    ) == to_sorted_records(pdf[pdf.in_sample], KEY_COLUMNS)


def test_bin_cap_is_applied_before_spend_cutoff(spark, folder, tmp_path):
    pdf = sampling.capped_bin_sample(spark, folder, str(tmp_path)).toPandas()
    assert_matches_labeled_rows(
        pdf, labels_sql.SPEND_LABELS, folder, "total_amount_spent"
    )
    assert (pdf.target_bin == np.rint(10 * pdf.total_amount_spent)).all()
    bins = pdf.groupby("target_bin").drawn
    assert (bins.sum() == bins.size().clip(upper=46)).all()
    assert (pdf.in_sample == (pdf.drawn & (pdf.total_amount_spent < 40))).all()
    assert (pdf.drawn & ~pdf.in_sample).any()
    assert to_sorted_records(
        read_output_rows(tmp_path / "capped_sample"), KEY_COLUMNS
    ) == to_sorted_records(pdf[pdf.in_sample], KEY_COLUMNS)


def test_survival_training_sets_are_balanced_without_validation_leakage(
    spark, folder, tmp_path
):
    pdf = sampling.survival_fold_training_sets(spark, folder, str(tmp_path)).toPandas()
    validation_pdf = pdf[pdf.row_role == "valid"]
    assert_matches_labeled_rows(
        validation_pdf, labels_sql.SURVIVAL_LABELS, folder, "bucket"
    )
    for _, bucket_pdf in validation_pdf.groupby("bucket"):
        assert_balanced_folds(bucket_pdf.fold)
    for fold in range(5):
        assert to_sorted_records(
            pdf[pdf.fold == fold], KEY_COLUMNS
        ) == to_sorted_records(validation_pdf, KEY_COLUMNS)
        candidates_pdf = pdf[(pdf.fold == fold) & (pdf.row_role != "valid")]
        assert set(
            (candidates_pdf.row_role == "train").groupby(candidates_pdf.bucket).sum()
        ) == {candidates_pdf.bucket.value_counts().min()}
    columns = ["fold", "row_role", *KEY_COLUMNS]
    assert to_sorted_records(
        read_output_rows(tmp_path / "survival_folds"), columns
    ) == to_sorted_records(pdf[pdf.row_role != "unused"], columns)


def test_spend_training_sets_are_capped_without_validation_leakage(
    spark, folder, tmp_path
):
    pdf = sampling.spend_fold_training_sets(spark, folder, str(tmp_path)).toPandas()
    validation_pdf = pdf[pdf.row_role == "valid"]
    candidates_pdf = pdf[pdf.row_role != "valid"]
    assert_matches_labeled_rows(
        validation_pdf, labels_sql.SPEND_LABELS, folder, "total_amount_spent"
    )
    assert_balanced_folds(validation_pdf.fold)
    assert (
        len(pdf) == 5 * len(validation_pdf)
        and not pdf.duplicated(["fold", *KEY_COLUMNS]).any()
    )
    bins = (candidates_pdf.row_role != "unused").groupby(
        [candidates_pdf.fold, candidates_pdf.target_bin]
    )
    assert (bins.sum() == bins.size().clip(upper=46)).all()
    sampled_pdf = candidates_pdf[candidates_pdf.row_role != "unused"]
    assert (
        (sampled_pdf.row_role == "train") == (sampled_pdf.total_amount_spent < 40)
    ).all()
    columns = ["fold", "row_role", *KEY_COLUMNS]
    expected_pdf = pdf[pdf.row_role.isin(["train", "valid"])]
    assert to_sorted_records(
        read_output_rows(tmp_path / "spend_folds"), columns
    ) == to_sorted_records(expected_pdf, columns)


@pytest.mark.parametrize("draw", [survival_training_sets, spend_training_sets])
def test_sampling_is_independent_of_row_order_and_partitioning(spark, draw):
    labels_df = spark.range(3_000).selectExpr(
        "id DIV 4 AS acc_id",
        "int(id % 4 + 1) AS week",
        "if(id % 3 = 0, 64, int(id % 7 * 7)) AS bucket",
        "if(id % 3 = 0, 0, id % 50 / 1) AS total_amount_spent",
    )
    expected = sorted(draw(labels_df).collect())
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert (
            sorted(draw(labels_df.orderBy(desc("week"), desc("acc_id"))).collect())
            == expected
        )


def test_account_grouped_training_sets_exclude_validation_accounts(spark, odd_dir):
    pdf = survival_training_sets(
        survival_rows(spark, odd_dir), whole_accounts=True
    ).toPandas()
    validation_flags = (pdf.row_role == "valid").groupby([pdf.fold, pdf.acc_id])
    assert (validation_flags.any() == validation_flags.all()).all() and (
        pdf.row_role == "train"
    ).any()


def test_random_rank_matches_row_number_over_full_group(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id % 5) AS class")
    ranked_df = ranking.with_random_rank(df, ["id"], ["class"], 7, "test")
    group_row_number = row_number().over(
        Window.partitionBy("class").orderBy(ranking.shuffle_key(["id"], 7, "test"))
    )
    assert (
        ranked_df.withColumn("expected", group_row_number - 1)
        .where("rank = expected")
        .count()
        == 30_000
    )


def test_exact_quantiles_match_numpy_across_slices(spark):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.normal(size=5_001),
        "ties": rng.poisson(0.7, 4_000) / 2,
        "pair": [1.0, 4.0],
        "one": [-2.0],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    probabilities = {"low": 0.0, "q1": 0.25, "odd": 0.6180339, "high": 1.0}
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        value_counts_df = ranking.sorted_value_counts(
            create_small_df(spark, rows, "name string, value double"), ["name"]
        )
    assert value_counts_df.select("slice").distinct().count() > 4
    actual = collect_by_key(
        ranking.exact_quantiles(value_counts_df, ["name"], probabilities), "name"
    )
    for name, group in groups.items():
        assert actual[name][1:] == pytest.approx(
            (len(group), *np.quantile(group, list(probabilities.values()))), abs=1e-12
        )


@pytest.mark.parametrize(
    "job", [sampling.survival_fold_training_sets, sampling.spend_fold_training_sets]
)
def test_empty_input_produces_empty_training_sets(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
