"""End-to-end job tests: settings, published tables, warnings, reruns and the command line."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from basketspace.__main__ import find_jobs
from basketspace.plans import (
    atlas,
    distances,
    features,
    features_sql,
    loading,
    loading_sql,
    neighbours,
    quality,
    segments,
    uploads,
)
from basketspace.settings import DEFAULT_FEATURES, Settings
from basketspace.sources.tables import read_table
from tests import brute_force as brute
from tests import shops
from tests.comparing import assert_same_rows, run_sql


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


@pytest.mark.parametrize(
    "wrong",
    [
        {"features": ["shoe_size"]},
        {"metrics": []},
        {"clusters": 0},
        {"tsne": {"perplexity": 0}},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings.from_mapping(wrong)


def test_customer_features_match_hand_computed_values(spark, data_dirs):
    settings = Settings(features=("category_spread", *DEFAULT_FEATURES))
    features_df = features.customer_features(spark, data_dirs["odd"], settings)
    # The second order and the apple product are both duplicated, so 7 order lines fan out to 14.
    expected = (1, 3, 3, 14 / 3, 8 / 14, 15.25, 10 / 14, 1, 1, 1, 0, 4)
    assert tuple(features_df.where("user_id = 1").first()) == pytest.approx(expected)


def test_metrics_and_regularisation_are_configurable(spark, data_dirs):
    settings = Settings(
        features=("total_orders",), metrics=("mahalanobis",), regularize=False
    )
    result_df = distances.compare_distances(spark, data_dirs["odd"], settings)
    stddev = brute.profiles(data_dirs["odd"]).total_orders.std()
    assert result_df.columns == ["pair_id", "id_a", "id_b", "mahalanobis"]
    assert result_df.where("id_a = 1 and id_b = -2").first()[3] == pytest.approx(
        1 / stddev
    )


def test_rerun_overwrites_published_tables(spark, data_dirs, tmp_path):
    for dataset in ("lonely", "odd"):
        loading.basket_lines(
            spark, data_dirs[dataset], Settings(output_dir=str(tmp_path))
        )
    expected = run_sql(data_dirs["odd"], loading_sql.BASKET_LINES)
    assert_same_rows(pq.read_table(tmp_path / "basket_lines"), expected)
    assert pq.read_table(tmp_path / "filter_audit")["rows_after"].to_pylist() == [
        len(expected)
    ]


@pytest.mark.filterwarnings("error::basketspace.operators.health.DataQualityWarning")
def test_healthy_data_does_not_warn(spark, data_dirs):
    report_df = quality.health_report(
        spark, data_dirs["lonely"], Settings(min_departments=1)
    )
    assert [row.passed for row in report_df.collect()] == [True] * 7


def test_feature_refresh_is_idempotent(spark, data_dirs, tmp_path):
    settings = Settings(output_dir=str(tmp_path))
    expected = run_sql(data_dirs["odd"], features_sql.REFRESHED_FEATURES)
    features.refresh_customer_features(spark, data_dirs["odd"], settings)
    # Remove the latest batch's _SUCCESS marker to simulate an interrupted write.
    max(tmp_path.glob("feature_store/features/*/_SUCCESS")).unlink()
    resumed_df = features.refresh_customer_features(spark, data_dirs["odd"], settings)
    assert_same_rows(resumed_df.toArrow(), expected)
    files_before_rerun = list_part_files(tmp_path)
    rerun_df = features.refresh_customer_features(spark, data_dirs["odd"], settings)
    assert_same_rows(rerun_df.toArrow(), expected)
    assert list_part_files(tmp_path) == files_before_rerun


@pytest.mark.parametrize("label", ["train", "prior"])
def test_refresh_with_new_orders_matches_full_recomputation(spark, tmp_path, label):
    shop = shops.odd()
    settings = Settings(output_dir=str(tmp_path / "output"))
    features.refresh_customer_features(
        spark, shops.write(shop, tmp_path / "data"), settings
    )
    new_data = shops.tables(
        grocery_orders=[(900, 55, label, 1, 0, 9, None), (901, 1, label, 5, 0, 9, 3.0)],
        order_lines=[(900, 10, 1, 0, None), (901, 15, 1, 1, None)],
    )
    updated_shop = {
        name: pa.concat_tables([table, new_data[name]]) for name, table in shop.items()
    }
    data_dir = shops.write(updated_shop, tmp_path / "data")
    result = features.refresh_customer_features(spark, data_dir, settings).toArrow()
    assert_same_rows(result, run_sql(data_dir, features_sql.REFRESHED_FEATURES))
    files_before_rerun = list_part_files(tmp_path / "output")
    features.refresh_customer_features(
        spark, shops.write(updated_shop, tmp_path / "again"), settings
    )
    assert list_part_files(tmp_path / "output") == files_before_rerun


def test_unsampled_customers_are_assigned_to_nearest_saved_centroid(spark, data_dirs):
    result = segments.sample_model_scoring(
        spark, data_dirs["small"], Settings(sample_size=200)
    )
    result = result.toPandas().set_index("user_id").sort_index()
    raw_features = brute.features(data_dirs["small"])
    vectors = raw_features.fillna(raw_features[result.in_sample].mean())
    centroids = vectors[result.in_sample].groupby(result.cluster).mean()
    centroid_distances = brute.distances(vectors, "euclidean", centroids)
    assert result.in_sample.sum() == 200
    assert (result.cluster == centroid_distances.argmin(axis=1))[
        ~result.in_sample
    ].all()
    assert_allclose(
        result.distance,
        centroid_distances[np.arange(len(result)), result.cluster],
        atol=1e-9,
    )


def test_extract_segments_match_full_dataset_clustering(spark, data_dirs):
    extract_df = atlas.atlas_extract(
        spark, data_dirs["small"], Settings(extract_size=50)
    )
    all_segments_df = segments.kmeans_segments(spark, data_dirs["small"])
    assert extract_df.join(all_segments_df, ["user_id", "cluster"]).count() == 50


def test_uploads_are_partitioned_and_processed_independently(spark, tmp_path):
    shop = shops.odd()
    output_dir = tmp_path / "output"
    uploads.segment_uploads(
        spark, shops.write(shop, tmp_path / "all"), Settings(str(output_dir))
    )
    reasons = (
        pq.read_table(output_dir / "unusable_rows")
        .to_pandas()
        .reason.value_counts()
        .to_dict()
    )
    assert reasons == {
        "not_finite": 6,
        "other_length": 3,
        "null_vector": 1,
        "empty_vector": 1,
    }

    all_uploads = shop["customer_uploads"]
    shop["customer_uploads"] = all_uploads.filter(
        all_uploads["upload_id"].to_numpy() == 5
    )
    isolated_df = uploads.segment_uploads(
        spark, shops.write(shop, tmp_path / "one")
    ).drop("upload_id")
    published_df = spark.read.parquet(
        str(output_dir / "upload_atlases" / "upload_id=5")
    )
    assert_same_rows(published_df.toArrow(), isolated_df.toArrow())


@pytest.mark.parametrize(
    "job",
    [
        segments.mahalanobis_segments,
        segments.cosine_segments,
        atlas.tsne_atlas,
        neighbours.approx_mahalanobis_neighbours,
        neighbours.approx_jaccard_neighbours,
    ],
)
def test_row_order_and_partitioning_do_not_change_seeded_results(
    spark, data_dirs, tmp_path, job
):
    rng = np.random.default_rng(1)
    shop = shops.read(data_dirs["medium"])
    shuffled = {
        name: table.take(rng.permutation(len(table))) for name, table in shop.items()
    }
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 13)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 333)
    result = job(session, shops.write(shuffled, tmp_path)).toArrow()
    assert_same_rows(result, job(spark, data_dirs["medium"]).toArrow())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in find_jobs() if f"`{name}`" not in readme] == []
