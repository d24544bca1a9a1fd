"""The neighbour search shuffles raw profiles, which compress well, not derived coordinates."""

from basketspace.operators import neighbours
from basketspace.plans.context import JobContext
from basketspace.plans.neighbours import approx_mahalanobis_neighbours
from basketspace.settings import DEFAULTS
from basketspace.sources.workspace import materialize


def test_index_and_probes_store_raw_profiles(spark, data_dirs, monkeypatch):
    stored_vectors = set()

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "vec" in materialized_df.columns:
            stored_vectors.update(tuple(row.vec) for row in materialized_df.collect())
        return materialized_df

    monkeypatch.setattr(neighbours, "materialize", materialize_spy)
    monkeypatch.setattr(neighbours, "CROWDED", 300)
    monkeypatch.setattr(neighbours, "CELL_SIZE", 60)
    result_df = approx_mahalanobis_neighbours(spark, data_dirs["small"])
    profiles = JobContext(spark, data_dirs["small"], DEFAULTS).profiles.points.collect()
    assert stored_vectors == {tuple(row.vec) for row in profiles}
    assert dict(result_df.groupBy("user_id").count().collect()) == {
        row.user_id: 10 for row in profiles
    }
