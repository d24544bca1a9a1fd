"""Customer pairs are joined to raw profiles; derived columns are computed after the joins."""

import re

from basketspace.plans.distances import compare_distances


def test_derived_coordinates_are_not_shuffled(spark, data_dirs, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    compare_distances(session, data_dirs["odd"]).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    shuffled_columns = set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))
    assert shuffled_columns == {"pair_id", "id_a", "id_b", "vec_a", "vec_b"}
