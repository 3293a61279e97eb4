"""Test the shuffle cost of updating open journeys."""

from tests.support import assert_rows, make_uniform_inputs, count_rows_shuffled
from touchline.streaming.journeys import OPEN_JOURNEYS, track_open_journeys
from touchline.streaming.runner import Landing


def test_input_batch_is_shuffled_once(spark, warehouse, tmp_path):
    inputs = make_uniform_inputs(spark, 10, 500)
    landing_zones = [Landing(warehouse.folder(name)) for name in ("visits", "orders")]
    inputs.sessions.write.parquet(landing_zones[0].folder)
    inputs.conversions.where("user_id = 'u0'").write.parquet(landing_zones[1].folder)
    assert (
        count_rows_shuffled(
            spark, tmp_path, lambda: track_open_journeys(warehouse, *landing_zones)
        )
        < 6_000
    )
    open_journeys = (
        warehouse.table(OPEN_JOURNEYS).read().select("user_id", "open_sessions")
    )
    assert_rows(open_journeys, [(f"u{i}", 500) for i in range(1, 10)])
