"""Test how request packing is distributed across tasks, using a fake service and access key."""

from pyspark.sql import functions as F

from tests.support import make_uniform_inputs, collect_rows, settings
from touchline.operators.journeys import build_journeys
from touchline.operators.skew import SMALL_GROUP_SETTING
from touchline.plans.remote import RemoteScorer
from touchline.scratch import materialize
from touchline.service.client import ScoringService


def test_few_long_journeys_are_packed_across_multiple_tasks(spark, warehouse):
    inputs = make_uniform_inputs(spark, 300, 40)
    scorer = RemoteScorer(
        warehouse, ScoringService(lambda *_: "", "made-up-key", "orders")
    )
    encoded = materialize(
        scorer._encode(build_journeys(inputs.sessions, inputs.conversions))
    )
    with settings(spark, {SMALL_GROUP_SETTING: "4000"}):
        requests = scorer._pack(encoded)
    request_sizes = requests.select(
        F.spark_partition_id().alias("task"), F.size("journeys").alias("n")
    )
    task_stats = collect_rows(request_sizes.groupBy("task").agg(F.sum("n"), F.max("n")))
    assert sum(num_journeys for _, num_journeys, _ in task_stats) == 300
    assert all(
        num_journeys < 150 and 40 * max_request_size <= 500
        for _, num_journeys, max_request_size in task_stats
    )
