"""Test the physical plan properties that the jobs need in order to scale."""

import re

from hostpulse.plans import archive, detection, evaluation, features
from hostpulse.plans.inputs import split_archive
from hostpulse.sources.messages import parse_messages
from hostpulse.sources.tables import read_table, stream_table
from hostpulse.streaming.runner import StreamOutput, run_outputs
from tests.support import get_physical_plan


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def extract_pushed_filters(plan):
    return " ".join(re.findall(r"^PushedFilters: (.*)$", plan, re.MULTILINE))


def test_alert_threshold_filters_are_pushed_down(spark, small_data):
    plan = get_physical_plan(archive.rule_alerts(spark, small_data))
    assert (
        "GreaterThan(cpu_usage,90.0)" in extract_pushed_filters(plan)
        and count("Exchange", plan) == 0
    )


def test_training_period_filter_is_pushed_down(spark, small_data):
    plan = get_physical_plan(split_archive(spark, small_data).train)
    assert (
        "LessThan(log_timestamp" in extract_pushed_filters(plan)
        and count("Exchange", plan) == 0
    )


def test_window_scoring_uses_one_shuffle_one_sort_and_one_python_stage(
    spark, small_data, many_slices
):
    plan = get_physical_plan(detection.anomaly_event_timeline(spark, small_data))
    assert [
        count(operator, plan) for operator in ("Exchange", "Sort", "MapInArrow")
    ] == [1, 1, 1]


def test_row_numbering_prunes_scan_to_sort_key_columns(spark, small_data, many_slices):
    schemas = re.findall(
        r"^ReadSchema: (.*)$",
        get_physical_plan(features.assign_row_batches(spark, small_data)),
        re.MULTILINE,
    )
    assert set(schemas) == {"struct<row_id:bigint,log_timestamp:timestamp>"}


def test_alert_budget_limit_is_applied_before_shuffle(spark, small_data):
    assert re.search(
        r"row_number\(\), 100, Partial",
        get_physical_plan(evaluation.alert_budget_efficiency(spark, small_data)),
    )


def test_filters_do_not_duplicate_json_parsing(spark, small_data):
    parsed_df = parse_messages(read_table(spark, small_data, "log_messages"))
    plan = get_physical_plan(
        parsed_df.filter("cpu_usage > 1 AND log_timestamp IS NOT NULL")
    )
    # The second from_json call validates syntax and only sees payloads that the first did not fully parse.
    assert (
        plan.count("from_json(") == 2
        and len(re.findall(r"from_json\(.*?\), skipped#\d+, Some", plan)) == 1
    )


def test_multi_file_table_streams_in_one_micro_batch(spark, small_data, folder):
    data_dir, batch_sizes = f"{folder}/my tables", []
    messages_df = read_table(spark, small_data, "log_messages")
    messages_df.repartition(5).write.parquet(f"{data_dir}/log_messages.parquet")
    writer = stream_table(spark, data_dir, "log_messages").writeStream
    run_outputs(
        spark,
        folder,
        {
            "sizes": StreamOutput(
                writer.foreachBatch(
                    lambda batch_df, _: batch_sizes.append(batch_df.count())
                )
            )
        },
    )
    assert batch_sizes == [messages_df.count()]
