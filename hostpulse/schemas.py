"""Column names and DDL schemas of the tables that the jobs read and write."""

METRICS = ("cpu_usage", "memory_usage", "network_io", "disk_io", "response_time")
METRIC_FIELDS = ", ".join(f"{metric} double" for metric in METRICS)

# Partition and offset uniquely identify a message; ARRIVAL_ORDER is the sort key for ordering messages by arrival.
MESSAGE_ID = ("topic_partition", "topic_offset")
ARRIVAL_ORDER = ("broker_timestamp", *MESSAGE_ID)

LOG_SCHEMA = f"row_id bigint, log_timestamp timestamp, source string, {METRIC_FIELDS}, is_anomaly int, batch_id bigint"

ENVELOPE_SCHEMA = "topic_partition int, topic_offset bigint, broker_timestamp timestamp, message_key binary, message_value binary"

HISTORY_SCHEMA = (
    "run_id bigint, recorded_at timestamp, model string, threshold double, sample_count bigint, "
    "precision_rate double, recall_rate double, f1_score double, auc_roc double, auc_pr double, "
    "accuracy double, specificity double, npv double, fpr double, "
    "tp bigint, tn bigint, fp bigint, fn bigint, total_anomalies bigint, predicted_anomalies bigint"
)

TABLE_SCHEMAS = {
    "metric_logs": LOG_SCHEMA,
    "log_messages": ENVELOPE_SCHEMA,
    "export_files": "file_id bigint, file_format string, file_text string",
    "incidents": (
        "incident_id bigint, source string, start_timestamp timestamp, duration_minutes int, "
        "fault_type string, severity string"
    ),
    "fault_plan": "fault_id bigint, row_id bigint, fault_type string, duration_rows int",
    "eval_samples": "sample_id bigint, model string, log_timestamp timestamp, y_true int, y_pred int, score double",
    "tuning_samples": "tuning_id bigint, batch_id bigint, sequence_raw double, isolation_raw double, y_true int",
    "eval_history": HISTORY_SCHEMA,
}
