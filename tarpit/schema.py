"""Names and schemas shared by every job: event fields, features and result rows."""

from __future__ import annotations

from pyspark.sql import types as T

# Event types the labelling rule treats as attacks (label 1); every other
# value, null included, is normal (label 0).
ATTACK_EVENT_TYPES = (
    "cowrie.login.failed",
    "cowrie.login.success",
    "cowrie.command.input",
    "cowrie.session.file_download",
    "cowrie.session.file_upload",
    "cowrie.direct-tcpip.request",
)

LOGIN_FAILED = "cowrie.login.failed"
LOGIN_SUCCESS = "cowrie.login.success"
COMMAND_INPUT = "cowrie.command.input"
FILE_DOWNLOAD = "cowrie.session.file_download"

# The 19 model features, in the order the model bundle expects them.
FEATURES = (
    "src_port",
    "dst_port",
    "duration",
    "protocol_encoded",
    "login_attempt_count",
    "login_success_count",
    "cmd_count",
    "session_event_count",
    "unique_username_count",
    "unique_password_count",
    "ip_total_events",
    "ip_total_sessions",
    "ip_total_login_fail",
    "ip_total_login_ok",
    "ip_total_downloads",
    "has_command",
    "has_download",
    "has_upload",
    "has_malware",
)

SESSION_COUNTERS = (
    "session_event_count",
    "login_attempt_count",
    "login_success_count",
    "cmd_count",
    "unique_username_count",
    "unique_password_count",
)

IP_COUNTERS = (
    "ip_total_events",
    "ip_total_sessions",
    "ip_total_login_fail",
    "ip_total_login_ok",
    "ip_total_downloads",
)

# Optional event fields whose presence the feed validation reports.
OPTIONAL_FIELDS = ("protocol", "duration", "username", "password", "input", "url", "outfile", "shasum")

# Fields a usable event must carry, in the order a warning lists them.
REQUIRED_FIELDS = ("eventid", "src_ip", "session", "timestamp")

# Stored label texts of the two classes.
ANOMALY = "anomali"
NORMAL = "normal"

TEXT_FIELDS = (
    "eventid",
    "session",
    "src_ip",
    "dst_ip",
    "protocol",
    "username",
    "password",
    "input",
    "url",
    "outfile",
    "shasum",
)

# The raw export: every field nullable text except the arrival order and time.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("eventid", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("session", T.StringType(), True),
        T.StructField("src_ip", T.StringType(), True),
        T.StructField("src_port", T.StringType(), True),
        T.StructField("dst_ip", T.StringType(), True),
        T.StructField("dst_port", T.StringType(), True),
        T.StructField("protocol", T.StringType(), True),
        T.StructField("duration", T.StringType(), True),
        T.StructField("username", T.StringType(), True),
        T.StructField("password", T.StringType(), True),
        T.StructField("input", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("outfile", T.StringType(), True),
        T.StructField("shasum", T.StringType(), True),
    ]
)

TYPED_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("eventid", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("session", T.StringType(), True),
        T.StructField("src_ip", T.StringType(), True),
        T.StructField("src_port", T.IntegerType(), True),
        T.StructField("dst_ip", T.StringType(), True),
        T.StructField("dst_port", T.IntegerType(), True),
        T.StructField("protocol", T.StringType(), True),
        T.StructField("duration", T.DoubleType(), True),
        T.StructField("username", T.StringType(), True),
        T.StructField("password", T.StringType(), True),
        T.StructField("input", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("outfile", T.StringType(), True),
        T.StructField("shasum", T.StringType(), True),
        T.StructField("label", T.IntegerType(), True),
    ]
)

RESULT_COLUMNS = (
    "id",
    "session_id",
    "event_time",
    "src_ip",
    "src_port",
    "dst_port",
    "protocol",
    "duration",
    "login_attempt_count",
    "login_success_count",
    "cmd_count",
    "session_event_count",
    "unique_username_count",
    "unique_password_count",
    *IP_COUNTERS,
    "has_command",
    "has_download",
    "has_upload",
    "has_malware",
    "label_knn",
    "label_lr",
    "ground_truth",
)
