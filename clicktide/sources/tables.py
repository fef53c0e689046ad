"""Source table definitions and their schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory ``NAME.parquet``; the ``arrival`` column sets replay order."""

    name: str
    schema: str
    arrival: str | None = None

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


CLICK_SCHEMA = "seq bigint, user_id string, url string, ts_ms bigint"
LINE_SCHEMA = "line_id bigint, file_name string, line_text string"
FEED_SCHEMA = "seq bigint, join_key string, tag_name string, ts_ms bigint"
RECORD_SCHEMA = (
    "msg_offset bigint, topic string, partition_id bigint, msg_key binary, msg_value binary, "
    "msg_time timestamp, time_type int"
)
COMMIT_SCHEMA = "commit_id bigint, group_id string, topic string, partition_id bigint, next_offset bigint"
CELLS = "row_key string, col_family string, qualifier string, cell_value string, version_ms bigint"

CLICK_LOG = Table("click_log", CLICK_SCHEMA, arrival="seq")
CLICK_LINES = Table("click_lines", LINE_SCHEMA, arrival="line_id")
TEXT_LINES = Table("text_lines", LINE_SCHEMA, arrival="line_id")
LEFT_FEED = Table("left_feed", FEED_SCHEMA, arrival="seq")
RIGHT_FEED = Table("right_feed", FEED_SCHEMA, arrival="seq")
TOPIC_RECORDS = Table("topic_records", RECORD_SCHEMA, arrival="msg_offset")
GROUP_OFFSETS = Table("group_offsets", COMMIT_SCHEMA)
KV_CELLS = Table("kv_cells", CELLS)
DOCUMENTS = Table("documents", "doc_id bigint, text string, lang string")
EVENTS = Table(
    "events",
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
    "event_id",
)
