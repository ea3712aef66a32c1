"""Small feeds that share a table: one JSON object per record, each kind with its own keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlake.sources.tables import table_path

#: Per kind the table that holds it and the columns of its records.
KINDS = {
    "model_terms": ("lookup_records", "model_filepath STRING, term STRING, weight DOUBLE"),
    "email_preferences": ("site_records", "user_id BIGINT, category_id INT, value INT, updated_at TIMESTAMP_NTZ"),
    "referrals": ("site_records", "user_id BIGINT, advertiser_code STRING, partner_ref STRING"),
    "partner_terms": ("lookup_records", "advertiser_code STRING, partner STRING, partner_class STRING, revenue_share DOUBLE, "
                                        "points_per_unit INT, positive_only BOOLEAN"),
    "app_groups": ("lookup_records", "app_name STRING, studio STRING, groups ARRAY<STRING>"),
    "forecast": ("lookup_records", "event_day DATE, app_name STRING, forecast_iap DOUBLE, forecast_ad DOUBLE"),
    "report_notes": ("lookup_records", "note_id BIGINT, report_date DATE, app_name STRING, annotation STRING, is_auto BOOLEAN, created_time TIMESTAMP_NTZ"),
    "device_catalog": ("lookup_records", "catalog_id BIGINT, brand STRING, model STRING, model_code STRING, code_name STRING, oem_id STRING, released STRING, "
                                         "category STRING, cpu_speed DOUBLE, display_resolution STRING, display_diagonal_mm DOUBLE"),
    "segment_centers": ("lookup_records", "cluster_type STRING, cluster STRING, feature STRING, center ARRAY<DOUBLE>"),
    "erasure_tickets": ("site_records", "ticket_no STRING, user_id BIGINT, requested_at TIMESTAMP_NTZ, status STRING, events_stage STRING, derived_stage STRING, "
                                        "site_stage STRING, app_stage STRING, device_map_stage STRING, date_of_completion TIMESTAMP_NTZ"),
    "ad_ltv_scores": ("site_records", "uuid STRING, subject_id STRING, predict_date DATE, install_date DATE, days_observation INT, days_horizon INT, "
                                      "predicted_ad_revenue DOUBLE, updated_at TIMESTAMP_NTZ, model_version INT"),
}


def read_records(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """All records of one kind as typed rows; a value that doesn't fit its type is null."""
    table, schema = KINDS[kind]
    rows = spark.read.schema("record_id BIGINT, kind STRING, payload STRING").parquet(table_path(data_dir, table))
    options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}
    return rows.filter(F.col("kind") == kind).select(F.from_json("payload", schema, options).alias("r")).select("r.*")
