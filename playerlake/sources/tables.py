"""Declared schemas and readers for the source tables.

Every input is read with a declared schema, never inferred, so that a job's
output types do not drift with the files it happens to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "players": (
        "user_id BIGINT, username STRING, email STRING, createdate TIMESTAMP_NTZ, "
        "first_game_played_date TIMESTAMP_NTZ, real_money_date TIMESTAMP_NTZ, "
        "guest_play_account STRING, guest_play_account_convert_date TIMESTAMP_NTZ, "
        "advertiser_id STRING, user_banned INT, user_banned_date TIMESTAMP_NTZ, "
        "universe BIGINT, country STRING, state STRING, zip STRING, balance DECIMAL(18,2)"
    ),
    "client_apps": "client_id BIGINT, device STRING, platform STRING, operating_system STRING",
    "tournaments": (
        "tournament_id BIGINT, ttemplate_id BIGINT, gametype_id INT, game_name STRING, "
        "name STRING, type INT, fee DECIMAL(18,2), purse DECIMAL(18,2), prize_percent DOUBLE, "
        "reg_open TIMESTAMP_NTZ, reg_close TIMESTAMP_NTZ"
    ),
    "client_events": (
        "event_id STRING, event_time TIMESTAMP_NTZ, event_day DATE, event_name STRING, "
        "idfv STRING, user_id STRING, idfa STRING, android_id STRING, install_id STRING, "
        "synthetic_id STRING, platform STRING, device_model STRING, country STRING, "
        "num_attr1 DOUBLE, str_attr1 STRING, loaded_at TIMESTAMP_NTZ"
    ),
    "ledger": (
        "int_trans_id BIGINT, user_id BIGINT, trans_date TIMESTAMP_NTZ, trans_type STRING, "
        "amount DECIMAL(18,2), play_money_amount DECIMAL(18,2), "
        "deposit_credits_amount DECIMAL(18,2), balance DECIMAL(18,2), "
        "play_money DECIMAL(18,2), product_id BIGINT, client_id BIGINT, description STRING"
    ),
    "game_plays": (
        "game_id BIGINT, user_id BIGINT, tournament_id BIGINT, gametype_id INT, "
        "start_time TIMESTAMP_NTZ, finish_time TIMESTAMP_NTZ"
    ),
    "logins": "user_id BIGINT, activity_date TIMESTAMP_NTZ, platform_id INT",
    "install_feed": (
        "feed_row_id BIGINT, file_name STRING, inserted_on TIMESTAMP_NTZ, app_name STRING, "
        "platform STRING, payload STRING"
    ),
    "touch_feed": (
        "file_name STRING, inserted_on TIMESTAMP_NTZ, kind STRING, app_name STRING, "
        "platform STRING, network_name STRING, campaign STRING, site_id STRING, "
        "creative STRING, tracker_id STRING, click_date TIMESTAMP_NTZ, idfa STRING, "
        "idfv STRING, adid STRING, android_id STRING, device_id STRING, country_code STRING"
    ),
    "spend_report": (
        "start_date DATE, app STRING, source STRING, platform STRING, adn_campaign_id STRING, "
        "adn_campaign_name STRING, adn_sub_campaign_id STRING, adn_cost STRING, "
        "adn_impressions STRING, adn_clicks STRING, adn_installs STRING, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "import_lines": (
        "file_path STRING, file_size BIGINT, modified_at TIMESTAMP_NTZ, line_no BIGINT, "
        "line STRING"
    ),
    "title_events": (
        "event_id STRING, event_time TIMESTAMP_NTZ, app_name STRING, player_id BIGINT, event_name STRING, "
        "amount DECIMAL(18,2), ad_unit STRING, ad_price STRING"
    ),
    "ltv_scores": (
        "subject_id STRING, subject_id_type STRING, predict_date DATE, install_date DATE, "
        "days_observation INT, days_horizon INT, predicted_iap_revenue DOUBLE, "
        "updated_at TIMESTAMP_NTZ, model_version INT, model_filepath STRING, uuid STRING"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Attribute access to the source tables of one data folder.

    ``Tables(spark, folder).ledger`` reads ``folder/ledger.parquet``. Reads are
    lazy DataFrames, so unused columns are pruned at the scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.derived: dict[str, object] = {}

    def memo(self, name: str, build):
        """The derived input ``name`` built once per job, so every branch of a
        job's plan that needs it shares one subplan (and its exchanges)."""
        if name not in self.derived:
            self.derived[name] = build()
        return self.derived[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            tables = self.__dict__.setdefault("_tables", {})
            if name not in tables:
                tables[name] = read_table(self.spark, self.data_dir, name)
            return tables[name]
        raise AttributeError(name)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Bulk-append a frame to a Parquet table (JDBC or other formats use the same writer)."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
