"""The landed input tables. Each is a Parquet file or folder `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

_STAGED_SCHEMA = "record_id bigint, export_no int, table_name string, csv_text string"

SCHEMAS = {
    "raw_games": """
        game_id bigint, source_pos bigint, name string, required_age int, about_the_game string,
        release_date string, developers array<string>, publishers array<string>, genres array<string>,
        price double, achievements int, average_playtime_forever int, discount double, peak_ccu int,
        metacritic_score int, user_score int, positive int, negative int, average_playtime_2weeks int,
        median_playtime_forever int, median_playtime_2weeks int, notes string""",
    "catalog_files": "file_id bigint, body string",
    "catalog_csv": "line_id bigint, csv_text string",
    "api_responses": "response_id bigint, game_id bigint, fetched_at timestamp, status int, body string, error string",
    "game_updates": """
        update_id bigint, game_id bigint, changed_at timestamp, received_at timestamp, delisted boolean,
        genres array<string>, price double, achievements int, average_playtime_forever int, discount double,
        peak_ccu int""",
    "player_counts": """
        reading_id bigint, game_id bigint, observed_at timestamp, received_at timestamp, player_count int""",
    "staged_records": _STAGED_SCHEMA,
    "staged_lookups": _STAGED_SCHEMA,
}


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_input_path(data_dir, name))


def read_inferred_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema inferred from its files, for profiling."""
    return spark.read.parquet(get_input_path(data_dir, name))


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream that picks up new files as they arrive."""
    # By default, a file that is copied in with a modification time over a week old would be skipped.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob pattern that matches one.
    return reader.parquet(get_input_path(data_dir, f"{{{name}}}"))
