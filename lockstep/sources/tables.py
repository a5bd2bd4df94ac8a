"""The input tables and their declared schemas."""

from dataclasses import dataclass
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lockstep.errors import InputError
from lockstep.storage import folders


def _read_column_names(spark: SparkSession, path: str, file_format: str) -> list[str]:
    try:
        return spark.read.format(file_format).load(path).columns
    except AnalysisException as error:
        raise InputError(
            f"cannot read a table at {path}: {error.getCondition()}"
        ) from error


@lru_cache
def _read_column_names_cached(
    spark: SparkSession, path: str, file_format: str, stamp: str
) -> list[str]:
    """Return column names, cached by file signature (`stamp`) because schema inference runs a Spark job."""
    return _read_column_names(spark, path, file_format)


def read_with_schema(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table in a self-describing format (Parquet, ORC, JSON) with a declared schema.

    Raises `InputError` if a declared column is missing. Spark would otherwise fill it with nulls, so a source
    without its folder column would look empty and a deployment would unpublish everything.
    """
    if not path:
        raise InputError("cannot read a table: its location is empty")
    if not folders.exists(spark, path):
        raise InputError(f"cannot read a table at {path}: nothing is there")
    declared_schema = StructType.fromDDL(schema)
    signature = folders.get_file_signature(spark, path)
    actual_columns = (
        _read_column_names_cached(spark, path, file_format, signature)
        if signature
        else _read_column_names(spark, path, file_format)
    )
    missing_columns = [
        name for name in declared_schema.fieldNames() if name not in actual_columns
    ]
    if missing_columns:
        raise InputError(f"{path} lacks the columns: {', '.join(missing_columns)}")
    return spark.read.format(file_format).schema(declared_schema).load(path)


@dataclass(frozen=True)
class Table:
    """An input table, stored in a data folder as the Parquet file or folder NAME.parquet."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from an explicit path."""
        return read_with_schema(spark, path, self.schema)

    def load(
        self, spark: SparkSession, data_dir: str, path: str | None = None
    ) -> DataFrame:
        """Read the table from `path` if given, otherwise from `data_dir`."""
        return self.read(spark, self.path(data_dir) if path is None else path)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return spark.createDataFrame([], self.schema)


_DEPENDS_ON = "depends_on array<struct<item_type: string, item_name: string>>"

ITEM_TYPES = Table("item_types", "item_type string, deployable boolean")
DEPLOY_SETTINGS = Table(
    "deploy_settings",
    """repo_id bigint, environment string, workspace_id string, repository_directory string,
    item_types_in_scope array<string>, publish_skip boolean, unpublish_skip boolean""",
)
CONFIG_REVISIONS = Table(
    "config_revisions",
    "revision_id bigint, repo_id bigint, committed_at timestamp_ntz, config_text string",
)
SOURCE_ITEMS = Table(
    "source_items",
    f"""repo_id bigint, item_type string, item_name string, folder string, description string,
    definition string, {_DEPENDS_ON}, modified_at timestamp_ntz""",
)
WORKSPACE_ITEMS = Table(
    "workspace_items",
    f"""item_id bigint, workspace_id string, item_type string, item_name string, description string,
    definition string, {_DEPENDS_ON}, modified_at timestamp_ntz""",
)
REPO_FILES = Table(
    "repo_files",
    "repo_id bigint, path string, content binary, modified_at timestamp_ntz",
)
WORKSPACE_FILES = Table(
    "workspace_files",
    "workspace_id string, item_type string, item_name string, file_path string, content binary",
)
PUSHES = Table(
    "pushes",
    """push_id bigint, repo_id bigint, branch string, pusher string, pushed_at timestamp_ntz,
    received_at timestamp_ntz""",
)
ITEM_CHANGES = Table(
    "item_changes",
    """change_id bigint, push_id bigint, repo_id bigint, branch string, item_type string, item_name string,
    folder string, is_delete boolean, definition string, changed_at timestamp_ntz, received_at timestamp_ntz""",
)
DEPLOY_RUNS = Table(
    "deploy_runs",
    """run_id bigint, repo_id bigint, environment string, push_id bigint, agent string,
    started_at timestamp_ntz, finished_at timestamp_ntz, exit_code int, log_text string""",
)
SERVICE_RESPONSES = Table(
    "service_responses",
    """response_id bigint, run_id bigint, item_type string, item_name string, phase string, http_status int,
    latency_ms int, body string, responded_at timestamp_ntz""",
)

ALL_TABLES = (
    ITEM_TYPES,
    DEPLOY_SETTINGS,
    CONFIG_REVISIONS,
    SOURCE_ITEMS,
    WORKSPACE_ITEMS,
    REPO_FILES,
    WORKSPACE_FILES,
    PUSHES,
    ITEM_CHANGES,
    DEPLOY_RUNS,
    SERVICE_RESPONSES,
)
