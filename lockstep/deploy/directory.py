"""Deploy checkouts directly from a directory, using the config file at each checkout's root."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.deploy.checkout import deploy_files
from lockstep.deploy.from_config import settings_from_configs
from lockstep.errors import InputError, require_arguments
from lockstep.functions.scope import WHOLE_REPOSITORY
from lockstep.operators.skew import salted_lookup
from lockstep.operators.sync import raise_on_rejected
from lockstep.plans.settings import validate_settings
from lockstep.sources.checkout import extract_item_files
from lockstep.sources.directory import list_files, with_contents
from lockstep.sources.locations import Location, resolve_location
from lockstep.sources.tables import WORKSPACE_FILES
from lockstep.storage.scratch import materialize, materialize_and_measure
from lockstep.storage.versions import VersionedStore


def list_checkouts(spark: SparkSession, directory: Location, depth: int) -> DataFrame:
    """List the files of all checkouts located `depth` levels below `directory`.

    `location` is the file path relative to `directory`. It is split into `repo_id` (the checkout's folder)
    and `path` (relative to the checkout).
    """
    parts = F.split("location", "/", depth + 1)
    repo_id = (
        F.substring_index("location", "/", depth) if depth else F.lit(WHOLE_REPOSITORY)
    )
    return (
        list_files(spark, directory)
        .withColumnRenamed("path", "location")
        .filter(F.size(parts) > depth)
        .withColumns({"repo_id": repo_id, "path": F.get(parts, depth)})
    )


def read_settings(
    files: DataFrame, directory: Location, config_name: str, environment: str
) -> DataFrame:
    """Read settings from each checkout's config file. `refusal` is set if the file or its workspace is invalid."""
    configs = with_contents(
        files.filter(F.col("path") == config_name), directory, "location"
    )
    config_texts = configs.select(
        "repo_id",
        F.try_validate_utf8(F.col("content").cast("string")).alias("config_text"),
    )
    settings, n_configs = materialize_and_measure(
        settings_from_configs(config_texts, environment), F.count("*")
    )
    if not n_configs:
        raise InputError(f"no checkout in {directory.path} has a {config_name}")

    # Normalize './bi/' to 'bi'. The raw path would match nothing and orphan every item.
    normalized_dir = F.nullif(
        F.regexp_replace("repository_directory", r"^(\./+)+|/+$", ""), F.lit("")
    )
    validated_settings = validate_settings(
        settings.withColumnRenamed("refusal", "config_fault")
    )
    return validated_settings.withColumns(
        {
            "repository_directory": normalized_dir,
            "refusal": F.coalesce("config_fault", "refusal"),
        }
    )


def deploy_directory(
    spark: SparkSession,
    *,
    directory: str,
    environment: str,
    output_dir: str,
    config_name: str = "config.yml",
    depth: int = 0,
    other_types: Sequence[str] = (),
    export_path: str | None = None,
    storage_options: Sequence[str] = (),
    fail_on_rejection: bool = False,
) -> DataFrame:
    """Deploy the checkout in a directory, or all checkouts `depth` levels below it, and return the report.

    Reads only config files and item folders whose type is listed in the checkout's config or in `other_types`.
    The first run initializes its state from the workspace files in `export_path`, or from empty workspaces if
    it is not set. Later runs resume from the state stored in `output_dir`.
    """
    require_arguments(
        directory=directory,
        environment=environment,
        output_dir=output_dir,
        config_name=config_name,
    )
    store = VersionedStore(spark, output_dir)
    initial_state = (
        WORKSPACE_FILES.empty(spark)
        if export_path is None
        else WORKSPACE_FILES.read(spark, export_path)
    )
    state = store.current_state(initial_state)

    location = resolve_location(spark, directory, storage_options)
    files = list_checkouts(spark, location, depth)
    validated_settings = read_settings(files, location, config_name, environment)
    repo_types = F.array_union("item_types_in_scope", F.lit(list(other_types))).alias(
        "types"
    )
    files = salted_lookup(
        files, validated_settings.select("repo_id", repo_types), ["repo_id"]
    )
    item_types = F.col("types")
    contents = materialize(
        with_contents(extract_item_files(files, item_types), location, "location")
    )
    report = deploy_files(store, validated_settings, contents, item_types, state).read(
        "report"
    )
    if fail_on_rejection:
        raise_on_rejected(report)
    return report
