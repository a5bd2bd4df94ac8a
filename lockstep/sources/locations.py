"""Access Hadoop URIs from Spark tasks through PyArrow file systems."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from lockstep.errors import InputError
from lockstep.storage import folders

# Maps each Hadoop URI scheme to a PyArrow file system class name.
_FILE_SYSTEMS = {
    "file": "LocalFileSystem",
    **dict.fromkeys(("hdfs", "viewfs"), "HadoopFileSystem"),
    **dict.fromkeys(("s3", "s3a", "s3n"), "S3FileSystem"),
    "gs": "GcsFileSystem",
    **dict.fromkeys(("abfs", "abfss", "wasb", "wasbs"), "AzureFileSystem"),
}


@dataclass(frozen=True)
class Location:
    """A `path` on a PyArrow file system, with the options needed to connect to it."""

    file_system: str
    path: str
    options: Mapping[str, object] = field(repr=False)

    @classmethod
    def from_uri(cls, uri: str, storage_options: Sequence[str] = ()) -> "Location":
        """Parse a Hadoop URI into a location.

        Tasks cannot access Spark's credentials, so they use their host's credentials or `storage_options`.
        Each option is a NAME=VALUE argument for the PyArrow file system, such as `region` or `endpoint_override`.
        """
        parts = urlsplit(uri)
        if parts.scheme not in _FILE_SYSTEMS:
            raise InputError(
                f"cannot scan {uri}: the scheme must be one of {', '.join(_FILE_SYSTEMS)}"
            )
        if not all("=" in option for option in storage_options):
            raise InputError("each storage option must have the form NAME=VALUE")
        file_system = _FILE_SYSTEMS[parts.scheme]
        path = unquote(parts.path).rstrip("/")
        options = {}
        if file_system == "HadoopFileSystem":
            options = {
                "host": f"{parts.scheme}://{parts.hostname or ''}",
                "port": parts.port or 0,
            }
        elif file_system == "AzureFileSystem":
            options = {"account_name": parts.hostname.partition(".")[0]}
            path = f"{parts.username}{path}"
        elif file_system != "LocalFileSystem":
            path = parts.netloc + path
        return cls(
            file_system,
            path,
            options | dict(option.split("=", 1) for option in storage_options),
        )

    def open(self) -> fs.FileSystem:
        """Connect to the file system."""
        return getattr(fs, self.file_system)(**self.options)


def resolve_location(
    spark: SparkSession, directory: str, storage_options: Sequence[str] = ()
) -> Location:
    """Resolve an existing directory to a location, failing fast on the driver if PyArrow cannot read it."""
    location = Location.from_uri(
        folders.qualify_path(spark, directory), storage_options
    )
    try:
        file_info = location.open().get_file_info(location.path or "/")
    except (ImportError, OSError, TypeError, ValueError) as error:
        raise InputError(f"cannot open {directory} with PyArrow: {error}") from error
    if file_info.type != fs.FileType.Directory:
        raise InputError(f"no such directory: {directory}")
    return location
