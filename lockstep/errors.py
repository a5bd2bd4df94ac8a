"""Exceptions for expected job failures."""


class JobError(Exception):
    """Base class for job failures that the caller can fix."""


class InputError(JobError, ValueError):
    """An argument, setting or input table is missing or invalid."""


class DeploymentFailed(JobError):
    """Some deployments did not go through, and the caller asked for that to fail the job."""


class ConcurrentModificationError(JobError):
    """Another run modified the stored state after this run read it. A retry starts from the new state."""


def require_arguments(**arguments: object) -> None:
    """Raise `InputError` listing any arguments that are None or empty."""
    missing = [name for name, value in arguments.items() if not value]
    if missing:
        raise InputError(f"missing argument: {', '.join(missing)}")
