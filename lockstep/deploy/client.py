"""HTTP client for the workspace service.

Each item is a resource at API_URL/workspaces/WORKSPACE/items/TYPE/NAME. PUT publishes it and DELETE removes
it. Both are idempotent, which makes Spark task retries safe.
"""

import json
import os
import random
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

from lockstep.errors import InputError, JobError

CREDENTIAL_VARIABLES = (
    "LOCKSTEP_TENANT_ID",
    "LOCKSTEP_CLIENT_ID",
    "LOCKSTEP_CLIENT_SECRET",
)
_TIMEOUT_SECONDS = 60
_MAX_BACKOFF_SECONDS = 300


@dataclass(frozen=True)
class Credential:
    """Service account credentials used to authenticate a run."""

    tenant_id: str
    client_id: str
    client_secret: str = field(repr=False)

    @classmethod
    def from_environment(cls, environ: Mapping[str, str] | None = None) -> "Credential":
        """Read the three `CREDENTIAL_VARIABLES`, raising `InputError` if any is unset or empty."""
        environ = os.environ if environ is None else environ
        if missing := [name for name in CREDENTIAL_VARIABLES if not environ.get(name)]:
            raise InputError(f"missing environment variable: {', '.join(missing)}")
        return cls(*(environ[name] for name in CREDENTIAL_VARIABLES))


class ApiResponse(NamedTuple):
    """The result of an HTTP request. `status` is None if no response was received."""

    status: int | None
    body: str | None = None
    retry_after: float | None = None


def send_over_http(request: Request) -> ApiResponse:
    """Send a single HTTP request without retrying."""
    try:
        try:
            response = urlopen(request, timeout=_TIMEOUT_SECONDS)
        except HTTPError as error:
            response = error
        with response:
            body = response.read().decode(errors="replace")
            retry_after = response.headers.get("Retry-After", "")
            return ApiResponse(
                response.status,
                body,
                int(retry_after) if retry_after.isdigit() else None,
            )
    except (OSError, HTTPException):
        return ApiResponse(None)


@dataclass(frozen=True)
class ServiceConfig:
    """Endpoint, concurrency and retry settings. `token_url` may contain a {tenant_id} placeholder."""

    api_url: str
    token_url: str
    credential: Credential
    connections: int = 16
    max_attempts: int = 5
    first_pause_seconds: float = 1.0
    send: Callable[[Request], ApiResponse] = send_over_http


class Client:
    """Workspace API client for a single Spark task."""

    def __init__(self, service: ServiceConfig):
        self._service = service
        self._token: str | None = None

    def call(
        self, workspace_id: str, item_type: str, item_name: str, content: dict | None
    ) -> tuple[ApiResponse, int]:
        """Publish an item, or delete it if `content` is None. Return the last response and the attempt count."""
        encoded_workspace, encoded_type, encoded_name = (
            quote(part, safe="") for part in (workspace_id, item_type, item_name)
        )
        if {encoded_workspace, encoded_type, encoded_name} & {"", ".", ".."}:
            return (
                ApiResponse(
                    HTTPStatus.BAD_REQUEST.value,
                    "not sent: the address would name another resource",
                ),
                0,
            )
        request = Request(
            f"{self._service.api_url}/workspaces/{encoded_workspace}/items/{encoded_type}/{encoded_name}",
            data=None if content is None else json.dumps(content).encode(),
            headers={"Content-Type": "application/json"},
            method="DELETE" if content is None else "PUT",
        )
        total_attempts = 0
        for needs_new_token in (self._token is None, True):
            if needs_new_token:
                self._token = self._sign_in()
            request.add_unredirected_header("Authorization", f"Bearer {self._token}")
            response, n_attempts = self._send_patiently(request)
            total_attempts += n_attempts
            if response.status != HTTPStatus.UNAUTHORIZED:
                break
        return response, total_attempts

    def _sign_in(self) -> str:
        """Fetch an access token using the OAuth 2.0 client credentials grant."""
        credential = self._service.credential
        form = {
            "grant_type": "client_credentials",
            "client_id": credential.client_id,
            "client_secret": credential.client_secret,
        }
        url = self._service.token_url.format(
            tenant_id=quote(credential.tenant_id, safe="")
        )
        response, _ = self._send_patiently(
            Request(url, data=urlencode(form).encode(), method="POST")
        )
        if response.status != HTTPStatus.OK:
            raise JobError(
                f"could not sign in to the service (status {response.status})"
            )
        return json.loads(response.body)["access_token"]

    def _send_patiently(self, request: Request) -> tuple[ApiResponse, int]:
        """Send a request, retrying network errors, 429s and 5xx responses using Retry-After or exponential backoff."""
        attempt = 1
        while True:
            response = self._service.send(request)
            is_retryable = (
                response.status in (None, HTTPStatus.TOO_MANY_REQUESTS)
                or response.status >= 500
            )
            if not is_retryable or attempt >= self._service.max_attempts:
                return response, attempt
            backoff = (
                self._service.first_pause_seconds
                * 2 ** (attempt - 1)
                * random.uniform(1, 1.5)
            )
            time.sleep(response.retry_after or min(backoff, _MAX_BACKOFF_SECONDS))
            attempt += 1
