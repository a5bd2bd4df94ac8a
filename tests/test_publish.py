"""Tests for the API client and publishing. HTTP requests are stubbed; all credentials and tokens are fake."""

import io
import json
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs
from urllib.request import Request

import pytest

from lockstep.deploy import client, publish
from lockstep.deploy.client import (
    CREDENTIAL_VARIABLES,
    ApiResponse,
    Client,
    Credential,
    ServiceConfig,
    send_over_http,
)
from lockstep.deploy.publish import (
    MAX_CALLS_IN_ORDER,
    coalesce_small_waves,
    publish_items,
)
from lockstep.errors import InputError, JobError
from lockstep.sources.tables import DEPLOY_SETTINGS, SOURCE_ITEMS, WORKSPACE_ITEMS
from lockstep.storage.versions import VersionedStore
from tests.support import assert_rows_equal, item, setting, write_tables


def _service(send):
    credential = Credential("tenant", "client", "made-up secret")
    return ServiceConfig(
        "https://api.invalid",
        "https://login.invalid/{tenant_id}",
        credential,
        4,
        3,
        0,
        send,
    )


def _token(access_token):
    return ApiResponse(200, json.dumps({"access_token": access_token}))


def _make_stub_client(*responses):
    """Return a client that receives the given responses in order, and a list that records its requests."""
    requests, response_iter = [], iter(responses)

    def send(request):
        requests.append(
            (
                request.method,
                request.full_url,
                request.get_header("Authorization"),
                request.data,
            )
        )
        return next(response_iter)

    return Client(_service(send)), requests


def test_credential_requires_all_env_vars_and_hides_secret():
    env_vars = dict(zip(CREDENTIAL_VARIABLES, ["tenant", "client", "made-up secret"]))
    assert "made-up secret" not in repr(Credential.from_environment(env_vars))
    for name in env_vars:
        with pytest.raises(InputError, match=name):
            Credential.from_environment({**env_vars, name: ""})


def test_client_authenticates_once_and_url_encodes_names():
    api_client, requests = _make_stub_client(
        _token("t"), ApiResponse(201), ApiResponse(200)
    )
    api_client.call("w", "Report", "5% a/b", {"definition": "x"})
    api_client.call("w", "Report", "b", None)
    auth_request, put_request, delete_request = requests
    assert auth_request[1] == "https://login.invalid/tenant"
    assert parse_qs(auth_request[3].decode())["client_secret"] == ["made-up secret"]
    reports_url = "https://api.invalid/workspaces/w/items/Report"
    assert put_request == (
        "PUT",
        f"{reports_url}/5%25%20a%2Fb",
        "Bearer t",
        b'{"definition": "x"}',
    )
    assert delete_request == ("DELETE", f"{reports_url}/b", "Bearer t", None)


@pytest.mark.parametrize("statuses", [[429, None, 200], [503, 500, 502], [409]])
def test_client_retries_only_transient_failures_up_to_max_attempts(statuses):
    api_client, _ = _make_stub_client(_token("t"), *map(ApiResponse, statuses))
    assert api_client.call("w", "Report", "a", None) == (
        ApiResponse(statuses[-1]),
        len(statuses),
    )


def test_client_respects_retry_after(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(client.time, "sleep", sleep_durations.append)
    _make_stub_client(
        _token("t"), ApiResponse(429, retry_after=7000), ApiResponse(200)
    )[0].call("w", "Report", "a", None)
    assert sleep_durations == [7000]


def test_client_refreshes_expired_token():
    api_client, requests = _make_stub_client(
        _token("old"), ApiResponse(401), _token("new"), ApiResponse(200)
    )
    assert api_client.call("w", "Report", "a", None) == (ApiResponse(200), 2)
    assert requests[-1][2] == "Bearer new"


def test_authentication_failure_raises_job_error():
    with pytest.raises(JobError, match="sign in"):
        _make_stub_client(ApiResponse(401))[0].call("w", "Report", "a", None)


@pytest.mark.parametrize("name", ["", ".", ".."])
def test_name_resolving_to_folder_is_rejected_without_request(name):
    api_client, requests = _make_stub_client()
    assert api_client.call("w", "Report", name, None)[0].status == 400
    assert not requests


@pytest.mark.parametrize(
    ("error", "answer"),
    [
        (
            HTTPError(
                "https://api.invalid",
                429,
                "",
                {"Retry-After": "3"},
                io.BytesIO(b"busy"),
            ),
            ApiResponse(429, "busy", 3),
        ),
        (URLError("unreachable"), ApiResponse(None)),
        (TimeoutError(), ApiResponse(None)),
    ],
)
def test_network_errors_are_converted_to_api_responses(monkeypatch, error, answer):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(client, "urlopen", failing_urlopen)
    assert send_over_http(Request("https://api.invalid")) == answer


def test_only_small_waves_are_coalesced():
    max_calls = MAX_CALLS_IN_ORDER
    wave_sizes = [
        (1, max_calls + 1),
        (2, 1),
        (3, max_calls - 1),
        (4, 1),
        (5, max_calls + 1),
        (6, 1),
        (9, 1),
    ]
    assert coalesce_small_waves(wave_sizes) == [(1, 1), (2, 3), (4, 4), (5, 5), (6, 9)]
    assert coalesce_small_waves([]) == []


def test_items_are_published_in_dependency_order_before_deletes(spark, tmp_path):
    call_log = tmp_path / "calls.txt"

    def send(request):
        if request.method == "POST":
            return ApiResponse(200, '{"access_token": "t"}')
        name = request.full_url.rpartition("/")[2]
        with call_log.open("a") as log_file:
            log_file.write(name + "\n")
        return ApiResponse({"refused": 400, "vanished": 404}.get(name, 200))

    data_dir = write_tables(
        tmp_path,
        deploy_settings=[setting(1), setting(2), setting(3, workspace_id=None)],
        source_items=[
            item("top", "changed", needs=["middle", "same"]),
            item("middle", needs=["base"]),
            item("base"),
            item("loop", needs=["loop"]),
            item("same"),
            item("refused", repo_id=2),
            item("homeless", repo_id=3),
        ],
        workspace_items=[
            item("top"),
            item("same"),
            item("vanished"),
            item("spared", workspace_id="prod-2"),
        ],
    )
    tables = (
        table.load(spark, data_dir)
        for table in (DEPLOY_SETTINGS, SOURCE_ITEMS, WORKSPACE_ITEMS)
    )
    version = publish_items(
        VersionedStore(spark, str(tmp_path / "store")),
        _service(send),
        *tables,
        ["prod"],
    )

    calls = call_log.read_text().split()
    assert sorted(calls[:2]) == ["base", "refused"]
    assert calls[2:] == ["middle", "top", "loop", "vanished"]
    assert_rows_equal(
        version.read("responses").select("item_name", "succeeded"),
        [(name, name != "refused") for name in calls],
    )
    assert_rows_equal(
        version.read("report").select("repo_id", "status", "n_calls", "n_failed"),
        [(1, "completed", 5, 0), (2, "failed", 1, 1), (3, "rejected", 0, 0)],
    )


@pytest.mark.parametrize("calls_in_order", [0, MAX_CALLS_IN_ORDER])
def test_dependents_of_failed_item_are_withheld(
    spark, tmp_path, monkeypatch, calls_in_order
):
    monkeypatch.setattr(publish, "MAX_CALLS_IN_ORDER", calls_in_order)
    call_log = tmp_path / "calls.txt"

    def send(request):
        if request.method == "POST":
            return ApiResponse(200, '{"access_token": "t"}')
        with call_log.open("a") as log_file:
            log_file.write(request.full_url.rpartition("/")[2] + "\n")
        return ApiResponse(400 if request.full_url.endswith("model") else 200)

    dependencies = {
        "model": [],
        "report": ["model"],
        "summary": ["report"],
        "base": [],
        "top": ["base"],
    }
    dependencies |= {"livemodel": ["base"], "livereport": ["livemodel", None]}
    data_dir = write_tables(
        tmp_path,
        deploy_settings=[setting()],
        source_items=[
            item(name, "new", item_deps) for name, item_deps in dependencies.items()
        ],
        workspace_items=map(item, ("report", "livemodel", "top", "orphan")),
    )
    tables = (
        table.load(spark, data_dir)
        for table in (DEPLOY_SETTINGS, SOURCE_ITEMS, WORKSPACE_ITEMS)
    )
    version = publish_items(
        VersionedStore(spark, str(tmp_path / "store")),
        _service(send),
        *tables,
        ["prod"],
    )

    assert sorted(call_log.read_text().split()) == ["base", "livemodel", "model", "top"]
    assert_rows_equal(
        version.read("withheld").select("item_name"),
        [("report",), ("summary",), ("livereport",), ("orphan",)],
    )
    counts_df = version.read("report").select(
        "n_create", "n_update", "n_delete", "n_calls", "n_failed", "n_withheld"
    )
    assert_rows_equal(counts_df, [(1, 1, 0, 4, 2, 4)])


@pytest.mark.parametrize("calls_in_order", [0, MAX_CALLS_IN_ORDER])
def test_items_downstream_of_cycle_are_published_only_after_it_succeeds(
    spark, tmp_path, monkeypatch, calls_in_order
):
    monkeypatch.setattr(publish, "MAX_CALLS_IN_ORDER", calls_in_order)
    call_log = tmp_path / "calls.txt"

    def send(request):
        if request.method == "POST":
            return _token("t")
        with call_log.open("a") as log_file:
            log_file.write(request.full_url.rpartition("/")[2] + "\n")
        return ApiResponse(400 if request.full_url.endswith("refused") else 200)

    dependencies = {
        "left": ["right"],
        "right": ["left"],
        "report": ["left"],
        "summary": ["report", "right"],
    }
    dependencies |= {"refused": ["refused"], "chart": ["refused"], "board": ["chart"]}
    items = [item(name, "new", item_deps) for name, item_deps in dependencies.items()]
    data_dir = write_tables(
        tmp_path, deploy_settings=[setting()], source_items=items, workspace_items=[]
    )
    tables = (
        table.load(spark, data_dir)
        for table in (DEPLOY_SETTINGS, SOURCE_ITEMS, WORKSPACE_ITEMS)
    )
    version = publish_items(
        VersionedStore(spark, str(tmp_path / "store")),
        _service(send),
        *tables,
        ["prod"],
    )

    calls = call_log.read_text().split()
    assert sorted(calls[:3]) == ["left", "refused", "right"] and calls[3:] == [
        "report",
        "summary",
    ]
    assert_rows_equal(
        version.read("withheld").select("item_name"), [("chart",), ("board",)]
    )
