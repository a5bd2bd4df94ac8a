"""Generate small random tables from low-cardinality value pools, so that collisions and edge cases are common.

All text here is synthetic test data, including the malformed configs, logs and response bodies.
"""

import json
import random

from tests.support import at

ENVIRONMENTS = ["prod"] * 4 + ["test", "test", "Prod"]
TYPES = ["Report"] * 6 + ["SemanticModel"] * 3 + ["Notebook", "Theme", "report"]
NAMES = [
    "a",
    "A",
    " a ",
    "b",
    "c.Report",
    "café",
    "café",
    "CAFÉ",
    "5% (x), 'y'",
    "\U0001f4c8",
    "～",
    "",
]
FOLDERS = ["bi"] * 5 + [".", "bi/x", "bi_old", "BI", "b", None]
DIRECTORIES = [".", ".", None, "bi", "bi", "bi/x", "b_", "b%"]
BRANCHES = ["main"] * 7 + ["Main", "topic", "topic", None]
DESCRIPTIONS = ["d"] * 6 + ["", None]
DEFINITIONS = [
    "x\ny\n",
    "x\ny\n",
    "x \r\n\r\ny\t",
    "y\nx\nx",
    "x\n x\nx\ny\ny",
    "z" * 64,
    "z" * 900 + "1",
    "z" * 900 + "2",
    "",
    None,
]
FILE_PATHS = ["a", "a.b", "a/b", "a:", "in.Report/c", "～", "\U0001f4c8", "line\nbreak"]
CONTENTS = [b"one"] * 8 + [b"\xff\x00", b"", None]
STATUSES = [200, 200, 201, 299, 300, 199, 404, 429, 500, None]
SCOPES = [["Report", "SemanticModel"]] * 5 + [
    ["Report", "Report", None],
    ["Notebook", "Theme", "report"],
    [],
    None,
]
LOGS = ["Deployment status: completed\nMessage: ok\n"] * 6 + [
    "a\r\nDeployment status: completed\r\nMessage:  two: parts \r\nCollected responses: [1]\r\n",
    "Deployment status: completed",
    "Deployment status: completed\r",
    "Deployment status: completed\r\r\n",
    "a\rDeployment status: completed\n",
    "a Deployment status: completed\n",
    "Deployment status: completed\nMessage: one\nDeployment status: failed\nMessage: ",
    "Deployment status: failed\nMessage: no Deployment status: completed\n",
    "Deployment status: \n",
    "Python 3.1\r\nInstalled deploy-client 2\r\nDeployment status: completed",
    "Python 3.1\nPython 3.2\nInstalled deploy-client 2\nMessage: 12 of 345 calls failed",
    "Message: x\r\nTraceback (most recent call last):\r\n  in main\r\n\r\nKeyError: 'A1'\r\ncleaning up",
    "Traceback (most recent call last):\nKeyError\nTraceback (most recent call last):\n  in ma",
    "",
    None,
]
BODIES = [
    '{"state": "done"}',
    ' {"retry_after": 7, "State": "x"}\r\n',
    '{"state": 5, "retry_after": "7", "error": "text"}',
    '{"error": {"code": "A\\u00f1\\"", "message": null}, "retry_after": -9223372036854775808}',
    '{"error": {"code": ["A"], "message": "\\ud83d\\udcc8"}, "retry_after": 9223372036854775808}',
    '{"error": [{"code": "A"}], "retry_after": 1.0, "state": ""}',
    '{"retry_after": 1e2, "state": {"state": "x"}, "other": 1, "other": 2}',
    '{"retry_after": true, "error.code": "A"}',
    '{"state": "done"} trailing',
    '{"state": "done"}{"state": "again"}',
    '{"state": "done"}, 5',
    '{"state": "done"}]',
    '{"state": "done",}',
    '{"state": "done"',
    "{'state': 'done'}",
    '{"state": NaN}',
    '[{"state": "done"}]',
    "{}",
    "null",
    "<html>",
    " ",
    "",
    None,
]
BROKEN_CONFIGS = [
    None,
    "",
    "- prod",
    "core:\n\tworkspace_id: {}",
    'core: "cut',
    "{}",
    "core: [1]",
    "publish: {skip: true}",
]

# Offsets within a day that fall on, just before and just after the 10, 15 and 60 minute boundaries.
SECONDS = [
    0,
    0,
    0.000001,
    1,
    300,
    599.999999,
    600,
    600.000001,
    900,
    900.000001,
    1200,
    1500,
    1800,
    3599.999999,
    3600,
]
DAYS = [0] * 6 + [-1, 1, 6, 7, 30, -15, -20]


class _RandomGenerator(random.Random):
    """Generate random test values and unordered 64-bit IDs."""

    def new_id(self):
        return self.randrange(2**33, 2**62)

    def sometimes_null(self, value, null_rate=0.03):
        return None if self.random() < null_rate else value

    def moment(self):
        return at(7200 + self.choice(SECONDS), self.choice(DAYS))

    def item(self, null_rate=0.0, names=NAMES):
        return {
            "item_type": self.sometimes_null(self.choice(TYPES), null_rate),
            "item_name": self.sometimes_null(self.choice(names), null_rate),
        }

    def items(self):
        """Generate the items of one repository or workspace. Most lists have unique, non-null keys."""
        keys = [self.item() for _ in range(self.choice([0, 2, 5, 14, 24]))]
        if self.random() < 0.8:
            keys = list({tuple(key.values()): key for key in keys}.values())
        else:
            keys += [{"item_type": "Report", "item_name": None}] * self.randrange(3)
        return [{**key, **self.content(keys)} for key in keys]

    def content(self, sibling_keys):
        dependencies = [
            self.choice([*sibling_keys, self.item(0.3), None])
            for _ in range(self.choice([0, 0, 1, 1, 1, 2, 3]))
        ]
        return {
            "description": self.choice(DESCRIPTIONS),
            "definition": self.choice(DEFINITIONS),
            "depends_on": self.sometimes_null(dependencies),
            "modified_at": self.sometimes_null(self.moment(), 0.3),
        }

    def files(self):
        return {
            path: self.choice(CONTENTS)
            for path in self.choice([["a"], ["a"], self.sample(FILE_PATHS, 5)])
        }

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _random_settings(rng, repo_id, environment):
    return {
        "repo_id": repo_id,
        "environment": environment,
        "workspace_id": rng.choice(
            [f"{environment}-{repo_id}"] * 14 + ["shared", None]
        ),
        "repository_directory": rng.choice(DIRECTORIES),
        "item_types_in_scope": rng.choice(SCOPES),
        "publish_skip": rng.choice([False, False, None, True]),
        "unpublish_skip": rng.choice([False, False, None, True]),
    }


def _random_config_text(rng, repo_id):
    if rng.random() < 0.2:
        return rng.choice(BROKEN_CONFIGS)
    settings = [
        _random_settings(rng, repo_id, environment)
        for environment in sorted(set(rng.sample(ENVIRONMENTS, 3)))
    ]

    def build_setting(column):
        return {
            row["environment"]: rng.choice([row[column]] * 40 + [7])
            for row in settings
            if rng.random() < 0.9
        }

    core = {
        column: build_setting(column)
        for column in ("workspace_id", "repository_directory", "item_types_in_scope")
    }
    phases = {
        phase: {"skip": build_setting(f"{phase}_skip")}
        for phase in ("publish", "unpublish")
    }
    return json.dumps({"core": core, **phases})


def generate_edge_case_tables(seed):
    """Generate all input tables as lists of row dicts, keyed by table name."""
    rng = _RandomGenerator(seed)
    repos = [rng.new_id() for _ in range(60)]
    skewed_repos = repos[:1] * 10 + repos[:20]
    settings = [
        _random_settings(rng, repo, environment)
        for repo in repos[:-3]
        for environment in sorted(set(rng.sample(ENVIRONMENTS, 3)))
    ]
    workspaces = sorted({row["workspace_id"] for row in settings} - {None}) + [
        "unknown"
    ]

    source_items = [
        {"repo_id": repo, "folder": rng.choice(FOLDERS), **item}
        for repo in repos
        for item in rng.items()
    ]
    source_items += rng.choices(source_items, k=3) + [
        {**row, "item_type": None} for row in rng.choices(source_items, k=9)
    ]
    workspace_items = [
        {"item_id": rng.new_id(), "workspace_id": workspace, **item}
        for workspace in workspaces
        for item in rng.items()
    ]
    workspace_items += rng.choices(workspace_items, k=12)

    repo_files = {}
    for repo in repos:
        for non_item_path in (
            "README.md",
            "file.Report",
            ".Report/a",
            "bi/.Report/a",
            "a.report/a",
            "a.Reports/a",
        ):
            repo_files[repo, non_item_path] = b"stray"
        for item in rng.items():
            parent = rng.choice(["", "bi/", "bi/", "bi/x/", "bi_old/", ".Report/"])
            for path, content in rng.files().items():
                repo_files[
                    repo, f"{parent}{item['item_name']}.{item['item_type']}/{path}"
                ] = content
    workspace_files = {
        (workspace, item["item_type"], item["item_name"] or "a", path): content
        for workspace in workspaces
        for item in rng.items()
        for path, content in rng.files().items()
    }

    pushes = [
        {
            "push_id": rng.new_id(),
            "repo_id": rng.choice(skewed_repos),
            "branch": rng.choice(BRANCHES),
            "pusher": rng.sometimes_null("someone", 0.2),
            "pushed_at": rng.moment(),
            "received_at": rng.moment(),
        }
        for _ in range(300)
    ]
    changes = [
        {
            "change_id": rng.new_id(),
            "push_id": rng.choice(pushes)["push_id"],
            "repo_id": rng.choice(skewed_repos),
            "branch": rng.choice(BRANCHES),
            **rng.item(0.02, NAMES[:7]),
            "folder": rng.choice(FOLDERS),
            "is_delete": rng.random() < 0.25,
            "definition": rng.choice(DEFINITIONS),
            "changed_at": rng.moment(),
            "received_at": rng.moment(),
        }
        for _ in range(2000)
    ]
    runs = [
        {
            "run_id": rng.new_id(),
            "repo_id": push["repo_id"],
            "environment": rng.choice(ENVIRONMENTS),
            "push_id": rng.sometimes_null(push["push_id"], 0.1),
            "agent": rng.choice(["one", "two", None]),
            "started_at": rng.moment(),
            "finished_at": rng.sometimes_null(rng.moment(), 0.3),
            "exit_code": rng.choice([0, 0, 0, 1, None]),
            "log_text": rng.choice(LOGS),
        }
        for push in rng.choices(pushes, k=600)
    ]
    responses = [
        {
            "response_id": rng.new_id(),
            "run_id": rng.choice(runs)["run_id"] + (rng.random() < 0.05),
            **rng.item(names=NAMES[:3]),
            "phase": rng.choice(["publish"] * 4 + ["unpublish", "Publish"]),
            "http_status": rng.choice(STATUSES),
            "latency_ms": rng.sometimes_null(int(rng.expovariate(0.01))),
            "body": rng.choice(BODIES),
            "responded_at": rng.moment(),
        }
        for _ in range(4000)
    ]

    file_key_columns = ("workspace_id", "item_type", "item_name", "file_path")
    return {
        "item_types": [
            {"item_type": name, "deployable": name != "Theme"}
            for name in ("Report", "SemanticModel", "Notebook", "Theme")
        ],
        "deploy_settings": settings,
        "config_revisions": [
            {
                "revision_id": rng.new_id(),
                "repo_id": repo,
                "committed_at": rng.moment(),
                "config_text": _random_config_text(rng, repo),
            }
            for repo in rng.choices(repos, k=150)
        ],
        "source_items": source_items,
        "workspace_items": workspace_items,
        "repo_files": [
            {
                "repo_id": repo,
                "path": path,
                "content": content,
                "modified_at": rng.moment(),
            }
            for (repo, path), content in repo_files.items()
        ],
        "workspace_files": [
            {**dict(zip(file_key_columns, key)), "content": content}
            for key, content in workspace_files.items()
        ],
        "pushes": rng.with_copies(pushes),
        "item_changes": rng.with_copies(changes),
        "deploy_runs": runs,
        "service_responses": rng.with_copies(responses),
    }
