"""Tests for syncing tables with arbitrary schemas."""

import random

import pytest

from lockstep.deploy.tables import Environment, sync_table
from lockstep.errors import DeploymentFailed, InputError
from lockstep.operators.sync import in_scope, raise_on_rejected
from tests.support import assert_rows_equal

SCHEMA = "kind string, id int, text string, amount double"
LONG_TEXT = "long " * 40
SOURCE = [
    ("A", 1, "new", 1.0),
    ("A", 2, LONG_TEXT + "b", 1.0),
    ("A", 3, None, None),
    ("A", 4, "", None),
    ("A", 6, "type changed", 1.0),
    ("Z", 7, "out of scope", 1.0),
    (None, 8, "no type", 1.0),
]
TARGET = [
    ("A", 2, LONG_TEXT + "a", 1.0),
    ("A", 3, None, None),
    ("A", 4, None, 2.0),
    ("A", 5, "orphan", 1.0),
    ("B", 6, "type changed", 1.0),
    ("Z", 9, "repeated, but out of scope", 1.0),
    ("Z", 9, "repeated, but out of scope", 1.0),
]
ENVIRONMENTS = [
    Environment("mirror", ["A", "B"], unpublish_skip=False),
    Environment("default", ["A", "B"]),
    Environment("prune", ["A", "B"], publish_skip=True, unpublish_skip=False),
    Environment("frozen", ["A", "B"], publish_skip=True),
    Environment("nothing", []),
]


def _sync(
    spark,
    output_dir,
    source_rows,
    target_rows,
    environments,
    schema=SCHEMA,
    compare_columns=("text", "amount"),
):
    return sync_table(
        spark.createDataFrame(source_rows, schema),
        spark.createDataFrame(target_rows, schema),
        type_column="kind",
        keys=["id"],
        compared=compare_columns,
        environments=environments,
        output_dir=str(output_dir),
    )


@pytest.fixture(scope="module")
def synced(spark, tmp_path_factory):
    return _sync(spark, tmp_path_factory.mktemp("synced"), SOURCE, TARGET, ENVIRONMENTS)


def test_plan_assigns_expected_action_to_each_row(synced):
    assert_rows_equal(
        synced.plan.actions()
        .filter("environment = 'mirror'")
        .select("kind", "id", "action", "changed_fields"),
        [
            ("A", 1, "create", None),
            ("A", 2, "update", "text"),
            ("A", 3, "unchanged", None),
            ("A", 4, "update", "text,amount"),
            ("A", 5, "delete", None),
            ("A", 6, "create", None),
            ("B", 6, "delete", None),
        ],
    )


def test_skip_flags_disable_phases(synced):
    assert_rows_equal(
        synced.read("report").drop("message"),
        [
            ("mirror", "completed", 2, 2, 1, 0, 2, 0),
            ("default", "completed", 2, 2, 1, 0, 0, 2),
            ("prune", "completed", 0, 0, 0, 5, 2, 0),
            ("frozen", "skipped", 0, 0, 0, 5, 0, 2),
            ("nothing", "completed", 0, 0, 0, 0, 0, 0),
        ],
    )
    raise_on_rejected(synced.read("report"))


@pytest.mark.parametrize(
    ("environment", "state"),
    [
        ("mirror", SOURCE[:5] + TARGET[5:]),
        ("default", SOURCE[:5] + TARGET[3:]),
        ("prune", TARGET[:3] + TARGET[5:]),
        ("frozen", TARGET),
        ("nothing", TARGET),
    ],
)
def test_stored_state_preserves_out_of_scope_rows(synced, environment, state):
    assert_rows_equal(synced.versions[environment].read("state"), state)


def test_null_or_duplicate_key_rejects_only_affected_environment(spark, tmp_path):
    source = [
        ("A", None, "", 0.0),
        ("B", 1, "", 0.0),
        ("B", 1, "", 0.0),
        ("E", 1, "", 0.0),
    ]
    target = [("C", None, "", 0.0), ("D", 1, "x", 0.0), ("D", 1, "y", 0.0)]
    result = _sync(
        spark,
        tmp_path,
        source,
        target,
        [Environment(kind, [kind, "E"], False, False) for kind in "ABCDE"],
    )
    assert_rows_equal(
        result.read("violations").select("environment", "side", "problem", "n_rows"),
        [
            ("A", "source", "null_key", 1),
            ("B", "source", "repeated", 2),
            ("C", "target", "null_key", 1),
            ("D", "target", "repeated", 2),
        ],
    )
    for kind in "ABCD":
        assert_rows_equal(result.versions[kind].read("state"), target)
    assert_rows_equal(result.versions["E"].read("state"), target + source[3:])
    with pytest.raises(DeploymentFailed, match="4 "):
        raise_on_rejected(result.read("report"))


def test_sync_of_random_tables_converges_and_is_idempotent(spark, tmp_path):
    rng = random.Random(1)

    def generate_rows():
        keys = rng.sample(
            [(kind, row_id) for kind in "ABZ" for row_id in range(100)], 200
        )
        return [
            (*key, rng.choice(["x", "", LONG_TEXT, None]), rng.choice([1.0, None]))
            for key in keys
        ]

    source, target = generate_rows(), generate_rows()
    expected = [row for row in source if row[0] != "Z"] + [
        row for row in target if row[0] == "Z"
    ]
    first_result = _sync(spark, tmp_path, source, target, ENVIRONMENTS[:1])
    assert sum(
        first_result.read("report").drop("environment", "status", "message").first()
    ) == len({row[:2] for row in source + target if row[0] != "Z"})
    second_result = _sync(spark, tmp_path, source, target, ENVIRONMENTS[:1])
    assert second_result.read("changes").isEmpty()
    for result in (first_result, second_result):
        assert_rows_equal(result.versions["mirror"].read("state"), expected)


def test_map_comparison_ignores_key_order(spark, tmp_path):
    source = [("A", 1, {"a": 1, "b": 2}), ("A", 2, {"a": 1})]
    target = [("A", 1, {"b": 2, "a": 1}), ("A", 2, {"a": 2})]
    schema = "kind string, id int, tags map<string, int>"
    result = _sync(spark, tmp_path, source, target, ENVIRONMENTS[:1], schema, ["tags"])
    assert_rows_equal(
        result.plan.actions().select("id", "action"), [(1, "unchanged"), (2, "update")]
    )


def test_invalid_arguments_fail_before_any_write(spark, tmp_path):
    with pytest.raises(InputError, match="environments"):
        _sync(spark, tmp_path, [], [], [])
    with pytest.raises(InputError, match="same name"):
        _sync(spark, tmp_path, [], [], ENVIRONMENTS[:1] * 2)
    with pytest.raises(InputError, match="action"):
        _sync(
            spark,
            tmp_path,
            [],
            [],
            ENVIRONMENTS,
            "kind string, id int, action string",
            ["action"],
        )
    assert not list(tmp_path.iterdir())


def test_in_scope_accepts_list_or_dataframe(spark):
    df = spark.createDataFrame(SOURCE, SCHEMA)
    scope = ["Z", "Z", None]
    assert_rows_equal(in_scope(df, "kind", scope), SOURCE[5:6])
    assert_rows_equal(
        in_scope(
            df,
            "kind",
            spark.createDataFrame([(kind,) for kind in scope], "name string"),
        ),
        SOURCE[5:6],
    )
    assert_rows_equal(in_scope(df, "kind", []), [])
