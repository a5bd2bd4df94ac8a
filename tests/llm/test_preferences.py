import random
from collections import defaultdict

import pytest

from lockstep.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.corpus import table

SCHEMA = "pair_id long, side string, turn long, role string, text string"

# All chat turns in this file are synthetic test data.
TEXTS = ["Hello 😀", "Yes.", "", None, "<|im_end|>\n", "long " * 2000]


def random_turns():
    rng = random.Random(0)
    for pair_id in [None, *range(80)]:
        for turn in [None, *range(rng.randrange(9))][rng.random() > 0.1 :]:
            shared_message = rng.choice(
                ["user", "assistant", "assistant", None]
            ), rng.choice(TEXTS)
            for side in SIDES:
                message = (
                    shared_message
                    if rng.random() < 0.85
                    else ("assistant", rng.choice(TEXTS))
                )
                yield from [(pair_id, side, turn, *message)] * rng.choice(
                    [0, *[1] * 20, 2]
                )


def render(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_formats_single_pair_without_python_udfs(spark):
    shared_turns = [(0, "user", "Hi"), (1, "assistant", "Yes?"), (2, "user", "2+2")]
    rows = [(1, side, *turn) for side in SIDES for turn in shared_turns]
    rows += [
        (1, "chosen", 3, "assistant", "4"),
        (1, "rejected", 3, "assistant", "five"),
        (1, "other", 0, "user", "x"),
    ]
    rows += [(1, side, 4, "user", "Ok") for side in SIDES]
    result_df = format_preferences(
        table(spark, SCHEMA, rows, "prompt", "part", "chosen"),
        ChatTemplate("[", "]", "."),
    )
    prompt = "[user]Hi.[assistant]Yes?.[user]2+2."
    completions = "[assistant]4.[user]Ok.", "[assistant]five.[user]Ok."
    assert result_df.collect() == [
        (1, 0, 3, prompt, *completions, [(11, 13)], [(11, 16)], True)
    ]
    assert not any(
        name in result_df._jdf.queryExecution().executedPlan().toString()
        for name in ("Python", "InArrow")
    )


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_pairs_match_brute_force(spark, turns_per_part):
    rows = list(random_turns())
    actual = defaultdict(lambda: defaultdict(str))
    for part in (
        format_preferences(table(spark, SCHEMA, rows), turns_per_part=turns_per_part)
        .orderBy("part")
        .collect()
    ):
        for column in ("prompt", *SIDES):
            actual[part.pair_id][column] += part[column]
        for side in SIDES:
            actual[part.pair_id][f"{side}_mask"] += "".join(
                part[side][start:end] for start, end in part[f"{side}_mask"]
            )

    for pair_id in {row[0] for row in rows}:
        turns = {side: [] for side in SIDES}
        for _, side, turn, role, text in (
            row for row in dict.fromkeys(rows) if row[0] == pair_id
        ):
            turns[side].append((turn, (role or "", text or "")))
        n_shared = [left == right for left, right in zip(*turns.values())] + [False]
        n_shared = n_shared.index(False)
        expected = {
            "prompt": render(message for _, message in turns["chosen"][:n_shared])
        }
        for side in SIDES:
            completion = [message for _, message in turns[side][n_shared:]]
            expected[side] = render(completion)
            expected[f"{side}_mask"] = "".join(
                f"{text}<|im_end|>\n"
                for role, text in completion
                if role == "assistant"
            )
        assert actual[pair_id] == expected


def test_empty_input_returns_no_pairs(spark):
    assert not format_preferences(table(spark, SCHEMA, [])).collect()
