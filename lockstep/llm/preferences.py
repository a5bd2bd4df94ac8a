"""Formatting preference pairs for training: one shared prompt and two masked completions, in built-in functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.errors import InputError
from lockstep.operators.joins import broadcast_if_small, lookup
from lockstep.storage.scratch import materialize_and_measure

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as before_role, its role, after_role, its text and after_text. The default is ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """An array of turns as one text."""
        return F.concat_ws(
            "",
            F.transform(
                turns, lambda turn: F.concat(self._header(turn), self._body(turn))
            ),
        )

    def mask(self, turns: Column) -> Column:
        """Where the loss applies in `render(turns)`: the text and closing mark of each turn of the trained role.

        The spans count code points, from `start` up to `end`.
        """

        def add_turn(spans: Column, turn: Column) -> Column:
            start = F.zeroifnull(F.try_element_at(spans, F.lit(-1))["end"]) + F.length(
                self._header(turn)
            )
            end = start + F.length(self._body(turn))
            trained = turn["role"] == self.trained_role
            return F.array_append(
                spans,
                F.struct(
                    start.alias("start"), end.alias("end"), trained.alias("trained")
                ),
            )

        spans = F.aggregate(
            turns,
            F.array().cast("array<struct<start: int, end: int, trained: boolean>>"),
            add_turn,
        )
        return F.transform(
            F.filter(spans, lambda span: span["trained"]),
            lambda span: span.dropFields("trained"),
        )

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.after_text))


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format `turns` (pair_id, side, turn, role, text), where the side is 'chosen' or 'rejected'.

    The longest run of leading turns in which both sides agree in number, role and text becomes the `prompt`. The
    rest becomes `chosen` and `rejected`, each with its mask. Also returned are pair_id, part, n_prompt_turns and
    `trainable`, which says that both completions have something to learn from.

    A pair is one row, unless its turn numbers pass `turns_per_part`. Then it has a row for each such stretch, so
    that no task holds a conversation of any length. Each text is then the concatenation of its parts in order.

    Repeated rows count once. Turns with the same number are ordered by role and text, and those without a number
    come before turn 0. A null role or text is empty. A missing side has no turns, and rows of any other side are
    ignored. Rows without a pair id form one pair.
    """
    if turns_per_part < 1:
        raise InputError("turns_per_part must be at least 1")
    filled = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    part = F.floor(F.zeroifnull("turn") / turns_per_part).alias("part")
    turns = turns.select("pair_id", part, "side", "turn", *filled).filter(
        F.col("side").isin(*SIDES)
    )

    parts = lookup(
        _compare_parts(turns), _find_early_divergences(turns), ["pair_id"], "left"
    )
    n_shared = F.when(F.col("part") > F.col("fork"), 0).otherwise(F.col("n_equal"))
    rest = {side: F.slice(side, n_shared + 1, F.size(side)) for side in SIDES}
    formatted = parts.select(
        "pair_id",
        "part",
        n_shared.alias("n_prompt_turns"),
        template.render(F.slice("chosen", 1, n_shared)).alias("prompt"),
        *(template.render(rest[side]).alias(side) for side in SIDES),
        *(template.mask(rest[side]).alias(f"{side}_mask") for side in SIDES),
    )
    return formatted.withColumn(
        "trainable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    )


def _compare_parts(turns: DataFrame) -> DataFrame:
    """For each part of each pair, the turns of both sides in order, and how many leading ones are equal."""
    turn = F.struct("turn", "role", "text")
    sides = (
        F.sort_array(F.collect_set(F.when(F.col("side") == side, turn))).alias(side)
        for side in SIDES
    )
    equal = F.zip_with(*SIDES, lambda one, other: one.eqNullSafe(other))
    n_equal = F.array_position(F.array_append(equal, False), False) - 1
    return (
        turns.groupBy("pair_id", "part")
        .agg(*sides)
        .withColumn("n_equal", n_equal.cast("int"))
    )


def _find_early_divergences(turns: DataFrame) -> DataFrame:
    """For the pairs whose sides differ before their last part, the first such part. Only digests are shuffled."""
    parts = _compare_parts(turns.withColumn("text", F.sha2("text", 256)))
    differs = F.col("n_equal") < F.greatest(*map(F.size, SIDES))
    fork = F.min(F.when(differs, F.col("part"))).alias("fork")
    forks = parts.groupBy("pair_id").agg(fork, F.max("part").alias("end"))
    forks, n_forks = materialize_and_measure(
        forks.filter(F.col("fork") < F.col("end")).drop("end"), F.count("*")
    )
    return broadcast_if_small(forks, n_forks)
