"""Tests for preference pair formatting. All chat turns are synthetic."""

import random

from bidloom.llm.preferences import ChatTemplate, format_preferences, explode_turns
from tests.compare import collect_sorted_rows

SHORT_TEMPLATE = ChatTemplate(
    before_role="<", after_role=">", after_text="|", trained_role="a"
)


def format_turns(spark, turns, **options):
    schema = "pair_id int, side string, turn bigint, role string, text string"
    turns_df = spark.createDataFrame(turns, schema).selectExpr(
        "*", "1 AS prompt", "2 AS part"
    )
    return format_preferences(turns_df, SHORT_TEMPLATE, **options)


def make_preference_pair(pair_id, chosen, rejected):
    sides = {"chosen": chosen, "rejected": rejected}
    return [
        (pair_id, side, turn_index, *turn)
        for side, turns in sides.items()
        for turn_index, turn in enumerate(turns)
    ]


def get_trained_spans(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def test_shared_prefix_becomes_prompt_and_loss_mask_covers_only_assistant_turns(spark):
    prefix = [("u", "hi"), ("a", "yes?"), ("u", "2+2")]
    chosen = [("a", "4 🙂"), ("u", "thanks"), ("a", "bye")]
    rejected = [("a", "5"), ("u", "thanks")]
    (row,) = format_turns(
        spark, make_preference_pair(1, prefix + chosen, prefix + rejected)
    ).collect()
    assert (row.status, row.n_prompt_turns, row.prompt) == (
        "ok",
        3,
        "<u>hi|<a>yes?|<u>2+2|",
    )
    assert (row.chosen, row.rejected) == (
        "<a>4 🙂|<u>thanks|<a>bye|",
        "<a>5|<u>thanks|",
    )
    assert (get_trained_spans(row, "chosen"), get_trained_spans(row, "rejected")) == (
        ["4 🙂|", "bye|"],
        ["5|"],
    )


def test_flags_degenerate_pairs(spark):
    question, answer = ("u", "q"), ("a", "x")
    turns = [
        *make_preference_pair(1, [question, answer], [question, answer]),
        *make_preference_pair(2, [question, answer], [question]),
        *make_preference_pair(3, [question, answer], [("a", "q"), answer]),
        *make_preference_pair(4, [], [question]),
    ]
    assert collect_sorted_rows(
        format_turns(spark, turns), "pair_id", "status", "prompt", "rejected"
    ) == [
        (1, "identical", "<u>q|<a>x|", ""),
        (2, "empty_completion", "<u>q|", ""),
        (3, "empty_prompt", "", "<a>q|<a>x|"),
        (4, "empty_completion", "", "<u>q|"),
    ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    shared_turns = [
        (None, None, "first"),
        (5, "u", None),
        (5, "u", None),
        (5, "s", "tie"),
    ]
    turns = [
        (1, side, *turn) for side in ("chosen", "rejected") for turn in shared_turns
    ]
    turns += [(1, "chosen", 9, "a", "y" * 100_000), (1, "rejected", 9, "a", "")]
    turns += [(None, "chosen", 0, "u", "no pair"), (1, None, 0, "u", "no side")]
    (row,) = format_turns(spark, turns).collect()
    assert row.prompt == "<unknown>first|<s>tie|<u>|"
    assert (get_trained_spans(row, "chosen"), get_trained_spans(row, "rejected")) == (
        ["y" * 100_000 + "|"],
        ["|"],
    )
    assert format_turns(spark, []).collect() == []


def test_splits_long_conversations_into_parts_losslessly(spark):
    rng, pairs = random.Random(1), {}
    for pair_id in range(30):
        shared_turns, *continuations = (
            [(rng.choice("ua"), rng.choice("xy")) for _ in range(rng.randint(1, 11))]
            for _ in range(3)
        )
        pairs[pair_id] = [
            shared_turns + continuation + shared_turns for continuation in continuations
        ]
    turns = [
        turn
        for pair_id, sides in pairs.items()
        for turn in make_preference_pair(pair_id, *sides)
    ]
    rows = format_turns(spark, turns, turns_per_part=4).orderBy("part").collect()

    for pair_id, (chosen, rejected) in pairs.items():
        parts = [row for row in rows if row.pair_id == pair_id]
        prefix_len = max(
            n for n in range(len(chosen) + 1) if chosen[:n] == rejected[:n]
        )
        expected = {
            "prompt": chosen[:prefix_len],
            "chosen": chosen[prefix_len:],
            "rejected": rejected[prefix_len:],
        }
        for column, turns in expected.items():
            assert "".join(row[column] for row in parts) == "".join(
                f"<{r}>{t}|" for r, t in turns
            )
        answers = [f"{text}|" for role, text in chosen[prefix_len:] if role == "a"]
        assert [
            text for row in parts for text in get_trained_spans(row, "chosen")
        ] == answers


def test_formats_message_lists_without_python_udfs(spark):
    make_messages_sql = "array(('user' AS role, 'q' AS text), ('assistant' AS role, '{}' AS text))".format
    pairs = spark.range(1).selectExpr(
        "id AS pair_id",
        f"{make_messages_sql('good')} AS chosen",
        f"{make_messages_sql('bad')} AS rejected",
    )
    result = format_preferences(explode_turns(pairs))
    assert collect_sorted_rows(result, "prompt", "rejected") == [
        ("<|im_start|>user\nq<|im_end|>\n", "<|im_start|>assistant\nbad<|im_end|>\n")
    ]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
