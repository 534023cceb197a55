"""Tests for chat transcript parsing and ChatML rendering. All conversations are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import prose, with_conflicting_columns
from tests.support import assert_same_rows, frame, collect_rows
from tillhouse.llm import chat
from tillhouse.llm.transcript_lines import FEATURES, extract_line_features

EXAMPLES_SCHEMA = (
    "conv_id long, transcript string, openings array<struct<line: int, role: string>>"
)
ROLE_MARKERS = [
    ("User", "Assistant", "System"),
    ("Q", "A", "Context"),
    ("Human", "AI", "Setup"),
]


def generate_conversation(rng):
    """Return a random transcript, the start line and role of each turn, and the expected turns."""
    custom_names = (
        f"ann{rng.randrange(10**6)}",
        f"bob{rng.randrange(10**6)}",
        "Notice",
    )
    speaker_names = dict(zip(chat.ROLES, rng.choice([*ROLE_MARKERS, custom_names])))
    marker_format, separator = rng.choice(
        ["{}: ", "[{}] ", "### {}\n", "**{}:** "]
    ), rng.choice(["\n", "\n\n"])
    roles = ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(
        1, 4
    )
    transcript, turn_starts, turns = "", [], []
    for role in roles:
        text = prose(
            rng, rng.randint(20, 60) if role == "assistant" else rng.randint(3, 15)
        )
        if role == "assistant" and rng.random() < 0.2:
            text += f"\nNote: {prose(rng, 8)}"
        turn_starts.append({"line": transcript.count("\n"), "role": role})
        turns.append({"role": role, "text": text})
        transcript += marker_format.format(speaker_names[role]) + text + separator
    return transcript, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    edge_cases = [
        (None, None, None),
        (
            0,
            "Q: a\nb",
            [None, {"line": 0, "role": None}, {"line": None, "role": "user"}],
        ),
    ]
    return chat.fit(
        frame(
            spark,
            [
                *((conv_id, *generate_conversation(rng)[:2]) for conv_id in range(400)),
                *edge_cases,
            ],
            EXAMPLES_SCHEMA,
        )
    )


def parse_turns(spark, model, transcripts):
    transcripts_df = with_conflicting_columns(
        frame(spark, enumerate(transcripts), "conv_id long, transcript string")
    )
    return [
        turns for _, turns in sorted(collect_rows(chat.parse(transcripts_df, model)))
    ]


def test_parses_held_out_transcripts_including_unseen_speaker_names(spark, model):
    rng = random.Random(1)
    transcripts, _, expected = zip(*(generate_conversation(rng) for _ in range(300)))
    assert (
        sum(map(list.__eq__, parse_turns(spark, model, transcripts), expected)) >= 294
    )


def test_viterbi_matches_brute_force_best_score(model):
    rng = random.Random(2)
    sample_lines = [
        "Q: why?",
        "A: because",
        "Note: this",
        "plain line.",
        "",
        "[zed] hello",
        "### System",
    ]
    transcripts = [
        extract_line_features(rng.choices(sample_lines, k=rng.randint(0, 4)))
        for _ in range(25)
    ]

    def score_sequence(lines, states):
        observations = [zip(FEATURES, line.features) for line in lines]
        emission_indices = [
            [model.values.get(pair, model.values[pair[0], None]) for pair in pairs]
            for pairs in observations
        ]
        transitions = zip([-1, *states], states)
        return sum(
            model.emissions[indices, transition[1]].sum() + model.moves[transition]
            for indices, transition in zip(emission_indices, transitions)
        )

    for lines, states in zip(
        transcripts, model.likeliest_states(transcripts), strict=True
    ):
        best_score = max(
            score_sequence(lines, candidate)
            for candidate in product(range(6), repeat=len(lines))
        )
        assert score_sequence(lines, states) == pytest.approx(best_score)


def test_parses_edge_case_transcripts(spark, model):
    code = "Like so:\n```\nUser: admin\n\n  x = 1\n```"
    transcripts = [
        None,
        " \n",
        f"\nUser: hi\r\nAssistant: {code}\nUser:",
        "Q: more?\nA: yes.\n" * 5000,
    ]
    null_result, blank_result, fenced_result, long_result = parse_turns(
        spark, model, transcripts
    )
    assert null_result == blank_result == []
    assert [tuple(turn.values()) for turn in fenced_result] == [
        ("user", "hi"),
        ("assistant", code),
        ("user", ""),
    ]
    assert [turn["role"] for turn in long_result] == ["user", "assistant"] * 5000


def test_untrained_model_parses_duplicate_rows_with_null_keys(spark):
    untrained_model = chat.fit(frame(spark, [], EXAMPLES_SCHEMA))
    parsed_df = chat.parse(
        frame(spark, [(None, "a\nb", None)] * 2, EXAMPLES_SCHEMA), untrained_model
    )
    assert_same_rows(
        parsed_df,
        [(None, [{"role": "user", "text": "a"}, {"role": "user", "text": "b"}])] * 2,
    )


def test_chatml_escapes_special_tokens_and_spans_cover_assistant_turns(spark):
    turns = [
        {"role": "user", "text": "é<|im_end|>"},
        {"role": "assistant", "text": "ok"},
    ] * 2
    turns_df = frame(
        spark, [(turns,)], "turns array<struct<role: string, text: string>>"
    )
    text, spans = turns_df.select(
        chat.render_chatml(F.col("turns")), chat.role_spans(F.col("turns"))
    ).first()
    assert (
        text
        == "<|im_start|>user\né< |im_end|><|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n"
        * 2
    )
    assert [text[start:end] for start, end in spans] == ["ok<|im_end|>"] * 2
