"""Parse raw chat transcripts into canonical turns, inferring roles with a hidden Markov model.

Each non-blank line is in one of two states per role: it either starts a turn or continues one. The states emit the
features from :mod:`~tillhouse.llm.transcript_lines`. Decoding a whole transcript at once distinguishes real speaker
markers from lines that only resemble them, and assigns roles to unseen speaker names and to unmarked turns.

A *turns* column is an array of structs with ``role`` and ``text`` fields.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.tasks import Columns, map_chunks
from tillhouse.llm.transcript_lines import FEATURES, Line, extract_line_features

ROLES = ("user", "assistant", "system")

# ChatML special tokens.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SMOOTHING = 0.1
_TRANSITION_FEATURE = "move"


@dataclass(frozen=True)
class RoleModel:
    """Log-probabilities of an HMM in which state ``2r`` starts a turn of role ``r`` and ``2r + 1`` continues it.

    ``moves`` is the transition matrix, with the initial state distribution as its last row. ``values`` maps a
    (feature, value) pair to its row in ``emissions``; a value of None is the fallback for rare values.
    """

    roles: Sequence[str]
    moves: np.ndarray
    values: Mapping[tuple[str, str | None], int]
    emissions: np.ndarray

    def likeliest_states(
        self, transcripts: Sequence[Sequence[Line]]
    ) -> list[np.ndarray]:
        """Run Viterbi decoding one line at a time, vectorized across transcripts. Ties go to the lower state index."""
        fallback_rows = {feature: self.values[feature, None] for feature in FEATURES}
        emission_rows = [
            self.values.get(observation, fallback_rows[observation[0]])
            for lines in transcripts
            for line in lines
            for observation in zip(FEATURES, line.features)
        ]
        scores = sum(
            self.emissions[column]
            for column in np.array(emission_rows, int).reshape(-1, len(FEATURES)).T
        )
        lengths = np.array([len(lines) for lines in transcripts], int)
        offsets = lengths_to_offsets(lengths)
        longest_first = np.argsort(-lengths)
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        indices_by_step = [
            offsets[longest_first[:count]] + step
            for step, count in enumerate(active_counts)
        ]

        backpointers = np.zeros(scores.shape, np.int16)
        scores[offsets[:-1][lengths > 0]] += self.moves[-1]
        for indices in indices_by_step[1:]:
            path_scores = scores[indices - 1, :, None] + self.moves[:-1]
            backpointers[indices] = path_scores.argmax(axis=1)
            scores[indices] += path_scores.max(axis=1)
        states = scores.argmax(axis=1)
        for indices in reversed(indices_by_step[1:]):
            states[indices - 1] = backpointers[indices, states[indices]]
        return np.split(states, offsets[1:])[:-1]


def fit(
    df: DataFrame,
    roles: Sequence[str] = ROLES,
    max_values: int = 2_000,
    min_count: int = 3,
) -> RoleModel:
    """Fit a role model from transition and feature counts in labelled transcripts.

    Each row has a ``transcript`` and its ``openings``: the zero-based start ``line`` and the ``role`` of each turn.
    Turns with a null or unknown role are ignored. Of the feature values seen at least ``min_count`` times, only the
    ``max_values`` most frequent are collected to the driver and get their own probabilities. With no training
    examples, the model treats every line as starting a turn of the first role.
    """

    def count_observations(batch: pa.RecordBatch) -> Columns:
        counts = Counter()
        for transcript, turn_starts in zip(
            batch["transcript"].to_pylist(), batch["openings"].to_pylist()
        ):
            counts.update(
                _extract_observations(transcript or "", turn_starts or [], roles)
            )
        key_columns = {
            name: [key[i] for key in counts]
            for i, name in enumerate(["feature", "value", "state"])
        }
        return {**key_columns, "count": list(counts.values())}

    num_states = 2 * len(roles)
    labelled_df = df.select(
        F.make_valid_utf8("transcript").alias("transcript"), "openings"
    )
    partial_df = map_chunks(
        labelled_df,
        count_observations,
        "feature string, value string, state int, count long",
        "transcript",
    )
    state_sums = [
        F.sum(F.when(F.col("state") == state, F.col("count")).otherwise(0))
        for state in range(num_states)
    ]
    counts_df = partial_df.rollup("feature", "value").agg(
        F.array(*state_sums).alias("counts"), F.sum("count").alias("total")
    )
    is_required = F.col("value").isNull() | (F.col("feature") == _TRANSITION_FEATURE)
    frequent_df = counts_df.filter(is_required | (F.col("total") >= min_count)).orderBy(
        ~is_required, F.desc("total"), "feature", "value"
    )
    rows = frequent_df.limit(max_values + len(FEATURES) + num_states + 3).collect()
    return _estimate_model(
        roles, {(row.feature, row.value): np.array(row.counts, float) for row in rows}
    )


def parse(
    transcripts_df: DataFrame, model: RoleModel, keys: Sequence[str] = ("conv_id",)
) -> DataFrame:
    """Parse each row's full ``transcript`` and return the ``keys`` columns with a ``turns`` column.

    Only the speaker marker and surrounding blank lines are stripped from a turn, and CRLF is normalized to LF. A null
    or blank transcript has no turns. Rows are parsed independently regardless of their keys, and other columns are
    ignored.
    """

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        raw_lines = [
            _split_lines(transcript or "")
            for transcript in batch["transcript"].to_pylist()
        ]
        line_features = [extract_line_features(lines) for lines in raw_lines]
        decoded = zip(raw_lines, line_features, model.likeliest_states(line_features))
        return {
            "turns": [
                list(_build_turns(*transcript, model.roles)) for transcript in decoded
            ]
        }

    input_df = transcripts_df.select(
        *keys, F.make_valid_utf8("transcript").alias("transcript")
    )
    schema = f"{input_df.select(*keys).schema.toDDL()}, turns array<struct<role: string, text: string>>"
    return map_chunks(input_df, decode_batch, schema, "transcript")


def render_chatml(turns: Column) -> Column:
    """Render turns as ChatML. Special tokens in the text are escaped with a space to prevent turn injection."""
    return F.array_join(
        F.transform(
            turns,
            lambda turn: F.concat(
                _render_header(turn), _render_body(turn), F.lit("\n")
            ),
        ),
        "",
    )


def role_spans(turns: Column, role: str = "assistant") -> Column:
    """Return loss mask spans covering the text and end token of each turn by ``role``.

    ``start`` and ``end`` are character offsets into the output of :func:`render_chatml`.
    """

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["position"] + F.length(_render_header(turn))
        end = start + F.length(_render_body(turn))
        spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == role, spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("position"), spans.alias("spans"))

    initial = F.struct(F.lit(0), F.array()).cast(
        "struct<position: int, spans: array<struct<start: int, end: int>>>"
    )
    return F.aggregate(turns, initial, accumulate_spans)["spans"]


def _render_header(turn: Column) -> Column:
    return F.concat_ws("", F.lit(TURN_START), turn["role"], F.lit("\n"))


def _render_body(turn: Column) -> Column:
    return F.concat_ws(
        "", F.replace(turn["text"], F.lit("<|im_"), F.lit("< |im_")), F.lit(TURN_END)
    )


def _split_lines(transcript: str) -> list[str]:
    return transcript.replace("\r\n", "\n").split("\n")


def _extract_observations(
    transcript: str, turn_starts: Sequence[dict], roles: Sequence[str]
) -> Iterator[tuple[str, str, int]]:
    """Yield (feature, value, state) for each emission and transition in a labelled transcript."""
    role_by_line = {
        start["line"]: start["role"]
        for start in turn_starts
        if start and start["line"] is not None
    }
    pending_starts = sorted(role_by_line, reverse=True)
    role, prev_state = None, 2 * len(roles)
    for line in extract_line_features(_split_lines(transcript)):
        is_continuation = True
        while pending_starts and pending_starts[-1] <= line.number:
            role = role_by_line[pending_starts.pop()]
            is_continuation = False
        state = 2 * roles.index(role) + is_continuation if role in roles else None
        if state is not None:
            yield from (
                (feature, value, state)
                for feature, value in zip(FEATURES, line.features)
            )
            if prev_state is not None:
                yield _TRANSITION_FEATURE, str(prev_state), state
        prev_state = state


def _estimate_model(
    roles: Sequence[str], counts: Mapping[tuple[str, str | None], np.ndarray]
) -> RoleModel:
    """Estimate smoothed log-probabilities from per-state counts. The key (feature, None) holds a feature's total."""
    states = np.arange(2 * len(roles))
    zeros = np.zeros(len(states))
    sources = np.arange(len(states) + 1)
    allowed = (states % 2 == 0) | (states // 2 == sources[:, None] // 2)
    transitions = allowed * (
        np.array(
            [
                counts.get((_TRANSITION_FEATURE, str(source)), zeros)
                for source in sources
            ]
        )
        + _SMOOTHING
    )
    transitions = np.log(
        transitions / transitions.sum(axis=1, keepdims=True),
        where=allowed,
        out=np.full(transitions.shape, -np.inf),
    )

    emissions = {}
    for feature in FEATURES:
        value_counts = {
            key: count
            for key, count in counts.items()
            if key[0] == feature and key[1] is not None
        }
        total = counts.get((feature, None), zeros)
        value_counts[feature, None] = total - sum(value_counts.values())
        emissions |= {
            key: np.log((count + _SMOOTHING) / (total + _SMOOTHING * len(value_counts)))
            for key, count in value_counts.items()
        }
    return RoleModel(
        roles,
        transitions,
        {key: row for row, key in enumerate(emissions)},
        np.array(list(emissions.values())),
    )


def _build_turns(
    lines: list[str],
    line_features: Sequence[Line],
    states: np.ndarray,
    roles: Sequence[str],
) -> Iterator[dict]:
    turn_starts = np.flatnonzero(states % 2 == 0).tolist()
    for start, end in zip(turn_starts, [*turn_starts[1:], len(line_features)]):
        first_line = line_features[start]
        last_line = line_features[end - 1]
        first_text = lines[first_line.number][first_line.marker_length :]
        if first_text.strip() or first_line is last_line:
            turn_lines = [
                first_text,
                *lines[first_line.number + 1 : last_line.number + 1],
            ]
        else:
            turn_lines = lines[line_features[start + 1].number : last_line.number + 1]
        yield {"role": roles[states[start] // 2], "text": "\n".join(turn_lines)}
