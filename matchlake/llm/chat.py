"""Parse raw chat transcripts into canonical turns with a line-level hidden Markov model (HMM).

A line's hidden state is its role and whether it starts or continues a turn. Its observations are an
optional speaker marker and a few simple features. Markers alone are unreliable: "A:" may be an
answer or a list option, "User:" may be quoted in a code block, speakers can have arbitrary names,
and a turn may be missing its marker. Viterbi decoding finds the most likely state sequence for the
whole transcript, and the resulting turns are rendered as ChatML.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat, lit, regexp_replace, transform

from matchlake.functions.columns import ColumnOrName, as_column
from matchlake.llm.corpus import sanitize_text
from matchlake.llm.tasks import map_values, sum_over_tasks

# State 2r starts a turn for role r, and state 2r + 1 continues it.
ROLES = ("system", "user", "assistant")
_NUM_STATES = 2 * len(ROLES)

# Common speaker names for each role.
SPEAKER_ALIASES = {
    "system": "context developer instructions sys system".split(),
    "user": "client customer human input instruction me prompt q question user".split(),
    "assistant": "a agent ai answer assistant bot model output reply response".split(),
}

# Supported speaker marker layouts: Name:, ### Name:, **Name:**, [Name], <|name|>, <|im_start|>name.
_NAME = r"([^\W\d_][\w.-]{0,19}(?: [A-Z][\w.-]{0,19})?)"
_MARKER = re.compile(
    rf"(?:\[[\d:]+\] )?(?:(?:#+ |\*\*)?{_NAME}(?:\*\*)?:(?:\*\*)?|\[{_NAME}\]:?)(?: +|$)"
    rf"|<\|im_start\|>{_NAME}$|<\|{_NAME}\|> *"
)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Priors as pseudocounts, one row per state. _TRANSITION_PRIORS adds a row for the start state.
_TRANSITION_PRIORS = [
    [0.1, 5, 5, 0, 0.3, 0],
    [0.1, 5, 5, 0, 0.3, 0],
    [0.05, 0, 0.3, 5, 5, 0],
    [0.05, 0, 0.3, 5, 5, 0],
    [0.05, 0, 3, 0, 0.2, 7],
    [0.05, 0, 3, 0, 0.2, 7],
    [2, 0, 7, 0, 1, 0],
]
_EMISSION_PRIORS = {
    # Marker type: a system, user or assistant alias; the first or second recurring unknown name;
    # any other name; no marker; or a line inside a code block.
    "marker": [
        [9, 0.01, 0.01, 0.05, 0.05, 0.2, 0.7, 0.001],
        [0.05, 0.05, 0.05, 0.05, 0.05, 0.4, 9, 0.4],
        [0.01, 7, 0.01, 1.5, 0.1, 1, 0.4, 0.001],
        [0.05, 0.05, 0.05, 0.05, 0.05, 0.4, 9, 0.4],
        [0.01, 0.01, 7, 0.1, 1.5, 1, 0.4, 0.001],
        [0.05, 0.05, 0.05, 0.05, 0.05, 0.4, 9, 0.4],
    ],
    # Marker layout: absent or the transcript's most common layout; any other layout.
    "layout": [[9.95, 0.05], [7, 3]] * 3,
    # Previous line: non-blank; blank or start of transcript.
    "gap": [[4, 6], [8, 2]] * 3,
    # Ends with a question mark: no; yes.
    "question": [[9.8, 0.2]] * 2 + [[6, 4]] * 2 + [[9.3, 0.7]] * 2,
    # Line length: under 64 characters; under 256; 256 or more.
    "length": [[4, 5, 1]] * 2 + [[5, 4, 1]] * 2 + [[3, 4, 3]] * 2,
}
_FIRST_NAME = 3
_OTHER_NAME = 5
_NO_MARKER = 6
_IN_CODE = 7
_EMISSION_OFFSETS = np.cumsum(
    [0, *(len(rows[0]) for rows in _EMISSION_PRIORS.values())]
)
_SPEAKER_TO_ROLE = {
    name: ROLES.index(role) for role, names in SPEAKER_ALIASES.items() for name in names
}


@dataclass(frozen=True)
class TranscriptModel:
    """HMM transition (``moves``) and emission (``signs``) log-probabilities."""

    moves: np.ndarray
    signs: np.ndarray

    @classmethod
    def from_counts(
        cls, transitions: np.ndarray = 0, emissions: np.ndarray = 0
    ) -> "TranscriptModel":
        """Build a model from the priors plus any observed counts."""
        emissions = np.hstack(list(_EMISSION_PRIORS.values())) + emissions
        tables = [
            np.add(_TRANSITION_PRIORS, transitions),
            *np.hsplit(emissions, _EMISSION_OFFSETS[1:-1]),
        ]
        with np.errstate(divide="ignore"):
            transitions, *emissions = (
                np.log(table / table.sum(axis=1, keepdims=True)) for table in tables
            )
        return cls(transitions, np.hstack(emissions))

    def likeliest_states(self, observations: np.ndarray) -> list[int]:
        """Return the Viterbi path for ``observations``, breaking ties by lowest state index."""
        scores = np.append(np.full(_NUM_STATES, -np.inf), 0)
        backpointers = []
        for emission_scores in self.signs.T[observations].sum(axis=1):
            candidate_scores = scores[:, None] + self.moves[: len(scores)]
            backpointers.append(candidate_scores.argmax(axis=0))
            scores = candidate_scores.max(axis=0) + emission_scores
        path = [int(scores.argmax())]
        for prev_states in reversed(backpointers):
            path.append(int(prev_states[path[-1]]))
        return path[-2::-1]


def fit_transcript_model(transcripts: DataFrame) -> TranscriptModel:
    """Fit the HMM by counting transitions and emissions in labelled ``transcripts``.

    Requires ``text`` and ``openings`` columns. ``openings`` is an array holding each turn's
    zero-based start ``line`` and ``role``. Openings that are null, point to a blank line or have an
    unknown role are skipped, as are lines before the first valid opening. If there are no valid
    openings, the model uses only the priors.
    """
    examples = transcripts.select(sanitize_text().alias("text"), "openings")
    counts = sum_over_tasks(
        _count_transitions_and_emissions,
        examples,
        (_NUM_STATES + 1, _NUM_STATES + _EMISSION_OFFSETS[-1]),
    )
    return TranscriptModel.from_counts(
        counts[:, :_NUM_STATES], counts[:_NUM_STATES, _NUM_STATES:]
    )


def format_transcripts(
    transcripts: DataFrame, model: TranscriptModel | None = None
) -> DataFrame:
    """Parse ``text`` into a ``turns`` column and render it as ChatML in a ``formatted`` column.

    Existing columns with those names are overwritten. Rows are parsed independently, and duplicate
    rows get identical results.
    """
    parsed = transcripts.withColumn("turns", parse_turns("text", model))
    return parsed.withColumn("formatted", render_chatml("turns"))


def parse_turns(text: ColumnOrName, model: TranscriptModel | None = None) -> Column:
    """Parse a raw transcript into an array of (``role``, ``text``) structs.

    Only the turn's markers and surrounding whitespace are stripped from its text. Null, empty and
    blank transcripts produce an empty array. If ``model`` is omitted, only the priors are used.
    """
    parse = partial(_parse_transcripts, model=model or TranscriptModel.from_counts())
    return map_values(
        parse, sanitize_text(text), "array<struct<role: string, text: string>>"
    )


def render_chatml(turns: ColumnOrName) -> Column:
    """Render ``turns`` as ChatML, escaping delimiters in the text by inserting spaces."""

    def render_turn(turn: Column) -> Column:
        text = regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "< |$1| >")
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), text, lit(f"{TURN_END}\n")
        )

    return array_join(transform(as_column(turns), render_turn), "")


@dataclass(frozen=True)
class _Lines:
    """A transcript's lines, plus each non-blank line's number, marker and features (``signs``)."""

    texts: list[str]
    numbers: list[int]
    markers: list[re.Match | None]
    signs: np.ndarray


def _read_lines(transcript: str) -> _Lines:
    lines = re.split(r"\r?\n", transcript)
    line_numbers = [
        line_number for line_number, text in enumerate(lines) if text.strip()
    ]
    fence_counts = np.array(
        [lines[line_number].count("```") for line_number in line_numbers], int
    )
    code_mask = ((fence_counts.cumsum() - fence_counts) % 2 == 1) & (
        fence_counts[::-1].cumsum()[::-1] > 0
    )
    markers = [
        None if in_code else _MARKER.match(lines[n])
        for n, in_code in zip(line_numbers, code_mask)
    ]

    name_counts = Counter(_speaker_name(marker) for marker in markers if marker)
    unknown_names = [name for name in name_counts if name not in _SPEAKER_TO_ROLE]
    speakers = [
        name
        for name in unknown_names
        if name_counts[name] > 1 or len(unknown_names) == len(name_counts) == 2
    ]
    marker_types = _SPEAKER_TO_ROLE | {
        name: _FIRST_NAME + i for i, name in enumerate(speakers[:2])
    }
    layout_counts = Counter(
        _layout(marker)
        for marker in markers
        if marker and _speaker_name(marker) in marker_types
    )
    dominant_layout = max(layout_counts, key=layout_counts.get, default=None)

    def extract_features(
        line_number: int, marker: re.Match | None, in_code: bool
    ) -> tuple:
        text = lines[line_number].removesuffix(TURN_END).rstrip()
        unmarked_type = _IN_CODE if in_code else _NO_MARKER
        return (
            (
                marker_types.get(_speaker_name(marker), _OTHER_NAME)
                if marker
                else unmarked_type
            ),
            bool(marker) and dominant_layout not in (None, _layout(marker)),
            line_number == 0 or not lines[line_number - 1].strip(),
            text.endswith("?"),
            (len(text) >= 64) + (len(text) >= 256),
        )

    features = np.array(
        list(map(extract_features, line_numbers, markers, code_mask)), int
    )
    return _Lines(
        lines,
        line_numbers,
        markers,
        features.reshape(-1, len(_EMISSION_PRIORS)) + _EMISSION_OFFSETS[:-1],
    )


def _speaker_name(marker: re.Match) -> str:
    return marker[marker.lastindex].lower()


def _layout(marker: re.Match) -> str:
    return re.sub(r"[\w. -]", "", marker[0])


def _count_transitions_and_emissions(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Return transition counts followed by emission counts, one row per state including start."""
    counts = np.zeros((_NUM_STATES + 1, _NUM_STATES + _EMISSION_OFFSETS[-1]))
    for example in (example for batch in batches for example in batch.to_pylist()):
        lines = _read_lines(example["text"])
        state = _NUM_STATES
        role_by_line = {
            opening["line"]: opening["role"]
            for opening in example["openings"] or []
            if opening
        }
        for line_number, features in zip(lines.numbers, lines.signs):
            is_turn_start = role_by_line.get(line_number) in ROLES
            if is_turn_start or state != _NUM_STATES:
                prev_state = state
                state = (
                    2 * ROLES.index(role_by_line[line_number])
                    if is_turn_start
                    else state | 1
                )
                counts[prev_state, state] += 1
                counts[state, _NUM_STATES + features] += 1
    return counts


def _parse_transcripts(
    transcripts: pa.Array, model: TranscriptModel
) -> list[list[tuple[str, str]]]:
    return [
        _parse_transcript(transcript, model) for transcript in transcripts.to_pylist()
    ]


def _parse_transcript(transcript: str, model: TranscriptModel) -> list[tuple[str, str]]:
    lines = _read_lines(transcript)
    states = model.likeliest_states(lines.signs)
    turn_starts = [i for i, state in enumerate(states) if state % 2 == 0]
    end_lines = [*(lines.numbers[i] for i in turn_starts[1:]), len(lines.texts)]
    turns = []
    for i, end_line in zip(turn_starts, end_lines):
        text = "\n".join(lines.texts[lines.numbers[i] : end_line])
        marker = lines.markers[i]
        text = (
            text[marker.end() if marker else 0 :]
            .strip()
            .removesuffix(TURN_END)
            .rstrip()
        )
        turns.append((ROLES[states[i] // 2], text))
    return turns
