"""Hidden Markov model that assigns a speaker role to each line of a transcript.

Each state encodes a role and whether the line starts or continues a turn. The observed features
are the line's speaker marker, length and final character. Markers are probabilistic evidence
rather than hard delimiters: "Note:" inside an answer remains content, and roles for unknown
speaker names are inferred from turn order and line features.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np

# Common aliases for each role in transcripts.
SPEAKER_NAMES = {
    "system": ("system", "sys", "context", "developer"),
    "user": (
        "user",
        "human",
        "customer",
        "client",
        "question",
        "q",
        "prompt",
        "instruction",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "gpt",
        "answer",
        "a",
        "response",
    ),
}
ROLES = tuple(SPEAKER_NAMES)
SPEAKER_TO_ROLE_INDEX = {
    name: ROLES.index(role) for role in ROLES for name in SPEAKER_NAMES[role]
}
OTHER_NAME, NO_NAME = len(ROLES), len(ROLES) + 1

# Matches "User:", "### Human:", "[bot]", "**Agent:**", "<|user|>" and the like.
SPEAKER_MARKER_PATTERN = re.compile(
    r"[ \t#*\[<|>]{0,8}([^\W\d]\w{0,19})[*|]{0,2}[:\]>][:*]{0,2}(?:[ \t]+|$)"
)

# State 2r starts a turn of role r and 2r + 1 continues it. START_STATE precedes the first line.
START_STATE = 2 * len(ROLES)
NUM_STATES = START_STATE + 1
ANY_STATE = -1

FEATURES, FEATURE_VALUES = 3, 6
END_PUNCTUATION_CLASSES = {"?": 0, ".": 1, "!": 2, ":": 3}


def split_lines(transcript: str) -> list[str]:
    """Split a transcript on LF or CRLF line endings."""
    return transcript.replace("\r\n", "\n").split("\n")


def strip_speaker_marker(line: str) -> str:
    """Remove the leading speaker marker from a line, if present."""
    marker = SPEAKER_MARKER_PATTERN.match(line)
    return line[marker.end() :] if marker else line


def line_features(line: str) -> tuple[int, int, int]:
    """Return the line's speaker class, length bucket and end punctuation class."""
    marker = SPEAKER_MARKER_PATTERN.match(line)
    speaker = (
        SPEAKER_TO_ROLE_INDEX.get(marker[1].lower(), OTHER_NAME) if marker else NO_NAME
    )
    content = line[marker.end() if marker else 0 :].strip()
    length_bucket = min((len(content).bit_length() + 1) // 2, FEATURE_VALUES - 1)
    return (
        speaker,
        length_bucket,
        END_PUNCTUATION_CLASSES.get(content[-1:], len(END_PUNCTUATION_CLASSES)),
    )


@dataclass(frozen=True)
class TurnModel:
    """HMM log-probabilities: ``transitions[from, to]`` and ``emissions[feature, value, state]``."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(
        cls, transitions: np.ndarray = 0, emissions: np.ndarray = 0
    ) -> TurnModel:
        """Build a model from counts plus a weak prior of alternating roles and reliable markers."""
        prior_transitions, prior_emissions = _prior_counts()
        trans_counts = prior_transitions + transitions
        emit_counts = prior_emissions + emissions
        with np.errstate(divide="ignore"):
            return cls(
                *(
                    np.log(n / n.sum(axis=1, keepdims=True))
                    for n in (trans_counts, emit_counts)
                )
            )

    def steps(self, lines: list[str]) -> np.ndarray:
        """Return one log-probability matrix per line, indexed by previous and current state."""
        features = np.array([line_features(line) for line in lines])
        return (
            self.transitions
            + self.emissions[np.arange(FEATURES), features].sum(axis=1)[:, None]
        )


def compose_steps(steps: np.ndarray) -> np.ndarray:
    """Return the max-plus product of the steps: best-path scores by preceding and final state."""
    return reduce(lambda acc, step: (acc[:, :, None] + step).max(axis=1), steps)


def viterbi(
    steps: np.ndarray, initial_state: int = START_STATE, last: int = ANY_STATE
) -> list[int]:
    """Return the most likely state path after ``initial_state``, optionally ending in ``last``."""
    scores, backpointers = steps[0][initial_state], []
    for step in steps[1:]:
        candidate_scores = scores[:, None] + step
        backpointers.append(candidate_scores.argmax(axis=0))
        scores = candidate_scores.max(axis=0)
    path = [int(scores.argmax()) if last == ANY_STATE else last]
    for backpointer in reversed(backpointers):
        path.append(int(backpointer[path[-1]]))
    return path[::-1]


def _prior_counts() -> tuple[np.ndarray, np.ndarray]:
    system, user, assistant = turn_starts = 2 * np.arange(len(ROLES))
    transitions = np.zeros((NUM_STATES, NUM_STATES))
    transitions[:, turn_starts] = 0.2
    transitions[START_STATE, [system, user]] = 2, 6
    for state, next_state in ((system, user), (user, assistant), (assistant, user)):
        transitions[state : state + 2, [state + 1, next_state]] = 5
    emissions = np.ones((FEATURES, FEATURE_VALUES, NUM_STATES))
    speaker_counts = emissions[0]
    speaker_counts[:] = 0.01
    speaker_counts[turn_starts // 2, turn_starts] = speaker_counts[
        NO_NAME, turn_starts + 1
    ] = 20
    (
        speaker_counts[OTHER_NAME, turn_starts],
        speaker_counts[OTHER_NAME, turn_starts + 1],
    ) = (4, 1)
    speaker_counts[NO_NAME, turn_starts] = 0.1
    return transitions, emissions
