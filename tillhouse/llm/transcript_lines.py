"""Extract per-line features from a chat transcript for identifying speaker roles."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

# Common patterns for a speaker marker at the start of a line, keyed by style name.
_MARKER_STYLES = {
    "token": r"<\|NAME\|>",
    "tag": r"<NAME>",
    "bracket": r"\[NAME\]:?",
    "heading": r"\#{1,4} ?NAME(?::|\s*$)",
    "bold": r"\*\*NAME(?::\*\*|\*\*:)",
    "colon": r"NAME:(?=\s|$)",
}
_SPEAKER_PATTERN = r"[^\W\d_][\w.-]{0,23}(?: [\w.-]{1,24})?"
_TIMESTAMP_PATTERN = r"[\[(]?\d{1,2}:\d\d(?::\d\d)?[\])]? "
_STYLES_PATTERN = "|".join(
    pattern.replace("NAME", f"(?P<{style}>{_SPEAKER_PATTERN})")
    for style, pattern in _MARKER_STYLES.items()
)
_MARKER_RE = re.compile(f" {{0,3}}(?:{_TIMESTAMP_PATTERN})?(?:{_STYLES_PATTERN}) ?")

FEATURES = ("label", "marker", "gap", "length", "ending")


class Line(NamedTuple):
    """A non-blank line: its ``number``, the length of its candidate speaker marker, and its :data:`FEATURES`."""

    number: int
    marker_length: int
    features: tuple[str, ...]


def extract_line_features(lines: list[str]) -> list[Line]:
    """Return the features of each non-blank line.

    ``label`` is the lowercased speaker name. ``marker`` records whether the marker uses the transcript's dominant style
    and how it relates to earlier ones, so roles can be inferred for unknown names. Markers in fenced code are ignored.
    """
    markers = _find_markers(lines)
    style_counts = Counter(marker.lastgroup for marker in markers.values())
    dominant_style = max(style_counts, key=style_counts.__getitem__, default=None)
    parsed_lines = []
    recent_speakers = ["", ""]
    seen_speakers = set()
    gap = "first"
    for line_number, line in enumerate(lines):
        content = line.rstrip()
        if not content:
            gap = "blank" if parsed_lines else gap
            continue
        label, relation, marker_length = "", "none", 0
        if marker := markers.get(line_number):
            label = marker[marker.lastgroup].lower()
            marker_length = marker.end()
            if marker.lastgroup != dominant_style:
                relation = "odd style"
            elif label == recent_speakers[-1]:
                relation = "same speaker"
            else:
                relation = (
                    "answer"
                    if label == recent_speakers[0]
                    else "earlier speaker" if label in seen_speakers else "new speaker"
                )
                recent_speakers = [recent_speakers[-1], label]
                seen_speakers.add(label)
        body = content[marker_length:]
        ending = body[-1:] if body[-1:] in ".?!:" else "other"
        # Blank lines are a stronger signal in transcripts without markers, so those get separate feature values.
        prefix = "" if markers else "unmarked "
        features = (
            prefix + label,
            prefix + relation,
            prefix + gap,
            str(len(body).bit_length()),
            ending,
        )
        parsed_lines.append(Line(line_number, marker_length, features))
        gap = "none"
    return parsed_lines


def _find_markers(lines: list[str]) -> dict[int, re.Match]:
    fences = [index for index, line in enumerate(lines) if line.startswith("```")]
    fenced_lines = {
        index
        for opening, closing in zip(fences[::2], fences[1::2])
        for index in range(opening, closing)
    }
    return {
        index: match
        for index, match in enumerate(map(_MARKER_RE.match, lines))
        if match and index not in fenced_lines
    }
