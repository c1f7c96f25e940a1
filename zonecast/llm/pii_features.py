"""Generate candidate PII segments from text and extract their segment-level features."""

import bisect
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from zonecast.llm.pii_patterns import Span, is_card
from zonecast.llm.semi_crf import Lattice

MAX_ENTITY_TOKENS = 9

# Every entity contains an anchor: the last character of a match of this Arrow-compatible regex.
ANCHOR_PATTERN = (
    r"[0-9]+|@|[\[(]at[\])]| dot\b|AKIA"
    r"|\b(?:Mrs?|Ms|Dr|Prof|Dear|name is|[Nn]ame:)\.? [A-Z]"
    r"|(?i:password|passwd|secret|token|key)\W{0,2}[=:]\W{0,3}\w"
)

_ANCHOR_REGEX = re.compile(ANCHOR_PATTERN, re.ASCII)
_TOKEN = re.compile(
    r"[\[(](?:at|dot)[\])]|(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b|\w++(?:[-./+@]\w++)*+|\S"
)
_RUN = re.compile(r"\d+|[^\W\d_]+")
_HEXADECIMAL = re.compile("[0-9a-f]+")
# Context size on each side of an anchor, and maximum distance from a region's first to last anchor.
_CONTEXT_CHARS = 100
_REGION_CHARS = 2000

# Word classes for keywords that occur inside entities.
_WORD_CLASSES = {
    **dict.fromkeys(["at", "[at]", "(at)", "@"], "AT"),
    **dict.fromkeys(["dot", "[dot]", "(dot)"], "DOT"),
    **dict.fromkeys("com edu gov info io net org".split(), "DOMAIN"),
    **dict.fromkeys(
        "ave avenue boulevard drive lane rd road street way".split(), "STREET"
    ),
    **dict.fromkeys(
        "january february march april may june july august".split(), "MONTH"
    ),
    **dict.fromkeys("september october november december".split(), "MONTH"),
}


def _run_shape(run: re.Match) -> str:
    if run[0].isdigit():
        return str(min(len(run[0]), 20))
    return "X" if run[0].isupper() else "Xx" if run[0][0].isupper() else "x"


def _token_shape(token: str) -> str:
    """Encode letter runs by case, digit runs by length and random-looking tokens by character set."""
    if word_class := _WORD_CLASSES.get(token.lower()):
        return word_class
    if token.count(":") > 2:
        return "colons"
    shape, n_runs = _RUN.subn(_run_shape, token)
    looks_random = len(token) >= 8 and n_runs >= 3 or len(token) >= 16 and n_runs >= 2
    if looks_random and token.replace("_", "").isalnum():
        return (
            "hex"
            if _HEXADECIMAL.fullmatch(token)
            else "MIXED" if token.isupper() else "mixed"
        )
    return shape if len(token) < 16 else f"long {shape[:24]}"


def _has_iban_checksum(candidate: str) -> bool:
    if not (15 <= len(candidate) <= 34 and candidate.isascii() and candidate.isalnum()):
        return False
    number = "".join(str(int(char, 36)) for char in candidate[4:] + candidate[:4])
    return (
        candidate[:2].isupper() and candidate[2:4].isdigit() and int(number) % 97 == 1
    )


def _extract_segment_features(
    tokens: Sequence[str], shapes: Sequence[str], start: int, end: int
) -> list[str]:
    segment_shapes = shapes[start:end]
    segment_text = "".join(tokens[start:end])
    full_shape = " ".join(segment_shapes)
    coarse_shape = re.sub(r"\d+", "9", full_shape)
    prev_shape = "".join(shapes[max(start - 1, 0) : start])
    next_shape = "".join(shapes[end : end + 1])
    cues = [
        token.lower()
        for token in tokens[max(start - 4, 0) : start]
        if token[0].isalpha()
    ]
    return [
        f"width {end - start}",
        f"shape {full_shape}",
        f"rough {coarse_shape}",
        f"first {segment_shapes[0]}",
        f"last {segment_shapes[-1]}",
        f"digits {min(sum(map(str.isdigit, segment_text)), 20)}",
        f"opening {segment_text[:4] if len(tokens[start]) >= 16 else ''}",
        f"iban checksum {segment_text[2:4].isdigit() and _has_iban_checksum(segment_text)}",
        f"card checksum {full_shape if segment_text.replace('-', '').isdigit() and is_card(segment_text) else ''}",
        f"before {prev_shape}",
        f"entry {prev_shape} {segment_shapes[0]}",
        f"exit {segment_shapes[-1]} {next_shape}",
        f"nearest cue {cues[-1:]}",
        *(f"cue {cue}" for cue in cues),
        *(
            f"pair {left} {right}"
            for left, right in zip(segment_shapes, segment_shapes[1:])
        ),
    ]


def _build_lattice(tokens: Sequence[str], anchor_indices: set[int]) -> Lattice:
    shapes = list(map(_token_shape, tokens))
    segments = [
        (start, end)
        for start in range(len(tokens))
        for end in range(start + 1, min(start + MAX_ENTITY_TOKENS, len(tokens)) + 1)
        if tokens[end - 1][-1].isalnum()
        and not anchor_indices.isdisjoint(range(start, end))
    ]
    segment_features = [
        _extract_segment_features(tokens, shapes, *segment) for segment in segments
    ]
    hashes = np.zeros(
        (len(segments), max(map(len, segment_features), default=1)), np.uint32
    )
    for row, features in zip(hashes, segment_features):
        row[: len(features)] = [zlib.crc32(feature.encode()) for feature in features]
    return Lattice(len(tokens), *np.array(segments, int).reshape(-1, 2).T, hashes)


def _group_anchors(text: str, start: int, end: int) -> Iterator[list[int]]:
    group = []
    for match in _ANCHOR_REGEX.finditer(text, start, end):
        offset = match.end() - 1
        if group and (
            offset > group[-1] + _CONTEXT_CHARS or offset > group[0] + _REGION_CHARS
        ):
            yield group
            group = []
        group.append(offset)
    if group:
        yield group


def build_lattices(
    text: str, pattern_spans: Sequence[Span]
) -> Iterator[tuple[Lattice, list[re.Match]]]:
    """Yield the candidate lattice and tokens of each region around anchors outside `pattern_spans`."""
    gap_start = 0
    for gap_end, next_start in sorted(
        [*(span[1:3] for span in pattern_spans), (len(text), len(text))]
    ):
        for anchors in _group_anchors(text, gap_start, gap_end):
            start = max(gap_start, anchors[0] - _CONTEXT_CHARS)
            tokens = list(
                _TOKEN.finditer(text, start, min(gap_end, anchors[-1] + _CONTEXT_CHARS))
            )
            anchor_indices = {
                bisect.bisect_right(tokens, offset, key=re.Match.start) - 1
                for offset in anchors
            }
            yield _build_lattice([token[0] for token in tokens], anchor_indices), tokens
        gap_start = max(gap_start, next_start)
