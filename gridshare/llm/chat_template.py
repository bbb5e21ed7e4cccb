"""Reversible chat template that delimits turns with role markers and escapes content to prevent marker injection."""

import re
from collections.abc import Iterator

BEGIN = "<s>"
TARGET_ROLE = "assistant"
SYSTEM_ROLE = "system"

# Opening and closing markers for the standard roles. Other role names go between the first two OTHER_ROLE_MARKERS.
MARKERS = {
    SYSTEM_ROLE: ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    TARGET_ROLE: ("[REPLY]", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")
CONTROL_STRINGS = (
    BEGIN,
    *(marker for pair in MARKERS.values() for marker in pair),
    *OTHER_ROLE_MARKERS,
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in MARKERS.items()}


def escape(text: str) -> str:
    r"""Double each backslash and insert one into each control string: ``</s>`` becomes ``<\/s>``."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Restore the original text from the output of ``escape``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening marker, escaped text and closing marker."""
    opening, closing = MARKERS.get(role) or (
        OTHER_ROLE_MARKERS[0] + escape(role) + OTHER_ROLE_MARKERS[1],
        OTHER_ROLE_MARKERS[2],
    )
    return opening, escape(text), closing


def split_at_markers(formatted: str) -> list[str]:
    """Split into alternating text and control strings. The first and last elements are text and may be empty."""
    return _CONTROL_PATTERN.split(formatted)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn."""
    parts, role = split_at_markers(formatted), ""
    for marker, text in zip(parts[1::2], parts[2::2]):
        if marker == OTHER_ROLE_MARKERS[0]:
            role = unescape(text)
        elif marker == OTHER_ROLE_MARKERS[1] or marker in _ROLE_BY_OPENING_MARKER:
            yield _ROLE_BY_OPENING_MARKER.get(marker, role), unescape(text)
