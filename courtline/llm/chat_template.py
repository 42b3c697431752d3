"""Render and parse a chat template, escaping messages to prevent control marker injection.

Within a message, backslashes are doubled and a backslash is inserted after each marker's first
character. No marker contains a bracket that could start another, so markers never overlap.
"""

import re
from collections.abc import Iterator

# Opening and closing turn markers for each role.
MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
START = "<s>"
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_TEXT = "[/TEXT]"
CONTROL_STRINGS = (
    START,
    ROLE,
    TEXT,
    END_TEXT,
    *(m for pair in MARKERS.values() for m in pair),
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_MARKER = {prefix: role for role, (prefix, _) in MARKERS.items()}


def escape(text: str) -> str:
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return the prefix, escaped text and suffix. Roles without markers are named in the prefix."""
    prefix, suffix = MARKERS.get(role) or (f"{ROLE}{escape(role)}{TEXT}", END_TEXT)
    return prefix, escape(text), suffix


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn."""
    parts = _CONTROL_PATTERN.split(formatted)
    role = ""
    for marker, content in zip(parts[1::2], parts[2::2]):
        if marker == ROLE:
            role = unescape(content)
        elif marker == TEXT or marker in _ROLE_BY_MARKER:
            yield _ROLE_BY_MARKER.get(marker, role), unescape(content)
