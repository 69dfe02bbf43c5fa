"""Chat templates that define role transitions, turn markers and loss masking."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class Role(NamedTuple):
    """The turn markers, allowed state transitions and loss flags for one role."""

    prefix: str
    suffix: str
    followed_by: Collection[str]
    may_start: bool = False
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_suffix: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format: ``opening``, then each turn's text between its role's prefix and suffix.

    For an unknown role, the role name goes between the first two markers of ``other_role`` and the
    text between the last two. The control strings are the markers stripped of surrounding whitespace.
    Escaping inserts a backslash after the first character of each control string and doubles existing
    backslashes, so text is never mistaken for a marker and can be restored exactly.
    """

    opening: str
    roles: Mapping[str, Role]
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")

    def __post_init__(self):
        prefixes = [role.prefix.strip() for role in self.roles.values()]
        if not all(prefixes) or len(set(prefixes)) < len(prefixes):
            raise ValueError("every role needs a prefix of its own")
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError("a marker needs at least two characters and no backslash")

    @cached_property
    def controls(self) -> list[str]:
        """The control strings that must be escaped in turn text."""
        markers = [marker for role in self.roles.values() for marker in role[:2]]
        markers += [self.opening, *self.other_role]
        return sorted({marker.strip() for marker in markers} - {""})

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in ``text``."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def parse_turn(self, formatted: str) -> tuple[str, str]:
        """Parse a formatted turn, which must exclude ``opening``, into its role and original text."""
        for name, role in self.roles.items():
            if formatted.startswith(role.prefix) and formatted.endswith(role.suffix):
                return name, unescape(
                    formatted.removeprefix(role.prefix).removesuffix(role.suffix)
                )
        prefix, separator, suffix = map(re.escape, self.other_role)
        if match := re.fullmatch(
            f"{prefix}(.*?){separator}(.*){suffix}", formatted, re.DOTALL
        ):
            return unescape(match[1]), unescape(match[2])
        raise ValueError(f"not a turn of this template: {formatted[:80]!r}")


def unescape(text: str) -> str:
    """Undo ``ChatTemplate.escape``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


INSTRUCT_TEMPLATE = ChatTemplate(
    opening="<s>",
    roles={
        "system": Role("<<SYS>>\n", "\n<</SYS>>\n", ["user"], may_start=True),
        "user": Role("[INST] ", " [/INST]", ["assistant"], may_start=True),
        "assistant": Role(
            "[ANSWER] ", "</s>", ["user"], may_end=True, loss_on_text=True
        ),
    },
)
