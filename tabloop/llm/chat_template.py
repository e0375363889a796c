"""Declarative chat templates that define role markers, allowed role transitions and text escaping."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(
        map(re.escape, sorted(set(strings), key=lambda string: (-len(string), string)))
    )


@dataclass(frozen=True)
class Role:
    """A state in the template's state machine, with its turn markers, allowed transitions and loss flags."""

    opening: str
    closing: str
    followed_by: tuple[str, ...]
    may_start: bool = False
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how a conversation is serialized to text.

    ``begin`` marks the start of a conversation. A turn with an undeclared role uses the three ``other``
    markers to delimit its role and text. All markers and ``reserved`` strings are control strings.
    Within a text, ``escape`` is inserted after the first character of each control string, and literal
    occurrences of ``escape`` are doubled.
    """

    roles: Mapping[str, Role]
    begin: str = ""
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    reserved: tuple[str, ...] = ()
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        openings = [self.other[0], *(role.opening for role in self.roles.values())]
        terminators = [*self.closings, self.other[1]]
        if unknown_roles := {
            name for role in self.roles.values() for name in role.followed_by
        } - set(self.roles):
            raise ValueError(
                f"transitions lead to undeclared roles: {sorted(unknown_roles)}"
            )
        if not all(terminators) or sum(
            a.startswith(b) for a in openings for b in openings
        ) > len(openings):
            raise ValueError(
                "every role needs a closing marker, and an opening marker with which no other starts"
            )
        if len(self.escape) != 1 or any(
            len(control) < 2 or self.escape in control for control in self.controls
        ):
            raise ValueError(
                "the escape is one character; control strings have two or more, and not that one"
            )
        suffixes = {
            marker[start:] for marker in terminators for start in range(1, len(marker))
        }
        if any(
            marker.startswith(suffix) or suffix.startswith(marker)
            for suffix in suffixes
            for marker in terminators
        ):
            raise ValueError(
                "closing markers overlap, so the end of a text would be ambiguous"
            )

    @property
    def closings(self) -> list[str]:
        return [self.other[2], *(role.closing for role in self.roles.values())]

    @property
    def controls(self) -> list[str]:
        openings = (role.opening for role in self.roles.values())
        return [
            string
            for string in (
                self.begin,
                *openings,
                *self.closings,
                *self.other,
                *self.reserved,
            )
            if string
        ]

    def escaped(self, text: Column) -> Column:
        """Escape the text so that it contains no control strings."""
        first_char_pattern = (
            f"(?s)(?={_alternation_pattern([self.escape, *self.controls])})."
        )
        return F.regexp_replace(text, first_char_pattern, f"$0\\{self.escape}")

    def unescaped(self, text: Column) -> Column:
        escape = re.escape(self.escape)
        return F.regexp_replace(text, f"{escape}({escape}?)", "$1")

    def parsed(self, formatted_text: Column) -> Column:
        """Parse a formatted conversation, or any complete turns of one, into ``role`` and ``text`` structs."""
        opening_pattern = _alternation_pattern(
            role.opening for role in self.roles.values()
        )
        before_role, before_text = map(re.escape, self.other[:2])
        pattern = F.lit(
            f"(?s)(?:({opening_pattern})|{before_role}(.*?){before_text})(.*?)(?:{_alternation_pattern(self.closings)})"
        )
        role_by_opening = F.create_map(
            *(
                F.lit(item)
                for name, role in self.roles.items()
                for item in (role.opening, name)
            )
        )
        openings, other_roles, texts = (
            F.regexp_extract_all(formatted_text, pattern, group) for group in (1, 2, 3)
        )
        roles = F.zip_with(
            openings,
            other_roles,
            lambda opening, other: F.coalesce(
                role_by_opening[opening], self.unescaped(other)
            ),
        )
        return F.zip_with(
            roles,
            texts,
            lambda r, t: F.struct(r.alias("role"), self.unescaped(t).alias("text")),
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]", followed_by=("user",), may_start=True),
        "user": Role("[INST]", "[/INST]", followed_by=("assistant",), may_start=True),
        "assistant": Role(
            "[REPLY]",
            "</s>",
            followed_by=("user", "tool"),
            may_end=True,
            loss_on_text=True,
        ),
        "tool": Role("[TOOL]", "[/TOOL]", followed_by=("assistant", "tool")),
    },
)
