"""Declarative chat templates: role order validation, turn delimiters and escaping."""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

INVALID = "invalid"
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class RoleStateMachine:
    """A finite-state machine over roles. Undefined transitions enter the sink state ``INVALID``."""

    start: str
    moves: Mapping[str, Mapping[str, str]]
    complete: frozenset[str]

    @property
    def states(self) -> list[str]:
        targets = (
            state
            for transitions in self.moves.values()
            for state in transitions.values()
        )
        return sorted({self.start, INVALID, *self.moves, *targets})

    def run(self, state: str, roles: Iterable[str | None]) -> tuple[str, int | None]:
        """Return the final state and the index of the role that made it invalid, if any."""
        for idx, role in enumerate(roles if state != INVALID else ()):
            state = self.moves.get(state, {}).get(role, INVALID)
            if state == INVALID:
                return state, idx
        return state, None


ALTERNATING_ROLES = RoleStateMachine(
    start="new",
    moves={
        "new": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    complete=frozenset({"answered"}),
)


class TurnFormat(NamedTuple):
    """A turn's prefix and suffix, and whether its text and suffix count toward training loss."""

    prefix: str
    suffix: str
    loss_on_text: bool = False
    loss_on_suffix: bool = False


class Segment(NamedTuple):
    text: str
    loss: bool


@dataclass(frozen=True)
class ChatTemplate:
    """Renders conversations as text, escaping turn content so it cannot be parsed as a delimiter.

    Roles missing from ``formats`` fall back to ``other``, whose prefix contains ``{role}``.
    Delimiters are built from the strings in ``controls``. Escaping doubles existing backslashes
    and inserts a backslash after the first character of each control string in the text.
    """

    opening: str
    formats: Mapping[str, TurnFormat]
    other: TurnFormat
    controls: tuple[str, ...]
    machine: RoleStateMachine = ALTERNATING_ROLES

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        first_chars = {control[0] for control in self.controls}
        if any(first_chars & set(control[1:]) for control in self.controls):
            raise ValueError(
                "the first character of a control string may stand only there"
            )
        formats = [*self.formats.values(), self.other]
        prefixes = [fmt.prefix for fmt in formats]
        after_role = self.other.prefix.partition("{role}")[2]
        delimiters = [
            *filter(None, prefixes),
            after_role,
            *(fmt.suffix for fmt in formats),
        ]
        if not all(delimiter.startswith(self.controls) for delimiter in delimiters):
            raise ValueError(
                "prefixes, suffixes and what follows {role} must begin with a control"
            )
        if any(
            sum(p.startswith(prefix) if prefix else not p for p in prefixes) > 1
            for prefix in prefixes
        ):
            raise ValueError(
                "no prefix may begin with another, and only one may be empty"
            )

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for control in self.controls:
            text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    def unescape(self, text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def segments(
        self, turns: Iterable[tuple[str | None, str | None]]
    ) -> Iterator[Segment]:
        """Yield the non-empty segments for (role, text) pairs, treating nulls as empty strings."""
        for role, text in turns:
            fmt = self.formats.get(role) or self.other._replace(
                prefix=self.other.prefix.replace("{role}", self.escape(role or ""))
            )
            turn_segments = (
                Segment(fmt.prefix, False),
                Segment(self.escape(text or ""), fmt.loss_on_text),
                Segment(fmt.suffix, fmt.loss_on_suffix),
            )
            yield from (segment for segment in turn_segments if segment.text)

    def parse(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Parse formatted turns into (role, text) pairs. The input must exclude ``opening``."""
        offset = 0
        while offset < len(formatted_text):
            for role, pattern in self._turn_patterns:
                if match := pattern.match(formatted_text, offset):
                    break
            else:
                raise ValueError(f"no turn begins at character {offset}")
            yield role or self.unescape(match["role"]), self.unescape(match["text"])
            offset = match.end()

    @cached_property
    def _turn_patterns(self) -> list[tuple[str | None, re.Pattern]]:
        def compile_pattern(fmt: TurnFormat) -> re.Pattern:
            prefix = "(?P<role>.*?)".join(map(re.escape, fmt.prefix.split("{role}")))
            return re.compile(
                f"{prefix}(?P<text>.*?){re.escape(fmt.suffix)}", re.DOTALL
            )

        formats = [*self.formats.items(), (None, self.other)]
        empty_prefix_last = sorted(formats, key=lambda pair: not pair[1].prefix)
        return [(role, compile_pattern(fmt)) for role, fmt in empty_prefix_last]


def instruction_template(loss_on_end: bool = False) -> ChatTemplate:
    """Build an ``[INST]``-style template with no prefix on assistant turns.

    ``loss_on_end`` includes the assistant's end-of-turn delimiter in the training loss.
    """
    return ChatTemplate(
        opening="<s>",
        formats={
            "system": TurnFormat("[SYS] ", "[/SYS]\n"),
            "user": TurnFormat("[INST] ", "[/INST] "),
            "assistant": TurnFormat(
                "", "</s>", loss_on_text=True, loss_on_suffix=loss_on_end
            ),
        },
        other=TurnFormat("[ROLE]{role}[/ROLE] ", "[/TURN]"),
        controls=(
            *("<s>", "</s>", "[INST]", "[/INST]", "[SYS]", "[/SYS]"),
            *("[ROLE]", "[/ROLE]", "[/TURN]"),
        ),
    )


def header_template(loss_on_end: bool = True) -> ChatTemplate:
    """Build a template that prefixes every turn with a role header."""
    header = "<|start|>{role}<|message|>"
    end = "<|end|>"
    formats = {
        role: TurnFormat(header.format(role=role), end) for role in ("system", "user")
    }
    assistant_fmt = TurnFormat(header.format(role="assistant"), end, True, loss_on_end)
    controls = ("<|start|>", "<|message|>", end)
    return ChatTemplate(
        "", formats | {"assistant": assistant_fmt}, TurnFormat(header, end), controls
    )
