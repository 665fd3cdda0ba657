"""Chat template grammar: rendering, deterministic parsing and escaping.

::

    conversation = begin turn*
    turn         = opening(role) content closing(role)
                 | other_opening content other_middle content other_closing      for any other role

A delimiter inside content is escaped by inserting a backslash after its first character. If there are already
backslashes at that position, one more is added. All other text, including other backslashes, is unchanged.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, permutations
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A parsed turn and the offsets of its escaped content in the formatted text."""

    turn: Turn
    start: int
    end: int


class ChatTemplate:
    """A chat format defined by its delimiters: ``begin``, a pair for each of ``roles``, and three for ``others``."""

    def __init__(
        self,
        begin: str,
        roles: Mapping[str, tuple[str, str]],
        others: tuple[str, str, str],
    ):
        self.begin = begin
        self.roles = dict(roles)
        self.others = others
        self._opened_by = {
            opening: (role, closing) for role, (opening, closing) in roles.items()
        }
        delimiters = {begin, *chain(*roles.values()), *others}
        _require_unambiguous(
            delimiters, [begin, *(opening for opening, _ in roles.values()), others[0]]
        )
        self._control = re.compile("|".join(map(re.escape, sorted(delimiters))))
        delimiter_parts = [
            (re.escape(delimiter[0]), re.escape(delimiter[1:]))
            for delimiter in sorted(delimiters)
        ]
        self._to_escape = re.compile(
            "|".join(rf"{first}(?=\\*{rest})" for first, rest in delimiter_parts)
        )
        self._to_unescape = re.compile(
            "|".join(rf"{first}\\(?=\\*{rest})" for first, rest in delimiter_parts)
        )

    def escape(self, content: str) -> str:
        return self._to_escape.sub(lambda match: match[0] + "\\", content)

    def unescape(self, content: str) -> str:
        return self._to_unescape.sub(lambda match: match[0][0], content)

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Return the formatted text and its parsed turns, which are guaranteed to match ``turns``.

        Turns are first rendered without escaping. If the text does not round-trip through the parser, only the
        offending turns are escaped and the text is parsed again.
        """
        rendered_turns = [self._written(turn) for turn in turns]
        while True:
            text = self.begin + "".join(rendered_turns)
            if (parsed_turns := self._parsed_as(text, turns)) is not None:
                return text, parsed_turns
            escaped_turns = [
                (
                    self._written(turn, escaped=True)
                    if self._parsed_as(self.begin + rendered, [turn]) is None
                    else rendered
                )
                for turn, rendered in zip(turns, rendered_turns, strict=True)
            ]
            if escaped_turns == rendered_turns:
                raise ValueError("The template cannot express this conversation.")
            rendered_turns = escaped_turns

    def parse(self, text: str) -> Iterator[ParsedTurn]:
        """Parse formatted text into turns in a single pass. Raises ``ValueError`` if it violates the grammar."""
        matches = self._control.finditer(text)
        position = 0

        def read_until(expected: str) -> tuple[str, int, int]:
            nonlocal position
            match, start = next(matches, None), position
            if match is None or match[0] != expected:
                raise ValueError(f"Expected {expected} after character {start}.")
            position = match.end()
            return self.unescape(text[start : match.start()]), start, match.start()

        if read_until(self.begin)[0]:
            raise ValueError(f"Text before {self.begin}.")
        for opening in matches:
            if opening.start() != position or opening[0] not in (
                *self._opened_by,
                self.others[0],
            ):
                raise ValueError(f"Expected a turn at character {position}.")
            position = opening.end()
            role, closing = self._opened_by.get(opening[0]) or (
                read_until(self.others[1])[0],
                self.others[2],
            )
            content, start, end = read_until(closing)
            yield ParsedTurn(Turn(role, content), start, end)
        if position != len(text):
            raise ValueError(f"Text outside a turn at character {position}.")

    def _written(self, turn: Turn, escaped: bool = False) -> str:
        role, text = map(self.escape, turn) if escaped else turn
        if turn.role in self.roles:
            opening, closing = self.roles[turn.role]
            return opening + text + closing
        opening, middle, closing = self.others
        return opening + role + middle + text + closing

    def _parsed_as(
        self, text: str, expected_turns: Sequence[Turn]
    ) -> list[ParsedTurn] | None:
        try:
            parsed_turns = list(self.parse(text))
        except ValueError:
            return None
        return (
            parsed_turns
            if [parsed.turn for parsed in parsed_turns] == list(expected_turns)
            else None
        )


def _require_unambiguous(delimiters: set[str], openings: Sequence[str]) -> None:
    """Validate that delimiters cannot overlap, so content adjacent to one can never form another."""
    reserved_chars = {delimiter[:1] for delimiter in delimiters} | {"\\"}
    if (
        len(set(openings)) < len(openings)
        or any(
            len(delimiter) < 2
            or delimiter[0] == "\\"
            or reserved_chars & set(delimiter[1:])
            for delimiter in delimiters
        )
        or any(
            longer.startswith(shorter)
            for longer, shorter in permutations(delimiters, 2)
        )
    ):
        raise ValueError(
            "Openings must differ. A control string needs two characters, no backslash and no other one as its "
            "prefix, and the first character of one may not stand inside any."
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    others=("[ROLE]", "[TEXT]", "[/ROLE]"),
)
