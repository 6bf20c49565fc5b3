"""Chat template grammar with a renderer, a deterministic parser and reversible escaping.

    conversation = begin turn*
    turn         = prefix(role) content suffix(role)
                 | other_prefix content other_separator content other_suffix

The last form is the fallback for roles without dedicated markers; its first content is the role
name. Content cannot contain markers. Escapes such as ``&#60;`` encode a character by code point.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

Turn = tuple[str, str]


class ParsedTurn(NamedTuple):
    """A parsed turn with its content span and end offset in the rendered text."""

    role: str
    text: str
    content_start: int
    content_end: int
    end: int


class RenderedText(NamedTuple):
    """Rendered text that is verified to round-trip to the original turns."""

    text: str
    turns: list[ParsedTurn]
    n_escaped: int


class ChatTemplate:
    """A chat format defined by its markers.

    Args:
        begin: Marker that starts every conversation.
        roles: Prefix and suffix for each role.
        other: Fallback prefix, separator and suffix for all other roles.
    """

    def __init__(
        self,
        begin: str,
        roles: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
    ) -> None:
        self.begin = begin
        self._roles = dict(roles)
        self._other = other
        markers = [
            begin,
            *other,
            *(marker for pair in roles.values() for marker in pair),
        ]
        # Tokenizers match markers without surrounding whitespace, so reserve the stripped form too.
        control_tokens = {marker.strip() or marker for marker in markers if marker}
        self._control = re.compile("|".join(map(re.escape, sorted(control_tokens))))
        escapable = sorted({"&", *"".join(markers)})
        if set("".join(markers)) & set("&0123456789;") or "#" in control_tokens:
            raise ValueError(
                "markers may not use the characters that escapes are written in"
            )
        self._escape = re.compile(f"&#({'|'.join(str(ord(c)) for c in escapable)});")
        self._conflicts = [
            re.compile("(?!)"),
            re.compile(f"(?s)(?={self._control.pattern})."),
            re.compile(f"(?s)(?={self._control.pattern}|{self._escape.pattern})."),
            re.compile(f"[{re.escape(''.join(escapable))}]"),
        ]

    def render(self, turns: Sequence[Turn], opens: bool = True) -> RenderedText:
        """Render each turn at the lowest escape level that round-trips through the parser.

        Each turn starts unescaped. Successive retries escape its markers, then also literal escape
        sequences, and finally every character used in any marker.

        Args:
            opens: Whether these turns start a conversation.
        """
        escape_levels = [0] * len(turns)
        header = self.begin * opens
        while True:
            parts = [
                self._rendered(*turn, level)
                for turn, level in zip(turns, escape_levels)
            ]
            text = header + "".join(parts)
            position = len(header)
            parsed_turns = []
            for i, (turn, part) in enumerate(zip(turns, parts)):
                parsed = self._parse_turn(text, position)
                position += len(part)
                if parsed and (parsed.role, parsed.text, parsed.end) == (
                    *turn,
                    position,
                ):
                    parsed_turns.append(parsed)
                else:
                    escape_levels[i] += 1
            if len(parsed_turns) == len(turns):
                return RenderedText(text, parsed_turns, sum(map(bool, escape_levels)))
            if max(escape_levels) == len(self._conflicts):
                raise ValueError(
                    "the template is ambiguous even for fully escaped turns"
                )

    def parse(self, text: str, opens: bool = True) -> Iterator[ParsedTurn]:
        """Yield the turns of a rendered text, raising ``ValueError`` on malformed input."""
        if not text.startswith(self.begin * opens):
            raise ValueError(f"a conversation must begin with {self.begin!r}")
        position = len(self.begin * opens)
        while position < len(text):
            if not (turn := self._parse_turn(text, position)):
                raise ValueError(f"no well-formed turn at character {position}")
            position = turn.end
            yield turn

    def unescape(self, content: str) -> str:
        """Decode the escape sequences in rendered content."""
        return self._escape.sub(lambda match: chr(int(match[1])), content)

    def _rendered(self, role: str, text: str, level: int) -> str:
        name, content = (
            self._conflicts[level].sub(lambda m: f"&#{ord(m[0])};", raw)
            for raw in (role, text)
        )
        if role in self._roles:
            return content.join(self._roles[role])
        prefix, separator, suffix = self._other
        return f"{prefix}{name}{separator}{content}{suffix}"

    def _parse_turn(self, text: str, position: int) -> ParsedTurn | None:
        for role, (prefix, suffix) in self._roles.items():
            if text.startswith(prefix, position):
                return self._parse_content(role, text, position + len(prefix), suffix)
        prefix, separator, suffix = self._other
        if not text.startswith(prefix, position):
            return None
        name = self._parse_content("", text, position + len(prefix), separator)
        return name and self._parse_content(name.text, text, name.end, suffix)

    def _parse_content(
        self, role: str, text: str, start: int, suffix: str
    ) -> ParsedTurn | None:
        end = text.find(suffix, start)
        if end < 0 or self._control.search(text, start, end):
            return None
        return ParsedTurn(
            role, self.unescape(text[start:end]), start, end, end + len(suffix)
        )


INSTRUCT = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("<<SYS>>\n", "\n<</SYS>>"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": ("[ANSWER] ", "</s>"),
    },
    other=("[ROLE] ", " [SAYS] ", " [/ROLE]"),
)
