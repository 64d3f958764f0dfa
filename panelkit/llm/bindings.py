"""A lexer and a small parser for assignments in source code and configuration.

Documents mix prose with fragments of many languages, so the parser restarts at every assignment operator, including
forms such as ``#define`` and ``--option``. Targets come from the tokens between the start of the statement and the
operator, and the right-hand side is parsed with this grammar::

    values      = block | opener? expression ("," expression)*
    expression  = term (concat_operator term)*
    term        = known variable | string, with variables interpolated | bare word

Each character is rescanned once per enclosing string or block, so parsing takes linear time even on very long lines.
"""

import re
from dataclasses import dataclass, field

NAME = r"[A-Za-z_][\w.-]*+"
ASSIGNMENT_OPERATOR = re.compile(
    rf"""(?:\#define|\bENV|\bARG)[ \t]++({NAME})[ \t]++(?!=)          # C macros and container files
    | (?<![\w-])--({NAME})(?:=|[ ](?!-))                              # command-line options
    | <({NAME})>(?=[^<\s]++</)                                        # XML elements
    | \(["']({NAME})["'],\s*+(?=["'])                                 # define("NAME", ...) and the like
    | (?P<sign>[:+?]=|[ ]\.=|=>|<-|(?<![=!<>])=(?![=~])|(?<!:):(?![:/]))[ \t]*+""",
    re.VERBOSE | re.ASCII,
)
TOKEN = re.compile(rf"{NAME}|\d\w*+|\S", re.ASCII)
IS_NAME = re.compile(NAME, re.ASCII).fullmatch
# Types that follow the name in Go, SQL and Basic.
TRAILING_TYPES = frozenset("as byte char nvarchar string varchar".split())
TYPE = r"(?:&(?:'\w++ )?(?:mut )?)?(?:[\w.*?]++|::|(?>[\[<][\w.,;&'|?\[\]<> ]*[\]>]))++"
ANNOTATION = re.compile(
    rf"""({TYPE})(?: ?\| ?{TYPE})*+(?:[ \t]++=|=(?=["']))(?![=>])[ \t]*+""", re.ASCII
)

LINE_CONTINUATION = re.compile(
    r"""\\?\r?\n(?:[ \t]++|(?=["']))(?![^\n]*?(?::(?:\s|\Z)|["']:| = ))"""
)
BLOCK_START = re.compile(r"[|>][+-]?\d?[ \t]*+\r?\n(?=([ \t]++)\S)")
BLOCK = re.compile(r"([ \t]++)([^\r\n]*+(?:[\r\n]++\1[^\r\n]*+)*+)")
# An opening bracket, or a call that only converts its argument.
OPENER = re.compile(
    r"(?:(?:new )?(?:String(?:::from)?|Secret\w*+|str|bytes|\[\]byte|Buffer\.from)\(|[(\[{])\s*+"
)
TERM = re.compile(
    r"""(?:[bfruLN]{1,2}|[@$])?(?:"{3}(?P<long_double>.*?)"{3} | '{3}(?P<long_single>.*?)'{3}
        | "(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)' | `(?P<template>[^`]*+)`)
    | (?P<call>[A-Za-z_][\w.]*+[(\[])
    | (?P<bare>(?:\$\{[\w.]++\}|(?!&\w++=)[^\s"'`,;<>(){}\[\]])++)""",
    re.VERBOSE | re.DOTALL,
)
# Matches after a term that is the target of the next assignment rather than a value.
AFTER_TARGET = re.compile(r"""(?<=:)\s|[ \t]++=[ \t>]|(?<=["'])(?::|=>)|(?<==)["']""")
VARIABLE = re.compile(rf"\$?({NAME})(?=[\s+,;)}}\]]|\Z)", re.ASCII)
INTERPOLATION = re.compile(
    rf"[$#]?\{{({NAME})\}}|\$([A-Za-z_]\w*+)|%\(({NAME})\)s", re.ASCII
)
CONCAT_OPERATOR = re.compile(
    r"""\s*+(?:\+|\|\|)[\s\\]*+|[ \t]++\.\.?[ \t]++|(?<=["'])(?:[ \t]|\\\r?\n)++(?=["'])"""
)
CONCAT_OPERATOR_IN_BRACKETS = re.compile(r"""\s*+[+.]\s*+|\s++(?=[bfru]{0,2}["'])""")
COMMA = re.compile(r"\s*+,\s*+")
SETTING = re.compile(rf"{NAME}=[^=\s]", re.ASCII)


@dataclass
class Assignment:
    """A name and its constant value, composed of ``literals`` and the earlier assignments indexed by ``sources``.

    Each literal is a ``(start, end, is_quoted)`` tuple. ``length`` is the total length of the value.
    """

    name: str = ""
    literals: list[tuple[int, int, bool]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)
    length: int = 0


def parse_assignments(text: str) -> list[Assignment]:
    """Parse the text and return its assignments in order."""
    parser = _Parser(text)
    while op_match := ASSIGNMENT_OPERATOR.search(text, parser.position):
        parser.read_statement(op_match)
    return parser.assignments


class _Parser:
    def __init__(self, text: str):
        self.text, self.position = text, 0
        self.assignments: list[Assignment] = []
        self.latest: dict[str, int] = {}

    def read_statement(self, op_match: re.Match) -> None:
        """Record the assignments for a matched operator and advance to the next search position."""
        operator = op_match["sign"]
        start = max(
            self.position, self.text.rfind("\n", self.position, op_match.start())
        )
        tokens = (
            TOKEN.findall(self.text, start, op_match.start())
            if operator
            else [op_match[op_match.lastindex]]
        )
        names, self.position = (
            _pop_targets(tokens, several=operator in ("=", ":=")),
            op_match.end(),
        )
        if not names:
            return
        annotation = self._take(ANNOTATION) if operator == ":" else None
        is_key = operator == ":" and not annotation
        # After a colon, only a standalone key may have its value on the next line. Otherwise a code block starts there.
        if not (is_key and any(map(IS_NAME, tokens))):
            self._take(LINE_CONTINUATION)
        rescan_positions = (
            [self.position]
            if is_key and SETTING.match(self.text, self.position)
            else []
        )

        values = self._values(len(names))
        for name, value in zip(names[-len(values) :], values):
            if operator in ("+=", " .=") and name in self.latest:
                value.sources.append(self.latest[name])
            self._record(name, value)
        # In "Note: password = ...", the apparent type annotation is the actual target.
        if annotation and IS_NAME(annotation[1]):
            self._record(annotation[1], Assignment(sources=[len(self.assignments) - 1]))
        # Rescan quoted values, which can contain nested settings (e.g. connection strings).
        rescan_positions += [
            offset
            for value in values
            for offset, _, is_quoted in value.literals
            if is_quoted
        ]
        self.position = min(rescan_positions, default=self.position)

    def _record(self, name: str, value: Assignment) -> None:
        """Record an assignment and compute the total length of its value.

        In XML, JSON and YAML settings lists, a ``value`` field takes its name from the preceding ``key`` or ``name``.
        """
        if name.lower() == "value" and self.assignments:
            previous = self.assignments[-1]
            if previous.name.lower() in ("key", "name") and len(previous.literals) == 1:
                name = self.text[slice(*previous.literals[0][:2])]
        own_len = sum(end - start for start, end, _ in value.literals)
        value.length = min(
            own_len + sum(self.assignments[source].length for source in value.sources),
            len(self.text),
        )
        value.name, self.latest[name] = name, len(self.assignments)
        self.assignments.append(value)

    def _values(self, num_targets: int) -> list[Assignment]:
        """Parse one value per target if the counts match. Otherwise return one value, merging any bracketed items."""
        if header := self._take(BLOCK_START):
            is_indented = not self.text.startswith(
                header[1], self.text.rfind("\n", 0, header.start()) + 1
            )
            return [
                Assignment(
                    literals=[(*self._take(BLOCK).span(2), True)] if is_indented else []
                )
            ]
        bracketed = bool(self._take(OPENER))
        values = [self._expression(bracketed) or Assignment()]
        first_value_end = self.position
        while (bracketed or len(values) < num_targets) and self._take(COMMA):
            if SETTING.match(self.text, self.position) or not (
                value := self._expression(bracketed)
            ):
                break
            values.append(value)
        if len(values) == num_targets:
            return values
        if not bracketed:
            self.position = first_value_end
            return values[:1]
        literals = [literal for value in values for literal in value.literals]
        return [
            Assignment(
                literals=literals,
                sources=[source for value in values for source in value.sources],
            )
        ]

    def _expression(self, bracketed: bool) -> Assignment | None:
        value, start = Assignment(), self.position
        while self._term(value, bracketed) and self._take(
            CONCAT_OPERATOR_IN_BRACKETS if bracketed else CONCAT_OPERATOR
        ):
            pass
        return value if self.position > start else None

    def _term(self, value: Assignment, bracketed: bool) -> bool:
        variable = VARIABLE.match(self.text, self.position)
        term = (
            variable
            if variable and variable[1] in self.latest
            else TERM.match(self.text, self.position)
        )
        if (
            not term
            or term.lastgroup == "call"
            or (bracketed and term.lastgroup == "bare")
        ):
            return False
        if AFTER_TARGET.match(self.text, term.end()):
            # Skip to the last assignment in a chain without spaces to avoid quadratic rescanning.
            self.position = max(
                self.position,
                *(self.text.rfind(op, term.start(), term.end() - 1) for op in "=:"),
            )
            return False
        if term is variable:
            value.sources.append(self.latest[variable[1]])
        else:
            self._literal(value, term)
        self.position = term.end()
        return True

    def _literal(self, value: Assignment, term: re.Match) -> None:
        start, end = term.span(term.lastgroup)
        boundaries = [start]
        for reference in INTERPOLATION.finditer(self.text, start, end):
            name = reference[reference.lastindex]
            if name in self.latest:
                value.sources.append(self.latest[name])
            # An unknown $name in the middle of a literal is more likely part of a password than a variable.
            if (
                name in self.latest
                or not reference[2]
                or reference.span() == (start, end)
            ):
                boundaries += reference.span()
        spans = zip(boundaries[::2], [*boundaries[1::2], end])
        value.literals += [
            (left, right, term.lastgroup != "bare")
            for left, right in spans
            if left < right
        ]

    def _take(self, pattern: re.Pattern) -> re.Match | None:
        if match := pattern.match(self.text, self.position):
            self.position = match.end()
        return match


def _pop_targets(tokens: list[str], several: bool) -> list[str]:
    """Pop the assignment targets from the tokens preceding an operator and return them in source order."""
    names = []
    while (name := _pop_target(tokens, is_last=not names)) is not None:
        names.append(name)
        if not several or tokens[-1:] != [","]:
            break
        tokens.pop()
    return names[::-1]


def _pop_target(tokens: list[str], is_last: bool) -> str | None:
    """Pop one target name, discarding its sigil and any trailing quotes, brackets, size or type."""
    while tokens:
        token = tokens.pop()
        if (
            token in "])"
            and len(tokens) > 2
            and tokens[-2] in "[("
            and (token == "]" or tokens[-1].isdigit())
        ):
            del tokens[-2:]
        elif IS_NAME(token):
            if (
                token.lower() in TRAILING_TYPES
                and tokens
                and (IS_NAME(tokens[-1]) or tokens[-1] == "]")
            ):
                continue
            while tokens and tokens[-1] in "$@*&":
                tokens.pop()
            return token
        elif not (is_last and token in "[])\"'\\"):
            break
    return None
