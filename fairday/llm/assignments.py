"""Extract name-literal pairs from source code and configuration, with constant propagation.

Code in a corpus is often embedded in prose, truncated or in an unknown language. The lexer therefore does not
parse whole files: it searches for an assignment target and parses one expression from there.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_TARGET = re.compile(
    r"""
      (?: ^[ \t]*+ (?:\#define|ENV|ARG) [ \t]++ (?P<declared>\w++) [ \t]++ (?!=) )
    | (?: ^[ \t]*+ (?:(?:var|let|const|local|my)[ \t]++)? [(\[]? (?P<unpacked>[$\w.]++ (?:,[ \t]*+[$\w.]++)++) [)\]]?
          [ \t]++ :?= [ \t]++ [(\[]? )
    | (?: \b(?:define|setenv|getenv|environ\.get|setdefault|setProperty|getProperty|put)
          \( \s*+ ["'] (?P<argument>[\w.-]++) ["'] \s*+ , \s*+ )
    | (?: \b(?:set|with) (?P<property>[A-Z_]\w*+) \( \s*+ )
    | (?: (?<!\S) -- (?P<option>[A-Za-z][\w-]*+) [ \t]++ (?![-=:]) )
    | (?: < (?P<element>[\w.-]++) > (?= (?P<content>[^<>\s]++) </(?P=element)> ) )
    | (?: (?<![\w.$@-]) [.$@-]{0,2}+ (?P<assigned>[A-Za-z_][\w.-]*+) ["']? \]?
          (?: \[\d*+\] | [ \t]++string | :[ \t]*+(?:str|[Ss]tring\??|bytes|&str|Final(?:\[\w++\])?) (?=[ \t]*+=) )?
          [ \t]*+ (?P<operator> := | => | [?+.]?=(?!=) | :(?![:/]) ) [ \t]*+ )
    """,
    re.VERBOSE | re.MULTILINE | re.ASCII,
)
_OPERAND = re.compile(
    r'''
    (?: (?: (?:new[ ])?String | String::from | Buffer\.from | SecretStr | str | bytes )? (?P<opened>\() \s*+ )?
    (?: (?:Bearer|Basic) [ ]++ )?
    (?: [rbufRBUF@]{0,2}
        (?: """(?P<long_double>.*?)""" | \'\'\'(?P<long_single>.*?)\'\'\'
          | "(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)' | `(?P<template>[^`\n]*+)` )
      | (?P<bare>(?:\$\{[\w.]++\}|[^\s"'`,;&(){}\[\]<>])++) (?P<call>[(\[])? )
    ''',
    re.VERBOSE | re.DOTALL,
)
_CONCATENATION = re.compile(
    r"""[ \t]*+(?:\+|\|\||\?\?|or\b)\s*+|[ \t]++\.{1,2}[ \t]++|[ \t]++(?=["'])"""
)
_NEXT_LINE_STRING = re.compile(r"""\s++(?=["'])""")
_NEXT_ITEM = re.compile(r"[ \t]*+,\s*+")
_BLOCK_SCALAR = re.compile(
    r"[|>][+-]?[ \t]*+\r?\n(?P<indent> ++)(?P<content>[^\r\n]++(?:\r?\n(?P=indent)[^\r\n]++)*+)"
)
_URL_PASSWORD = re.compile(r"""://[^\s:/@"']*+:(?P<content>[^\s/@"']++)@""")
_INTERPOLATION = re.compile(r"[$#]?\{\{?\s*+([\w.]++)\s*+\}\}?|\$(\w++)|%\((\w++)\)s")
_CHAR_CLASS_PATTERNS = {
    "letter": re.compile(r"[^\W\d_]"),
    "digit": re.compile(r"\d"),
    "space": re.compile(r"\s"),
}

# Matches any text that contains an assignment target, so non-matching text can skip the lexer.
TARGET_PREFILTER = r"""[:=]|</|\(\s*["']|#define|ENV|ARG|--[A-Za-z]|(set|with)[A-Z_]"""


@dataclass(eq=False)
class Value:
    """The value of an expression, stored as its literal spans and the constants it references.

    ``length`` and ``traits`` summarize the combined value, so the full string never has to be built.
    """

    literals: list[tuple[int, int]] = field(default_factory=list)
    constants: list["Value"] = field(default_factory=list)
    length: float = 0.0
    traits: set[str] = field(default_factory=set)

    def add_literal(self, span: tuple[int, int], content: str, quoted: bool) -> None:
        if content:
            self.literals.append(span)
            self.length += len(content)
            self.traits |= {
                char_class
                for char_class, pattern in _CHAR_CLASS_PATTERNS.items()
                if pattern.search(content)
            }
            self.traits |= {"quoted"} if quoted else set()

    def add_constant(self, constant: "Value") -> None:
        self.constants.append(constant)
        self.length += constant.length
        self.traits |= constant.traits


def _parse_expression(
    text: str, position: int, constants: dict[str, Value]
) -> tuple[Value, int]:
    """Parse the concatenated operands at ``position`` and return their value and the next scan position."""
    value, in_parentheses = Value(), False

    def interpolate(reference: re.Match) -> str:
        name = reference[reference.lastindex]
        if name in constants:
            value.add_constant(constants[name])
        return (
            ""
            if name in constants or reference[0] == reference.string
            else reference[0]
        )

    while operand := _OPERAND.match(text, position):
        position = operand.end()
        in_parentheses = in_parentheses or bool(operand["opened"])
        if operand["call"]:
            # Calls are not evaluated, but the function name may start a target, as in getenv("NAME", "default").
            is_identifier = re.fullmatch(r"[\w.]+", operand["bare"])
            return value, operand.start() if is_identifier else position
        content, quoted = operand[operand.lastgroup], operand.lastgroup != "bare"
        if not quoted and all(name in constants for name in content.split("+")):
            for name in content.split("+"):
                value.add_constant(constants[name])
        else:
            value.add_literal(
                operand.span(operand.lastgroup),
                _INTERPOLATION.sub(interpolate, content),
                quoted,
            )
        separator = _CONCATENATION.match(text, position) or (
            in_parentheses and _NEXT_LINE_STRING.match(text, position)
        )
        if not separator:
            break
        position = separator.end()
    return value, position


def _parse_expression_list(
    text: str, position: int, constants: dict[str, Value], limit: int
) -> tuple[list[Value], int]:
    """Parse up to ``limit`` comma-separated expressions and return their values and the next scan position."""
    values = []
    while True:
        value, position = _parse_expression(text, position, constants)
        values.append(value)
        if len(values) == limit or not (comma := _NEXT_ITEM.match(text, position)):
            return values, position
        position = comma.end()


def _parse_delimited_value(match: re.Match) -> Value:
    """Parse an XML element, YAML block or URL password. Its ``content`` is delimited, so it counts as quoted."""
    value = Value()
    value.add_literal(
        match.span("content"), _INTERPOLATION.sub("", match["content"]), quoted=True
    )
    return value


def iter_assignments(text: str) -> Iterator[tuple[str, Value]]:
    """Yield a ``(name, value)`` pair per assignment, in order. References resolve to the last assigned value.

    Supports ``=``, ``:=``, ``=>``, ``+=`` and ``:`` with plain, quoted, subscripted or typed targets, chained
    assignments, tuple unpacking, ``#define`` and ``ENV``, setters, default arguments, command-line options,
    XML elements, and a ``name`` or ``key`` followed by a ``value``. Values may be quoted, unquoted or YAML block
    scalars, and may be cast to a string type, concatenated or interpolated. URL passwords are yielded last,
    under the name ``password``.
    """
    constants: dict[str, Value] = {}
    position = 0
    block_end = 0
    pending_key = None
    chained_names = []
    while target := _TARGET.search(text, position):
        if target["unpacked"]:
            names = re.findall(r"[$\w.]+", target["unpacked"])
            values, position = _parse_expression_list(
                text, target.end(), constants, len(names)
            )
            # Fewer values than names implies a declaration such as "user, pwd = ...", which sets only the last name.
            values = (
                values
                if len(values) == len(names)
                else [*(Value() for _ in names[1:]), values[0]]
            )
            pairs = [(name.lstrip("$"), value) for name, value in zip(names, values)]
            constants.update(pairs)
            yield from pairs
            continue
        name = next(
            filter(
                None,
                target.group(
                    "declared", "argument", "property", "option", "element", "assigned"
                ),
            )
        )
        position = target.end()
        if target["element"]:
            value = _parse_delimited_value(target)
        elif (
            target["operator"] == ":"
            and position > block_end
            and (block := _BLOCK_SCALAR.match(text, position))
        ):
            # Scan inside the block too, since it may be a script or a file with its own assignments.
            value, block_end = _parse_delimited_value(block), block.end()
        elif (
            text[position - 1] in " \t"
            and (next_target := _TARGET.match(text, position))
            and next_target[0][-1] in " \t"
        ):
            # In "note: key = value", "note:" is only a prefix to the actual assignment.
            chained_names += (
                [name] if target["operator"] == next_target["operator"] == "=" else []
            )
            continue
        else:
            value, position = _parse_expression(text, position, constants)
        if target["operator"] in ("+=", ".=") and name in constants:
            value.add_constant(constants[name])
        if name.lower() == "value" and pending_key:
            name = pending_key
        pending_key = (
            text[slice(*value.literals[0])]
            if name.lower() in ("name", "key") and value.literals
            else None
        )
        for target_name in (*chained_names, name):
            constants[target_name] = value
            yield target_name, value
        chained_names.clear()
    for password_match in _URL_PASSWORD.finditer(text):
        yield "password", _parse_delimited_value(password_match)
