"""Translate XML Schema regular expressions to Java's similar but incompatible syntax."""

import re
from functools import lru_cache

import regex

_NAME_START_CHARS = r"\p{L}\p{Nl}_:"
_NAME_CHARS = _NAME_START_CHARS + r"\p{Nd}\p{Mn}\p{Mc}.\-\xB7"

# XML Schema shorthand character classes. The uppercase form negates the class.
_CHAR_CLASSES = {
    "d": r"\p{Nd}",
    "s": r" \t\n\r",
    "w": r"\p{L}\p{M}\p{N}\p{S}",
    "i": _NAME_START_CHARS,
    "c": _NAME_CHARS,
}
_OUTSIDE_CLASS_REPLACEMENTS = {".": r"[^\n\r]", "^": r"\^", "$": r"\$", "(": "(?:"}
_TOKEN_PATTERN = re.compile(r"\\[pP]\{[^}]*\}|\\.|-?\[\^?|.", re.DOTALL)


def java_pattern(pattern: str) -> str:
    """Return the equivalent Java regex for full-string matching. Raises ValueError for an invalid XSD escape."""
    parts = []
    depth = 0
    after_closing_bracket = False
    may_start_range = False
    for token in _TOKEN_PATTERN.findall(pattern):
        if token.startswith("\\"):
            parts.append(_translate_escape(token))
        elif token.lstrip("-").startswith("["):
            # Wrap each character class in an outer class so that subtraction can be written as an intersection.
            prefix = "]&&[^" if depth else "-" * token.startswith("-")
            parts.append(f"{prefix}[{token.lstrip('-')}")
            depth += 1
        elif token == "]" and depth:
            parts.append("]]")
            depth -= 1
        elif depth:
            if after_closing_bracket:
                raise ValueError("A subtraction must end its class.")
            # Inside a character class, Java or the regex module could parse these as operators.
            needs_escape = token in "&^|~:" or (token == "-" and not may_start_range)
            parts.append(rf"\{token}" if needs_escape else token)
        else:
            parts.append(_OUTSIDE_CLASS_REPLACEMENTS.get(token, token))
        after_closing_bracket = token == "]"
        may_start_range = (
            len(parts[-1].removeprefix("\\")) == 1 and "-" not in parts[-2:]
        )
    return "".join(parts)


@lru_cache(maxsize=1024)
def stackless_pattern(expression: str) -> regex.Pattern:
    """Compile a ``java_pattern`` result for heap-based backtracking. Raises ValueError for Java-only syntax."""
    # The regex module wrongly simplifies a class with both a property and its negation unless each is a nested set.
    tokens = _TOKEN_PATTERN.findall(expression.removesuffix(r"\z"))
    wrapped_tokens = (
        rf"[{token}&&\p{{Any}}]" if token.startswith((r"\p", r"\P")) else token
        for token in tokens
    )
    try:
        return regex.compile("".join(wrapped_tokens), regex.VERSION1)
    except regex.error as error:
        raise ValueError(str(error)) from error


def _translate_escape(token: str) -> str:
    letter = token[1:2]
    if letter.lower() in _CHAR_CLASSES:
        return f"[{'^' * letter.isupper()}{_CHAR_CLASSES[letter.lower()]}]"
    if len(token) > 2:
        return token.replace("{Is", "{In")
    if not letter or letter not in "nrt\\|.?*+(){}-[]^$":
        raise ValueError(f"XML Schema has no escape {token}")
    return token
