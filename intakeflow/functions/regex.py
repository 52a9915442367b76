"""Run JSON Schema (ECMA-262) patterns on Spark's Java regular expressions."""

from __future__ import annotations

# ECMA-262 "." matches anything but LF, CR, U+2028 and U+2029 (Java's also
# excludes U+0085), and "$" without the multiline flag matches only at the very
# end (Java's also matches before a final line terminator).
_ECMA_DOT = "[^\\n\\r\\u2028\\u2029]"
_ECMA_END = "\\z"


def ecma_to_java(pattern: str) -> str:
    """Rewrite an ECMA-262 pattern so Java's ``find`` gives the same answer.

    Only ``.`` and ``$`` outside character classes differ for the contract's
    patterns; escapes and classes are copied unchanged.
    """
    out = []
    in_class = False
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(pattern[i : i + 2])
            i += 2
            continue
        if in_class:
            if ch == "]":
                in_class = False
            out.append(ch)
        elif ch == "[":
            in_class = True
            out.append(ch)
        elif ch == ".":
            out.append(_ECMA_DOT)
        elif ch == "$":
            out.append(_ECMA_END)
        else:
            out.append(ch)
        i += 1
    return "".join(out)
