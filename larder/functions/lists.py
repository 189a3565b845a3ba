"""Lists stored as text, such as `['salt', "baker's yeast"]`. The text is matched, never run."""

from __future__ import annotations

from larder.functions.sql import text

# Possessive quantifiers and atomic groups prevent backtracking, so matching takes linear time
# and avoids deep recursion.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
_ENTRY_PATTERN = "|".join(rf"{q}(?>[^{q}\\]*)(?:\\.(?>[^{q}\\]*))*+{q}" for q in "'\"")
_NEXT_ENTRY_PATTERN = rf"(?:\A{WHITESPACE_PATTERN}\[|(?!\A),){WHITESPACE_PATTERN}({_ENTRY_PATTERN}){WHITESPACE_PATTERN}"
_LIST_END_PATTERN = rf"(?:\A{WHITESPACE_PATTERN}\[{WHITESPACE_PATTERN}|(?!\A))(\]){WHITESPACE_PATTERN}\z"

# Each match starts where the previous one ended and captures an entry (group 1) or the closing
# bracket (group 2). Only well-formed lists reach the bracket, so one pass parses and validates.
_LIST_TOKEN_PATTERN = text(rf"(?s)\G(?:{_NEXT_ENTRY_PATTERN}|{_LIST_END_PATTERN})")
_BACKSLASH = text("\\")
_ESCAPE_PATTERN = text(r"(?s)\\(.)")


def count_entries(list_text: str) -> str:
    """Return the number of entries, or null if the input is null or malformed."""
    return f"(nullif(array_position(regexp_extract_all({list_text}, {_LIST_TOKEN_PATTERN}, 2), ']'), 0) - 1)"


def entries(list_text: str) -> str:
    """Return the unquoted, unescaped entries, or an empty array for null or malformed input."""
    matches = f"regexp_extract_all({list_text}, {_LIST_TOKEN_PATTERN}, 1)"
    validated = (
        f"flatten(filter(array({matches}), found -> try_element_at(found, -1) = ''))"
    )
    unquoted = "substring(entry, 2, length(entry) - 2)"
    unescaped = f"IF(contains(entry, {_BACKSLASH}), regexp_replace({unquoted}, {_ESCAPE_PATTERN}, '$1'), {unquoted})"
    return f"transform(array_remove({validated}, ''), entry -> {unescaped})"


def normalize_string_set(strings: str) -> str:
    """Trim, lowercase, deduplicate and sort a string array, dropping blanks. Never returns null."""
    normalized = f"transform(coalesce({strings}, array()), word -> coalesce(lower(trim(word)), ''))"
    return f"sort_array(array_distinct(array_remove({normalized}, '')))"
