"""Find text spans that may contain PII.

Base rules accept email addresses, IP addresses, card numbers and phone numbers outright. More
permissive patterns generate candidates for a classifier to score. Every pattern runs in time linear
in the text length, and only on texts that pass a fast regex prefilter (the rule's `hint`).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CONTEXT_CHARS = 40


class Span(NamedTuple):
    """A range of code points in the text at index `row`, with its `value` and surrounding context."""

    row: int
    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str


@dataclass(frozen=True)
class Rule:
    """A rule that finds leftmost, non-overlapping matches of `pattern`. Text rejected by `accepts` is not rescanned.

    If the pattern starts with a run of the character class `lead`, a match that fails at the start of
    a run also fails at every later position in it, so the search skips those positions.
    """

    kind: str
    hint: str
    pattern: str
    lead: str = ""
    accepts: Callable[[str], bool] = bool

    def matches(self, text: str) -> Iterator[re.Match]:
        match_regex, search_regex = self._compiled
        position = 0
        while match := match_regex.match(text, position) or search_regex.search(
            text, position
        ):
            position = match.end()
            if self.accepts(match[0]):
                yield match

    @cached_property
    def _compiled(self) -> tuple[re.Pattern, re.Pattern]:
        return re.compile(self.pattern), re.compile(
            f"(?<!{self.lead}){self.pattern}" if self.lead else self.pattern
        )


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return 14 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15


_MAILBOX = "[A-Za-z0-9._%+-]"

BASE_RULES = (
    Rule(
        "email",
        "@",
        rf"{_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lead=_MAILBOX,
    ),
    Rule(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"[0-9]++(?:\.[0-9]++){3}",
        lead="[0-9]",
        accepts=_is_ip,
    ),
    Rule("card", "[0-9](?:[ -]?[0-9]){13}", "[0-9](?:[ -]?[0-9])++", accepts=_is_card),
    Rule("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", accepts=_is_phone),
)

_AT = r" ?[\[({](?:at|AT)[\])}] ?"
_DOT = r"(?: ?[\[({](?:dot|DOT)[\])}] ?| (?:dot|DOT) )"
_NAME = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
_SECRET_FIELD = "(?i:password|passwd|passphrase|pwd|secret|token|key)[\"']? ?[=:]"

CANDIDATE_RULES = (
    Rule(
        "mailbox",
        f"{_AT}|{_DOT}",
        rf"{_MAILBOX}{{1,64}}+(?:{_AT}[\w-]++(?:(?:\.|{_DOT})[\w-]++)++| (?:at|AT) [\w-]++(?:{_DOT}[\w-]++)++)",
        lead=_MAILBOX,
    ),
    Rule(
        "telephone",
        "[0-9]{3}[ .-][0-9]{3}",
        r"(?<![\w+.-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![.-]?\w)",
    ),
    Rule(
        "account",
        "[0-9]{13}|[0-9]{4}[ .-][0-9]{4}|[A-Z]{2}[0-9]{2}",
        r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
    ),
    Rule(
        "identity",
        "[0-9]-[0-9]{2}-[0-9]",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    ),
    Rule(
        "secret",
        "[0-9][A-Za-z]|[A-Za-z][0-9]|[A-Z]{16}",
        r"\b(?=\w*?[0-9]|[A-Z]{16})(?=\w*?[A-Za-z])\w{16,}+",
    ),
    Rule("secret", _SECRET_FIELD, rf"{_SECRET_FIELD} ?[\"']?([^\s\"']{{5,200}}\w)"),
    Rule("person", f"{_NAME} {_NAME}", rf"\b(?=({_NAME} {_NAME}\b)){_NAME}"),
    Rule("address", f"[0-9] {_NAME} [A-Z]", rf"\b[0-9]{{1,5}}(?: {_NAME}){{2,3}}\b"),
)

KINDS = tuple(dict.fromkeys(rule.kind for rule in BASE_RULES + CANDIDATE_RULES))


def find_spans(texts: pa.Array, rules: Sequence[Rule]) -> Iterator[Span]:
    """Yield a span for each rule match in `texts`: the capture group if the pattern has one, else the full match."""
    row_indices = _find_matching_rows(texts, "|".join(rule.hint for rule in rules))
    prefiltered_texts = texts.take(row_indices)
    for rule in rules:
        for idx in _find_matching_rows(prefiltered_texts, rule.hint).tolist():
            text = prefiltered_texts[idx].as_py()
            for match in rule.matches(text):
                start, end = match.span(match.re.groups)
                before = text[max(start - _CONTEXT_CHARS, 0) : start]
                after = text[end : end + _CONTEXT_CHARS]
                yield Span(
                    int(row_indices[idx]),
                    rule.kind,
                    start,
                    end,
                    text[start:end],
                    before,
                    after,
                )


def _find_matching_rows(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )
