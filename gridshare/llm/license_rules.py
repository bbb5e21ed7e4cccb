"""Ordered signature rules for license detection, and a parser for the rule syntax."""

import re
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from typing import NamedTuple

# No rule may match more words than this.
MAX_RULE_WORDS = 40

# Confidence that a match is a license statement, for each rule kind in descending priority order.
CONFIDENCE = {
    "lookalike": 0.0,
    "tag": 1.0,
    "text": 0.95,
    "link": 0.9,
    "base": 0.85,
    "name": 0.8,
    "hint": 0.4,
}

# Phrases that are always reported, regardless of overlapping matches.
BASE_RULES = """
[base]
mit       under the MIT license
apache-2  APACHE license version 2
cc-by-nc  cc by NC
"""

SHORTHANDS = {
    "license": "licen[cs]e",
    "identifier": "license identifier",
    "v": "(version |ver |v ?)?",
    "gap": "([^ ]+ ){0,12}?",
    "under": "(licen[cs]ed|released|distributed|available|published|provided) under (the terms of )?(the |an? )?",
    "by_the_foundation": "as published by the free software foundation (either )?version ",
    "commons": "(creative commons )?",
    "noncommercial": "non ?commercial",
    "noderivatives": "no ?deriv(s|atives|ative works)",
}


class Rule(NamedTuple):
    """A regex ``pattern`` over space-separated lowercase words, evaluated only where one of its ``keywords`` occurs."""

    label: str | None
    kind: str
    keywords: tuple[str, ...]
    pattern: str

    @property
    def priority(self) -> int:
        """The priority of this rule's kind. Higher values take precedence."""
        return len(CONFIDENCE) - list(CONFIDENCE).index(self.kind)


@cache
def default_rules() -> tuple[Rule, ...]:
    """Load the base phrases and the rules in ``license_rules.txt``."""
    rules_text = (
        files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8")
    )
    return parse_rules(BASE_RULES + rules_text)


def parse_rules(text: str) -> tuple[Rule, ...]:
    """Parse rules in the ``license_rules.txt`` format, sorted by descending priority and then definition order."""
    return tuple(sorted(_iter_rules(text), key=lambda rule: -rule.priority))


def _iter_rules(text: str) -> Iterator[Rule]:
    kind = None
    for line in map(str.strip, text.splitlines()):
        if line.startswith("["):
            kind = line.strip("[]")
        elif line and not line.startswith("#"):
            label, raw_pattern = line.split(maxsplit=1)
            keywords = {
                word.lower()
                for word in re.findall(r"\b[0-9]*[A-Z][A-Z0-9]*\b", raw_pattern)
            }
            if kind not in CONFIDENCE or not keywords:
                raise ValueError(
                    f"A rule needs a keyword in capitals and one of the kinds {list(CONFIDENCE)}: {line}"
                )
            pattern = re.sub(
                r"<(\w+)>",
                lambda match: SHORTHANDS[match[1]],
                re.sub("[A-Z]+", _lower, raw_pattern),
            )
            yield Rule(
                None if label == "-" else label, kind, tuple(sorted(keywords)), pattern
            )


def _lower(capitals: re.Match) -> str:
    return capitals[0].lower()
