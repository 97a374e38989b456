"""Licence notice templates and a compiler that turns them into word-level automata.

The markup follows the SPDX matching guidelines:

- ``<<beginOptional>> ... <<endOptional>>`` marks an optional region. Regions can be nested.
- ``<<var;name=holder;words=1-8>>`` matches any one to eight words.
- ``<<var;name=kind;match=software|source code>>`` matches one of the listed alternatives.

Everything else is mandatory and must match word for word. Case and punctuation are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

# Lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps all other bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_MARKUP_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_ANY_WORD = b""
_START_STATE = 0

_LICENSE = "<<var;name=spelling;match=license|licence>>"
_CREATIVE_COMMONS = "Creative Commons Attribution"
_CC_SUFFIX = (
    "<<var;name=version;match=2.0|2.5|3.0|4.0>> <<beginOptional>> "
    f"<<var;name=scope;match=International|Unported|Generic>> <<endOptional>> {_LICENSE}"
)
_FSF = "<<beginOptional>> as published by the Free Software Foundation, either <<endOptional>>"

# (label, template) pairs for public licence notices.
NOTICES = (
    (
        "all-rights-reserved",
        "<<beginOptional>> Copyright <<var;name=holder;words=1-8>> "
        "<<endOptional>> All rights reserved.",
    ),
    ("agpl-3", f"GNU Affero General Public {_LICENSE} {_FSF} version 3"),
    (
        "apache-2",
        f"<<beginOptional>> Licensed under the <<endOptional>> Apache {_LICENSE}, "
        "<<beginOptional>> Version <<endOptional>> 2.0",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted <<beginOptional>> <<var;name=limitation;words=1-8>> <<endOptional>> "
        "provided that the following conditions are met",
    ),
    ("cc-by", f"{_CREATIVE_COMMONS} {_CC_SUFFIX}"),
    (
        "cc-by-nc",
        f"{_CREATIVE_COMMONS}-<<var;name=term;match=NonCommercial|Non-Commercial>> "
        f"{_CC_SUFFIX}",
    ),
    (
        "cc-by-sa",
        f"{_CREATIVE_COMMONS}-<<var;name=term;match=ShareAlike|Share-Alike>> "
        f"{_CC_SUFFIX}",
    ),
    ("gpl-2", f"GNU General Public {_LICENSE} {_FSF} version 2"),
    ("gpl-3", f"GNU General Public {_LICENSE} {_FSF} version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute "
        "this <<var;name=work;words=1-3>> for any purpose with or without fee is hereby granted",
    ),
    ("lgpl", f"GNU <<var;name=kind;match=Lesser|Library>> General Public {_LICENSE}"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        "<<var;name=work;words=1-12>> to deal in the <<var;name=short_name;words=1-3>> "
        "without restriction",
    ),
    (
        "mpl-2",
        f"Mozilla Public {_LICENSE}, <<beginOptional>> <<var;name=word;match=v.|version>> "
        "<<endOptional>> 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class Automaton:
    """A position automaton (Glushkov 1961): one state per template word, no epsilon transitions."""

    moves: list[dict[bytes, list[int]]]
    accepting: frozenset[int]
    mandatory: frozenset[bytes]

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end of the longest match ending at each word, if any."""
        start_transitions, active = self.moves[_START_STATE], {}
        starts_with_wildcard = _ANY_WORD in start_transitions
        for position, word in enumerate(words):
            if active or starts_with_wildcard or word in start_transitions:
                next_active: dict[int, int] = {}
                # States stay ordered by start position, so the longest match is recorded first.
                for state, start in (active | {_START_STATE: position}).items():
                    for symbol in (word, _ANY_WORD):
                        for target in self.moves[state].get(symbol, ()):
                            next_active.setdefault(target, start)
                active = next_active
                if accepting_states := self.accepting.intersection(active):
                    yield min(active[state] for state in accepting_states), position + 1


def compile_template(template: str) -> Automaton:
    """Compile a template. Raises ``ValueError`` if markup is invalid or no word is mandatory."""
    transitions: list[dict[bytes, list[int]]] = [defaultdict(list)]

    def append_words(states: set[int], words: list[bytes]) -> set[int]:
        for word in words:
            for state in states:
                transitions[state][word].append(len(transitions))
            states = {len(transitions)}
            transitions.append(defaultdict(list))
        return states

    end_states, optional_stack, mandatory = {_START_STATE}, [], set()
    for index, part in enumerate(_MARKUP_PATTERN.split(template)):
        if index % 2 == 0:
            words = tokenize_words(part.encode())
            end_states = append_words(end_states, words)
            mandatory.update(() if optional_stack else words)
        elif part == "beginOptional":
            optional_stack.append(end_states)
        elif part == "endOptional" and optional_stack:
            end_states = end_states | optional_stack.pop()
        elif choice := re.fullmatch(r"var;name=\w+;match=(.+)", part, re.DOTALL):
            alternatives = (
                tokenize_words(phrase.encode()) for phrase in choice[1].split("|")
            )
            end_states = set().union(
                *(append_words(end_states, words) for words in alternatives)
            )
        elif wildcard := re.fullmatch(r"var;name=\w+;words=(\d+)-(\d+)", part):
            end_states = tail_states = append_words(
                end_states, [_ANY_WORD] * int(wildcard[1])
            )
            for _ in range(int(wildcard[1]), int(wildcard[2])):
                tail_states = append_words(tail_states, [_ANY_WORD])
                end_states = end_states | tail_states
        else:
            raise ValueError(f"cannot read the markup <<{part}>>")
    if optional_stack or not mandatory:
        raise ValueError(
            f"an optional region is open, or no word is mandatory, in {template!r}"
        )
    return Automaton(
        [dict(row) for row in transitions], frozenset(end_states), frozenset(mandatory)
    )
