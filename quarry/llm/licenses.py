"""Licence scans by matching template markup.

A template is licence wording with two kinds of markup: ``[optional words]`` may be missing, and
``<n>`` stands for up to n words that may be replaced, such as a name or a year. Each template is
compiled to an automaton over words. A text is accepted where all mandatory wording follows word by
word; case and punctuation don't count. Plain phrases are templates without markup.

A null text counts as empty. Empty texts have no words and no matches.
"""

from __future__ import annotations

import re
from importlib import resources

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType,
)

from quarry.llm.batches import add_column

#: Phrases that hint at terms of use, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

def _gnu_notice(name: str, version: str, short: str) -> tuple[str, ...]:
    """The grant in file headers, with the version behind or before the name; the full name; the short tag."""
    return (f"under the terms of the gnu {name} [as published by the free software foundation] [inc] [either] version {version} "
            "[of the license] [or at your option any later version]", f"under the terms of version {version} of the gnu {name}",
            f"gnu {name} [{short}] version {version}", f"gnu {name} [{short}] v{version}", f"gnu {short} v{version}",
            f"spdx license identifier {short} {version}")


#: Creative Commons licences: their codes and the words of their names.
_CC_NAMES = {
    "by": "attribution",
    "by sa": "attribution sharealike",
    "by nc": "attribution noncommercial",
    "by nd": "attribution noderivatives",
    "by nc sa": "attribution noncommercial sharealike",
    "by nc nd": "attribution noncommercial noderivatives",
}


def _cc_notices() -> dict[str, tuple[str, ...]]:
    """Every version of these licences by its code, with or without the grant before it, and by its name."""
    return {
        f"cc {code} {version}".replace(" ", "-"): (
            f"[this work is] licensed under [a] [the] [creative commons {name}] cc {code} {digits} [international] [license]",
            f"cc {code} {digits}", f"creative commons {name} {digits}")
        for code, name in _CC_NAMES.items() for version in ("2.0", "2.5", "3.0", "4.0") for digits in [version.replace(".", " ")]}


_BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met <1> redistributions of source code must retain the above copyright notice this list of "
    "conditions and the following disclaimer <1> redistributions in binary form must reproduce the above copyright notice "
    "this list of conditions and the following disclaimer in the documentation and or other materials provided with the "
    "distribution "
)
_BSD_ADVERTISING = (
    "<1> all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement <30> "
)
_BSD_NAMES = (
    "<1> neither the name [of] <15> nor the names of <8> may be used to endorse or promote products derived from this "
    "software without specific prior written permission "
)
_BSD_DISCLAIMER = (
    "this software is provided by <12> as is and any express or implied warranties including but not limited to the "
    "implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <12> be "
    "liable for any direct indirect incidental special exemplary or consequential damages including but not limited to "
    "procurement of substitute goods or services loss of use data or profits or business interruption however caused and "
    "on any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in "
    "any way out of the use of this software even if advised of the possibility of such damage"
)


def _full_text(label: str) -> str:
    return resources.files(__package__).joinpath("license_texts", f"{label}.txt").read_text("utf-8")


#: Licence notices and texts with their labels; a label may have several templates.
TEMPLATES = {
    "apache-2.0": ("[this work is] licensed under the apache license version 2 0", "spdx license identifier apache 2 0"),
    "mit": ("[this work is] released under the mit license", "[this work is] licensed under the mit license", "spdx license identifier mit"),
    "gpl-2.0": ("licensed under the gnu general public license [gpl] version 2 [0]", *_gnu_notice("general public license", "2", "gpl")),
    "gpl-3.0": ("licensed under the gnu general public license [gpl] version 3 [0]", *_gnu_notice("general public license", "3", "gpl")),
    "lgpl-2.0": _gnu_notice("library general public license", "2", "lgpl"),
    "lgpl-2.1": _gnu_notice("lesser general public license", "2 1", "lgpl"),
    "lgpl-3.0": _gnu_notice("lesser general public license", "3", "lgpl"),
    "agpl-3.0": _gnu_notice("affero general public license", "3", "agpl"),
    "mpl-2.0": "subject to the terms of the mozilla public license [v] [version] 2 0",
    "mit-text": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction including "
        "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies "
        "of the software and to permit persons to whom the software is furnished to do so subject to the following conditions "
        "the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies "
        "or substantial portions of the software the software is provided as is without warranty of any kind express or "
        "implied including but not limited to the warranties of merchantability fitness for a particular purpose and "
        "[noninfringement] [non infringement] in no event shall <12> be liable for any claim damages or other liability "
        "whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use "
        "or other dealings in the software"
    ),
    "isc-text": (
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies the software is provided as "
        "is and <12> disclaims all warranties with regard to this software including all implied warranties of merchantability "
        "and fitness in no event shall <12> be liable for any special direct indirect or consequential damages or any damages "
        "whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious "
        "action arising out of or in connection with the use or performance of this software"
    ),
    "bsd-2-clause-text": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "bsd-3-clause-text": _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
    "bsd-4-clause-text": _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_NAMES + _BSD_DISCLAIMER,
    "copyright-notice": "copyright [c] <6> all rights reserved",
} | _cc_notices() | {f"{label}-text": _full_text(label) for label in ("apache-2.0", "gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0", "mpl-2.0")}

WORD_BYTES = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)])
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

MATCH = StructType([
    StructField("label", StringType()), StructField("start", LongType()),
    StructField("words", IntegerType()), StructField("template", BooleanType()),
])
SCAN = StructType([StructField("n_words", LongType()), StructField("matches", ArrayType(MATCH))])


class Automaton:
    """States of one template: each has the words it takes and where they lead.

    ``steps[s]`` maps a word to the next states; ``any_word[s]`` are the states after a replaced word.
    """

    def __init__(self, template: str):
        self.steps: list[dict[bytes, set[int]]] = [{}]
        self.any_word: list[set[int]] = [set()]
        ends = {0}
        for optional, gap, plain in re.findall(r"\[([^\]]+)\]|<(\d+)>|([^\s\[<]+)", template):
            if gap:
                for _ in range(int(gap)):
                    ends |= {self._add(ends, None)}
            elif optional:
                inner = ends
                for word in optional.split():
                    inner = {self._add(inner, word)}
                ends = ends | inner
            else:
                ends = {self._add(ends, plain)}
        self.accepting = ends

    def _add(self, sources: set[int], word: str | None) -> int:
        state = len(self.steps)
        self.steps.append({})
        self.any_word.append(set())
        for s in sources:
            if word is None:
                self.any_word[s].add(state)
            else:
                self.steps[s].setdefault(word.encode(), set()).add(state)
        return state

    def match(self, text: bytes, at: int) -> int:
        """Number of words of the longest match that starts at byte ``at``, or 0."""
        states, longest = {0}, 0
        for n, word in enumerate(_WORD.finditer(text, at), 1):
            taken = word.group()
            states = set().union(*(self.steps[s].get(taken, ()) for s in states), *(self.any_word[s] for s in states))
            if not states:
                break
            if states & self.accepting:
                longest = n
        return longest


class LicenseScanner:
    """Finds phrases and templates in texts; only words that can open one start an automaton."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: dict[str, str | tuple[str, ...]] = TEMPLATES):
        self.automata = [(label, False, Automaton(p)) for p, label in phrases.items()]
        for label, wording in templates.items():
            self.automata += [(label, True, Automaton(t)) for t in ([wording] if isinstance(wording, str) else wording)]
        self.openers: dict[bytes, list] = {}
        for entry in self.automata:
            for word in entry[2].steps[0]:
                self.openers.setdefault(word, []).append(entry)
        words = b"|".join(sorted(map(re.escape, self.openers), key=len, reverse=True))
        edge = rb"[0-9a-z\x80-\xff]"
        self.opening = re.compile(rb"(?<!" + edge + rb")(?:" + words + rb")(?!" + edge + rb")")

    def scan(self, text: bytes) -> dict:
        text = text.lower()  # of bytes: A-Z only
        inside = WORD_BYTES[np.frombuffer(text, np.uint8)]
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        matches = []
        for found in self.opening.finditer(text):
            for label, template, automaton in self.openers[found.group()]:
                if n := automaton.match(text, found.start()):
                    place = int(np.searchsorted(starts, found.start()))
                    matches.append({"label": label, "start": place, "words": n, "template": template})
        return {"n_words": len(starts), "matches": matches}


def scan_licenses(docs: DataFrame, text: str = "text", output: str = "licenses",
                  phrases: dict[str, str] = PHRASES, templates: dict[str, str | tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """``docs`` with the struct column ``output``: the number of words, and every match.

    A match has its label, first word (from 0), number of words, and whether a template (rather than
    a phrase) was accepted. A column already named ``output`` is replaced; rows are judged one by one.
    """
    def make():
        scanner = LicenseScanner(phrases, templates)
        return lambda texts: list(map(scanner.scan, texts))

    return add_column(docs, text, StructField(output, SCAN), make)
