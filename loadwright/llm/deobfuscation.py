"""Transducers that reverse common identifier obfuscations while tracking offsets into the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

# Cyrillic and Greek homoglyphs of Latin letters, and punctuation that resembles dots and dashes.
HOMOGLYPHS = dict(
    zip(
        "аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅαιονρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ。｡‐‑‒–−",
        "aeopcyxijsdhlABEKMHOPCTXIJSaiovpABEZHIKMNOPTYX..-----",
        strict=True,
    )
)

# The names of the digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)

_WORD_TO_DIGIT = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_WORD_TO_SYMBOL = _WORD_TO_DIGIT | {"plus": "+"}
# Alternatives are grouped by first letter because a flat alternation is four times slower.
_NUMBER_WORD = r"(?:{})\b".format(
    "|".join(
        f"[{initial}{initial.upper()}](?i:{'|'.join(name[1:] for name in names)})"
        for initial, names in groupby(sorted(_WORD_TO_SYMBOL), lambda name: name[0])
    )
)
_NUMBER_WORD_SEQUENCE = re.compile(
    rf"\b(?=\w{{2,6}}+\b){_NUMBER_WORD}(?:[ ,-]{{1,2}}(?:{_NUMBER_WORD}|[0-9]+))*+"
)
_WORD_AND_SEPARATOR = re.compile(r"([^\W\d]+)[ ,-]*")
_WORD_BETWEEN_DIGITS = re.compile(r"(?<=[0-9][ -])\w+[ -][0-9]")
_ADJACENT_TO_DOT = re.compile(r"(?<= dot )|\w+ dot ")

# Skip accented Latin letters: they are ordinary text and by far the most common non-ASCII characters.
_UNUSUAL_CHAR = re.compile(r"[^\x00-\x7f\xc0-\xff]")

_AT = "at|arroba|@"
_DOT = r"dot|punkt|punto|point|\."
_BRACKETED_SEPARATOR = re.compile(
    rf" ?[\[({{<] ?(?:({_AT})|{_DOT}) ?[\])}}>] ?", re.IGNORECASE | re.ASCII
)
_SPACED_AT = re.compile(r" @ (?<=\w @ )(?=\w)")
_SPELLED_DOT = r" (?:dot|DOT|punkt|punto) "
_BRACKETED_DOT = rf" ?[\[({{<] ?(?i:{_DOT}) ?[\])}}>] ?"
# A bare "at" is common in prose, so match it only before a domain whose dot is also obfuscated.
_SPELLED_SEPARATOR = re.compile(
    rf"( (?:at|AT|arroba) )(?=[A-Za-z0-9.-]+(?:{_SPELLED_DOT}|{_BRACKETED_DOT})[A-Za-z])"
    rf"|{_SPELLED_DOT}(?=[A-Za-z0-9])"
)


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


Transducer = Callable[[str], Iterator[Edit]]


def plain_characters(text: str) -> Iterator[Edit]:
    """Normalize homoglyphs, full-width and styled characters and Unicode digits to ASCII.

    Invisible format characters are removed.
    """
    for match in _UNUSUAL_CHAR.finditer(text):
        char = match[0]
        if unicodedata.category(char) == "Cf":
            normalized = ""
        elif char.isdecimal():
            normalized = str(int(char))
        else:
            normalized = HOMOGLYPHS.get(char) or unicodedata.normalize("NFKC", char)
        if normalized.isascii():
            yield Edit(*match.span(), normalized)


def spelled_digits(text: str) -> Iterator[Edit]:
    """Replace spelled-out digits with numerals, e.g. "plus four nine" becomes "+49".

    A single number word is treated as prose unless it is between digits or adjacent to "dot".
    """
    for run in _NUMBER_WORD_SEQUENCE.finditer(text):
        words = list(_WORD_AND_SEPARATOR.finditer(text, *run.span()))
        if (
            len(words) > 1
            or _WORD_BETWEEN_DIGITS.match(text, run.start())
            or _ADJACENT_TO_DOT.match(text, run.start())
        ):
            yield from (
                Edit(*word.span(), _WORD_TO_SYMBOL.get(word[1].lower(), word[0]))
                for word in words
            )


def spoken_separators(text: str) -> Iterator[Edit]:
    """Replace spelled-out separators, as in "jo at example dot org", with their symbols."""
    return (
        Edit(*match.span(), "@" if match[1] else ".")
        for match in _SPELLED_SEPARATOR.finditer(text)
    )


def bracketed_separators(text: str) -> Iterator[Edit]:
    """Replace bracketed separators, as in "jo [at] example(.)org", with their symbols."""
    return (
        Edit(*match.span(), "@" if match[1] else ".")
        for match in _BRACKETED_SEPARATOR.finditer(text)
    )


def spaced_at_signs(text: str) -> Iterator[Edit]:
    return (Edit(*match.span(), "@") for match in _SPACED_AT.finditer(text))


TRANSDUCERS = (
    plain_characters,
    spelled_digits,
    spoken_separators,
    bracketed_separators,
    spaced_at_signs,
)


class AlignedRewrite:
    """The output of one transducer, with an offset mapping back to its input."""

    def __init__(self, source: str, edits: list[Edit]):
        self._edits, self._starts = edits, []
        parts, source_pos, output_pos = [], 0, 0
        for edit in edits:
            self._starts.append(output_pos + edit.start - source_pos)
            parts += [source[source_pos : edit.start], edit.replacement]
            source_pos = edit.end
            output_pos = self._starts[-1] + len(edit.replacement)
        self.text = "".join([*parts, source[source_pos:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the rewritten text to its span in the source."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, pos: int) -> tuple[int, int]:
        edit_idx = bisect_right(self._starts, pos) - 1
        if edit_idx < 0:
            return pos, pos + 1
        edit = self._edits[edit_idx]
        tail_offset = pos - self._starts[edit_idx] - len(edit.replacement)
        return (
            (edit.start, edit.end)
            if tail_offset < 0
            else (edit.end + tail_offset, edit.end + tail_offset + 1)
        )


class DeobfuscatedText:
    """The result of applying all transducers in order, with an offset mapping back to the source."""

    def __init__(self, source: str, transducers: tuple[Transducer, ...] = TRANSDUCERS):
        self.text, self._steps = source, []
        for transducer in transducers:
            if edits := list(transducer(self.text)):
                self._steps.append(AlignedRewrite(self.text, edits))
                self.text = self._steps[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        for step in reversed(self._steps):
            start, end = step.source_span(start, end)
        return start, end
