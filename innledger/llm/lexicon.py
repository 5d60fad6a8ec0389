"""Weighted lexicon matching with Aho-Corasick, on text normalised to remove obfuscation.

Normalised text consists of words separated by single spaces, with a leading and a trailing space. The
pattern " word " therefore matches a whole word, " stem" any word with that prefix, and " two words " a phrase.
"""

import re
import unicodedata
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from math import exp

import ahocorasick

# Cyrillic and Greek homoglyphs, digits and symbols, mapped by position to the Latin letters below.
_CONFUSABLE_CHARS = "авеѕһіјкмнорԛстухԁԝ" "αβεικνορτυχ" "0134578" "@$!"
_CANONICAL_CHARS = "abeshijkmhopqctyxdw" "abeikvoptux" "oieastb" "asi"
# Greek capitals that resemble different Latin letters than their lowercase forms do.
_CAPITALS, _CAPITALS_FOR = "ΖΗΜΝΥ", "zhmny"
# A run of symbols is treated as letters only when followed by a word character.
_TRAILING_SYMBOLS = re.compile(r"[@$!](?<![@$!]{2})[@$!]*+(?!\w)")


class _NormalisationTable(dict):
    """A `str.translate` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        category = unicodedata.category(char)
        if category[0] in "LMN" or char in _CONFUSABLE_CHARS:
            casefolded = char.translate(
                str.maketrans(_CAPITALS, _CAPITALS_FOR)
            ).casefold()
            self[code_point] = casefolded.translate(
                str.maketrans(_CONFUSABLE_CHARS, _CANONICAL_CHARS)
            )
        else:
            self[code_point] = "" if category == "Cf" else " "
        return self[code_point]


_NORMALISATION_TABLE = _NormalisationTable()


def normalise_text(text: str) -> str:
    """Normalise case, width, homoglyphs and leetspeak, and remove invisible characters. Accents are preserved."""
    translated = _TRAILING_SYMBOLS.sub(
        " ", unicodedata.normalize("NFKC", text)
    ).translate(_NORMALISATION_TABLE)
    return " ".join(["", *translated.split(), ""])


def pattern_of(entry: str) -> str:
    """Convert a raw word or phrase to a normalised pattern. A trailing * makes it a prefix match."""
    return (
        normalise_text(entry[:-1]).rstrip()
        if entry.endswith("*")
        else normalise_text(entry)
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms that score a text as the sigmoid of `bias` plus the total match weight per hundred words.

    `padding` is added to every word count so that a single match does not dominate the score of a short
    text. Matches contained in a match of one of the `exceptions` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: frozenset[str] = frozenset()
    bias: float = -3.0
    padding: int = 100

    @classmethod
    def of(
        cls, weights: Mapping[str, float], exceptions: Iterable[str] = (), **kwargs
    ) -> "Lexicon":
        """Build a lexicon from raw entries, converting each to a normalised pattern."""
        patterns = {pattern_of(entry): weight for entry, weight in weights.items()}
        return cls(patterns, frozenset(map(pattern_of, exceptions)), **kwargs)


class LexiconMatcher:
    """Matches a lexicon's terms and exceptions with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self._automaton = ahocorasick.Automaton()
        for pattern in filter(str.strip, [*lexicon.weights, *lexicon.exceptions]):
            self._automaton.add_word(pattern, pattern)
        self._automaton.make_automaton()

    def matches(self, normalised_text: str) -> list[tuple[int, str]]:
        """Return (start offset, term) for each match in normalised text that no exception covers."""
        raw_matches = (
            self._automaton.iter(normalised_text) if len(self._automaton) else ()
        )
        valid_matches, exception_end = [], 0
        for start, _, pattern in sorted(
            (last + 1 - len(pattern), -last, pattern) for last, pattern in raw_matches
        ):
            if pattern in self.lexicon.exceptions:
                exception_end = max(exception_end, start + len(pattern))
            elif start + len(pattern) > exception_end:
                valid_matches.append((start, pattern))
        return valid_matches

    def per_hundred_words(self, normalised_text: str) -> float:
        """Return the factor that scales a match count to a rate per hundred words, including padding."""
        return 100 / max(normalised_text.count(" ") - 1 + self.lexicon.padding, 1)

    def score(self, text: str) -> float:
        """Return a score from 0 to 1."""
        normalised_text = normalise_text(text)
        total_weight = sum(
            self.lexicon.weights[term] for _, term in self.matches(normalised_text)
        )
        return 1 / (
            1
            + exp(
                min(
                    -self.lexicon.bias
                    - total_weight * self.per_hundred_words(normalised_text),
                    700,
                )
            )
        )
